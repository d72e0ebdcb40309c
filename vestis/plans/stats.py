"""Hypothesis tests computed by Spark aggregates.

Spark computes the counts, moments and ranks over all rows; only the final
tail probability is a scalar expression (see :mod:`vestis.functions.distributions`).
Significance level is 0.05 throughout.
"""

from __future__ import annotations

import math
import sys
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vestis.functions.distributions import chi2_upper, f_upper, normal_two_sided, t_two_sided
from vestis.operators.keys import mid_ranks, running_sum, tie_groups
from vestis.plans.customers import FEATURES
from vestis.plans.sales import SUM

ALPHA = 0.05

# Tasks run the Python helpers of this module; ship them with the task so
# executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def order_values(wide: DataFrame) -> DataFrame:
    """Order value (sum of net amount) per order and channel, and per order and country."""
    groups = F.array(*(F.struct(F.lit(grouping).alias("grouping"), F.col(c).alias("group_value"))
                       for grouping, c in (("channel", "channel_name"), ("country", "country"))))
    keys = ["grouping", "group_value", "sale_id"]
    return (wide.select("sale_id", "net_amount", F.inline(groups))
            .filter(F.col("group_value").isNotNull() & F.col("sale_id").isNotNull())
            .groupBy(*keys).agg(F.sum("net_amount").cast(SUM).alias("order_value")))


def welch_t_test(values: DataFrame, a: str = "Web Shop", b: str = "Mobile App") -> DataFrame:
    """Two-sided unequal-variance t-test of order value between groups ``a`` and ``b``."""
    v = values.filter(F.col("group_value").isin(a, b)).select("group_value", F.col("order_value").cast("double").alias("x"))

    def side(name, tag):
        s = v.filter(F.col("group_value") == name)
        return s.agg(F.count(F.lit(1)).alias(f"n_{tag}"), F.avg("x").alias(f"mean_{tag}"),
                     F.var_samp("x").alias(f"var_{tag}"))

    row = side(a, "a").crossJoin(side(b, "b"))
    sa, sb = F.col("var_a") / F.col("n_a"), F.col("var_b") / F.col("n_b")
    ok = (F.col("n_a") >= 2) & (F.col("n_b") >= 2) & ((F.col("var_a") > 0) | (F.col("var_b") > 0))
    t = F.when(ok, (F.col("mean_a") - F.col("mean_b")) / F.sqrt(sa + sb))
    df = F.when(ok, (sa + sb) * (sa + sb) / (sa * sa / (F.col("n_a") - 1) + sb * sb / (F.col("n_b") - 1)))
    out = row.select("n_a", "n_b", "mean_a", "mean_b", "var_a", "var_b", t.alias("t"), df.alias("df"))
    out = out.withColumn("p_value", t_two_sided("t", "df"))
    return out.withColumn("significant", F.col("p_value") < ALPHA)


def one_way_anova(values: DataFrame) -> DataFrame:
    """F-test of order value across countries with at least two orders."""
    v = values.filter(F.col("grouping") == "country").select("group_value", F.col("order_value").cast("double").alias("x"))
    g = v.groupBy("group_value").agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("m"),
                                     (F.var_pop("x") * F.count(F.lit(1))).alias("ss"))
    g = g.filter(F.col("n") >= 2)
    grand = g.agg(F.sum("n").alias("total_n"), (F.sum(F.col("n") * F.col("m")) / F.sum("n")).alias("gm"),
                  F.count(F.lit(1)).alias("k"))
    j = g.crossJoin(F.broadcast(grand))
    agg = j.agg(F.first("k").alias("groups"), F.first("total_n").alias("n"),
                F.sum(F.col("n") * (F.col("m") - F.col("gm")) * (F.col("m") - F.col("gm"))).alias("ssb"),
                F.sum("ss").alias("ssw"))
    ok = (F.col("groups") >= 2) & (F.col("ssw") > 0)
    d1, d2 = F.col("groups") - 1, F.col("n") - F.col("groups")
    f = F.when(ok, (F.col("ssb") / d1) / (F.col("ssw") / d2))
    out = agg.select(F.coalesce("groups", F.lit(0)).cast("bigint").alias("groups"),
                     F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), f.alias("f"),
                     F.when(ok, d1).cast("bigint").alias("df1"), F.when(ok, d2).cast("bigint").alias("df2"))
    out = out.withColumn("p_value", f_upper("f", "df1", "df2"))
    return out.withColumn("significant", F.col("p_value") < ALPHA)


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """n, r, t and two-sided p for one pair of columns over complete rows."""
    rows = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    agg = rows.agg(F.count(F.lit(1)).alias("n"), F.covar_samp("x", "y").alias("c"),
                   F.stddev_samp("x").alias("sx"), F.stddev_samp("y").alias("sy"))
    ok = (F.col("n") >= 3) & (F.col("sx") > 0) & (F.col("sy") > 0)
    r = F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("c") / (F.col("sx") * F.col("sy")))))
    out = agg.select(F.lit(x).alias("x"), F.lit(y).alias("y"), "n", r.alias("r"))
    perfect = F.abs(F.col("r")) >= 1.0
    t = F.when(perfect, F.lit(None).cast("double")).otherwise(
        F.col("r") * F.sqrt((F.col("n") - 2) / (1 - F.col("r") * F.col("r"))))
    out = out.withColumn("t", F.when(F.col("r").isNotNull(), t))
    p = F.when(F.col("r").isNull(), F.lit(None).cast("double")).when(perfect, F.lit(0.0)).otherwise(
        t_two_sided("t", F.col("n") - 2))
    out = out.withColumn("p_value", p)
    return out.withColumn("significant", F.col("p_value") < ALPHA)


def pearson_test(wide: DataFrame) -> DataFrame:
    """Discount against quantity and against line margin."""
    return pearson(wide, "discount_percent", "quantity").unionByName(pearson(wide, "discount_percent", "line_margin"))


def contingency_table(wide: DataFrame, a: str = "channel_name", b: str = "is_discounted") -> DataFrame:
    """Line counts over the full grid of ``a`` values present and ``b`` values present, 0-filled."""
    counts = wide.groupBy(a, b).agg(F.count(F.lit(1)).alias("lines"))
    values_b = counts.agg(F.array_sort(F.collect_set(b)).alias("__bs"))
    rows_a = counts.select(a).distinct()
    grid = rows_a.crossJoin(F.broadcast(values_b)).select(a, F.explode("__bs").alias(b))
    j = grid.join(counts, [a, b], "left")
    return j.select(a, b, F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))


def chi_square_test(table: DataFrame, a: str = "channel_name", b: str = "is_discounted",
                    count: str = "lines") -> DataFrame:
    """Chi-square test of independence, Yates-corrected for a two-by-two table."""
    ra = table.groupBy(a).agg(F.sum(count).alias("__ra"))
    cb = table.groupBy(b).agg(F.sum(count).alias("__cb"))
    tot = table.agg(F.sum(count).alias("__n"), F.count_distinct(a).alias("__r"), F.count_distinct(b).alias("__c"))
    j = table.join(ra, a).join(cb, b).crossJoin(F.broadcast(tot))
    deg = (F.col("__r") - 1) * (F.col("__c") - 1)
    e = F.col("__ra").cast("double") * F.col("__cb") / F.col("__n")
    gap = F.abs(F.col(count) - e)
    corr = F.when(deg == 1, F.least(F.lit(0.5), gap)).otherwise(F.lit(0.0))
    j = j.withColumn("__term", F.when(e > 0, (gap - corr) * (gap - corr) / e).otherwise(F.lit(0.0)))
    agg = j.agg(F.sum("__term").alias("statistic"), F.first(deg).alias("degrees"))
    ok = F.col("degrees") > 0
    out = agg.select(F.when(ok, F.col("statistic")).alias("statistic"),
                     F.when(ok, F.col("degrees")).cast("bigint").alias("degrees"))
    out = out.withColumn("p_value", chi2_upper("statistic", "degrees"))
    yates = F.when(F.col("degrees") > 0, F.col("degrees") == 1)
    return out.select("statistic", "degrees", "p_value", yates.alias("yates"),
                      (F.col("p_value") < ALPHA).alias("significant"))


def long_features(features: DataFrame, cols: list[str] = FEATURES, key: str = "customer_key") -> DataFrame:
    """(key, feature, value) rows for the non-NULL feature values."""
    arr = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols])
    return (features.select(key, F.explode(arr).alias("s")).select(key, "s.feature", "s.value")
            .filter(F.col("value").isNotNull()))


def skewness_screen(features: DataFrame, cols: list[str] = FEATURES, threshold: float = 1.5) -> DataFrame:
    """Bias-adjusted skewness per feature, flagged above ``threshold`` in magnitude."""
    long = long_features(features, cols)
    mean = long.groupBy("feature").agg(F.avg("value").alias("mu"))
    mom = long.join(mean, "feature").groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(F.col("value") - F.col("mu"), 2)).alias("m2"),
        F.avg(F.pow(F.col("value") - F.col("mu"), 3)).alias("m3"))
    n = F.col("n").cast("double")
    ok = (n >= 3) & (F.col("m2") > 0)
    g1 = F.col("m3") / F.pow(F.col("m2"), 1.5)
    sk = F.when(ok, g1 * F.sqrt(n * (n - 1)) / (n - 2))
    return mom.select("feature", "n", sk.alias("skewness"), F.coalesce(F.abs(sk) > threshold, F.lit(False)).alias("skewed"))


def spearman_matrix(features: DataFrame, cols: list[str] = FEATURES, key: str = "customer_key") -> DataFrame:
    """Rank correlation of every ordered feature pair, ties sharing their mean rank.

    Ranks of all features are computed in one pass over the long table, over
    the customers whose features are all present.
    """
    complete = features
    for c in cols:
        complete = complete.filter(F.col(c).isNotNull())
    long = long_features(complete, cols, key)
    ranked = feature_mid_ranks(long)
    wide = ranked.groupBy(key).pivot("feature", cols).agg(F.first("rank"))
    stats = wide.agg(F.count(F.lit(1)).alias("n"),
                     *[F.stddev_samp(c).alias(f"sd_{c}") for c in cols],
                     *[F.covar_samp(x, y).alias(f"cv_{i}_{j}") for i, x in enumerate(cols)
                       for j, y in enumerate(cols) if i < j])
    pairs = []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            if i == j:
                ok = (F.col("n") >= 2) & (F.col(f"sd_{x}") > 0)
                rho = F.when(ok, F.lit(1.0))
            else:
                a, b = (i, j) if i < j else (j, i)
                ok = (F.col("n") >= 2) & (F.col(f"sd_{x}") > 0) & (F.col(f"sd_{y}") > 0)
                rho = F.when(ok, F.col(f"cv_{a}_{b}") / (F.col(f"sd_{x}") * F.col(f"sd_{y}")))
            pairs.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col("n").alias("n"), rho.alias("rho")))
    return stats.select(F.explode(F.array(*pairs)).alias("p")).select("p.x", "p.y", "p.n", "p.rho")


def feature_mid_ranks(long: DataFrame) -> DataFrame:
    """Mid-rank of ``value`` within each ``feature`` of a long table.

    Distinct (feature, value) pairs are counted, then one bucketed running sum
    in (feature, value) order gives the rows below each value; subtracting the
    rows of earlier features (a table of one row per feature) leaves the rank
    within the feature. No feature is ever ranked inside a single task.
    """
    ties = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("t"))
    cum = running_sum(ties, "t", "upto", ["feature", "value"])
    per = ties.groupBy("feature").agg(F.sum("t").alias("ft"))
    before = Window.orderBy("feature").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per.select("feature", F.coalesce(F.sum("ft").over(before), F.lit(0)).alias("off"))
    r = cum.join(F.broadcast(offsets), "feature").select(
        "feature", "value", ((F.col("upto") - F.col("off") - F.col("t")) + (F.col("t") + 1) / 2.0).alias("rank"))
    return long.join(r, ["feature", "value"])


def rank_sum_parts(labelled: DataFrame, value: str = "monetary", group: str = "cluster") -> tuple[DataFrame, DataFrame]:
    """Per group (n, rank sum) of mid-ranks of ``value``, and the tie correction sum(t^3 - t)."""
    rows = labelled.filter(F.col(value).isNotNull() & F.col(group).isNotNull()).select(
        F.col(group).alias("g"), F.col(value).cast("double").alias("v"))
    ranked = mid_ranks(rows, "v", "rank")
    per = ranked.groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.sum("rank").alias("rsum"))
    ties = tie_groups(rows, "v").agg(F.sum(F.pow(F.col("ties").cast("double"), 3) - F.col("ties")).alias("tie"))
    return per, ties


def mann_whitney_test(labelled: DataFrame, value: str = "monetary", group: str = "cluster") -> DataFrame:
    """Two-sided Mann-Whitney U with tie and continuity corrections; needs exactly two groups."""
    per, ties = rank_sum_parts(labelled, value, group)
    agg = per.agg(F.count(F.lit(1)).alias("k"),
                  F.min_by(F.struct("n", "rsum"), "g").alias("a"),
                  F.max_by(F.col("n"), "g").alias("n_b"))
    j = agg.crossJoin(ties)
    na, nb = F.col("a.n").cast("double"), F.col("n_b").cast("double")
    big_n = na + nb
    u = F.col("a.rsum") - na * (na + 1) / 2.0
    var = na * nb / 12.0 * ((big_n + 1) - F.col("tie") / (big_n * (big_n - 1)))
    ok = (F.col("k") == 2) & (var > 0)
    z = F.when(ok, (F.abs(u - na * nb / 2.0) - 0.5) / F.sqrt(var))
    out = j.select(F.when(F.col("k") == 2, F.col("a.n")).cast("bigint").alias("n_a"),
                   F.when(F.col("k") == 2, F.col("n_b")).cast("bigint").alias("n_b"),
                   F.when(F.col("k") == 2, u).alias("u"), z.alias("z"))
    out = out.withColumn("p_value", normal_two_sided("z"))
    return out.withColumn("significant", F.col("p_value") < ALPHA)


def kruskal_wallis_test(labelled: DataFrame, value: str = "monetary", group: str = "cluster") -> DataFrame:
    """Tie-corrected Kruskal-Wallis H across the groups."""
    per, ties = rank_sum_parts(labelled, value, group)
    agg = per.agg(F.count(F.lit(1)).alias("groups"), F.sum("n").alias("n"),
                  F.sum(F.col("rsum") * F.col("rsum") / F.col("n")).alias("s"))
    j = agg.crossJoin(ties)
    n = F.col("n").cast("double")
    h0 = 12.0 / (n * (n + 1)) * F.col("s") - 3 * (n + 1)
    c = 1 - F.col("tie") / (n * n * n - n)
    ok = (F.col("groups") >= 2) & (c > 0)
    out = j.select(F.col("groups").cast("bigint"), F.col("n").cast("bigint"), F.when(ok, h0 / c).alias("h"),
                   F.when(ok, F.col("groups") - 1).cast("bigint").alias("degrees"))
    out = out.withColumn("p_value", chi2_upper("h", "degrees"))
    return out.withColumn("significant", F.col("p_value") < ALPHA)


def shapiro_wilk(x: np.ndarray) -> tuple[float, float]:
    """Shapiro-Wilk W and p (Royston's approximation, AS R94) for 3 <= n <= 5000."""
    x = np.sort(np.asarray(x, dtype=float))
    n = len(x)
    if n < 3 or np.ptp(x) == 0:
        return float("nan"), float("nan")
    nd = NormalDist()
    m = np.array([nd.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    mm = float(np.sum(m * m))
    u = 1.0 / math.sqrt(n)
    a = m / math.sqrt(mm)
    if n == 3:
        a = np.array([-math.sqrt(0.5), 0.0, math.sqrt(0.5)])
    else:
        an = a[-1] + 0.221157 * u - 0.147981 * u**2 - 2.071190 * u**3 + 4.434685 * u**4 - 2.706056 * u**5
        if n > 5:
            an1 = a[-2] + 0.042981 * u - 0.293762 * u**2 - 1.752461 * u**3 + 5.682633 * u**4 - 3.582633 * u**5
            phi = (mm - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an**2 - 2 * an1**2)
            a = m / math.sqrt(phi)
            a[-1], a[-2], a[0], a[1] = an, an1, -an, -an1
        else:
            phi = (mm - 2 * m[-1] ** 2) / (1 - 2 * an**2)
            a = m / math.sqrt(phi)
            a[-1], a[0] = an, -an
    w = float(np.dot(a, x) ** 2 / np.sum((x - x.mean()) ** 2))
    w = min(w, 1.0)
    if n == 3:
        p = 6 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75)))
        return w, max(0.0, min(1.0, p))
    if n <= 11:
        g = -2.273 + 0.459 * n
        mu = 0.5440 - 0.39978 * n + 0.025054 * n**2 - 0.0006714 * n**3
        sigma = math.exp(1.3822 - 0.77857 * n + 0.062767 * n**2 - 0.0020322 * n**3)
        y = -math.log(g - math.log1p(-w)) if w < 1 else float("inf")
    else:
        ln = math.log(n)
        mu = 0.0038915 * ln**3 - 0.083751 * ln**2 - 0.31082 * ln - 1.5861
        sigma = math.exp(0.0030302 * ln**2 - 0.082676 * ln - 0.4803)
        y = math.log1p(-w) if w < 1 else float("-inf")
    z = (y - mu) / sigma
    return w, 1.0 - nd.cdf(z)


def normality_by_group(labelled: DataFrame, value: str = "monetary", group: str = "segment", n: int = 50,
                       seed: int = 42, key: str = "customer_key") -> DataFrame:
    """Shapiro-Wilk on a seeded sample of ``n`` values per group (informative only).

    The sample is the ``n`` rows with the smallest seeded hash of their key, a
    per-group limit that Spark applies before the shuffle; only those rows
    reach the per-group test.
    """
    rows = labelled.filter(F.col(value).isNotNull()).select(
        F.col(group).cast("string").alias("group"), key, F.col(value).cast("double").alias("value"),
        F.xxhash64(F.col(key), F.lit(seed)).alias("h"))
    w = Window.partitionBy("group").orderBy("h", key)
    sample = rows.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= n).select("group", "value")

    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        wv, p = shapiro_wilk(pdf["value"].to_numpy())
        return pd.DataFrame({"group": [pdf["group"].iloc[0]], "n": [len(pdf)], "w": [wv], "p_value": [p],
                             "normal": [bool(p >= ALPHA) if p == p else None]})

    return sample.groupBy("group").applyInPandas(test, "group string, n long, w double, p_value double, normal boolean")
