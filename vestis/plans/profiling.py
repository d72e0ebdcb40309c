"""Source profiling before loading, and descriptive statistics of the warehouse.

Profiling reads the landed values as they are (no trimming, case kept), except
that an empty string or a usual NA token counts as missing. Numbers are read
from trimmed text as plain decimal numerals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vestis.functions.checks import union_all
from vestis.functions.parse import profile_number, profile_value, to_date_iso, to_percent
from vestis.functions.samples import offending, totals_and_samples
from vestis.operators.percentiles import percentiles
from vestis.plans.context import Warehouse
from vestis.plans.quality import DUPLICATE_KEYS, duplicate_key_counts
from vestis.sources.tables import SOURCE_TABLES

# Key candidate and warehouse role of each source table.
TABLE_ROLES = {
    "store_customers": ("customer_id", "Dimension source"),
    "store_products": ("product_id", "Dimension source"),
    "store_orders": ("sale_id", "Fact source"),
    "store_order_lines": ("item_id", "Fact source"),
    "store_stock": ("product_id + country", "Inventory snapshot source"),
    "store_campaigns": ("campaign_id", "Campaign source"),
    "store_channels": ("channel", "Lookup source"),
}
SHORT = {"store_customers": "customers", "store_products": "products", "store_orders": "orders",
         "store_order_lines": "order_lines", "store_stock": "stock", "store_campaigns": "campaigns",
         "store_channels": "channels"}
# Names under which the validity rules report the order tables.
PROFILE_NAMES = {"store_orders": "sales", "store_order_lines": "salesitems"}


def profiled(df: DataFrame) -> DataFrame:
    """Every column as profiling sees it: NA tokens and empty strings are NULL."""
    return df.select(*[profile_value(c).alias(c) if dict(df.dtypes)[c] == "string" else F.col(c)
                       for c in df.columns])


def _src(wh: Warehouse, name: str) -> DataFrame:
    return profiled(wh.source(name))


def table_overview(wh: Warehouse) -> DataFrame:
    """Rows, source columns, key candidate and role per source table."""
    frames = []
    for name in SOURCE_TABLES:
        df = wh.source(name)
        key, role = TABLE_ROLES[name]
        frames.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count"),
            F.lit(key).alias("key_candidate"), F.lit(role).alias("dwh_role")))
    return union_all(frames)


def severity(rate: Column) -> Column:
    return (F.when(rate == 0, "Good").when(rate < 0.05, "Acceptable").when(rate <= 0.30, "Need Review")
            .otherwise("Serious"))


def missing_profile(wh: Warehouse) -> DataFrame:
    """Missing count, rate and severity per source column, with a worst-first rank."""
    frames = []
    for name in SOURCE_TABLES:
        df = _src(wh, name)
        agg = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        frames.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).alias("missing_count"), F.col("__n").alias("rows")) for c in df.columns])).alias("x"))
                      .select("x.*"))
    rows = union_all(frames)
    rate = F.coalesce(F.try_divide(F.col("missing_count").cast("double"), F.col("rows")), F.lit(0.0))
    rows = rows.select("table_name", "column_name", F.col("missing_count").cast("bigint"), rate.alias("missing_rate"))
    rank = F.row_number().over(Window.orderBy(F.col("missing_rate").desc(), "table_name", "column_name")).cast("int")
    return rows.select("*", severity(F.col("missing_rate")).alias("severity"), rank.alias("worst_rank"))


def missing_matrix(profile: DataFrame) -> DataFrame:
    """Table x column matrix of missing rates, 0 where a table lacks the column."""
    cols = sorted({r["column_name"] for r in profile.select("column_name").distinct().collect()})
    wide = profile.groupBy("table_name").pivot("column_name", cols).agg(F.first("missing_rate"))
    return wide.fillna(0.0, subset=cols)


def worst_missing(profile: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` columns with the highest missing rate."""
    return profile.filter(F.col("worst_rank") <= k).orderBy("worst_rank")


def duplicate_profile(wh: Warehouse) -> DataFrame:
    """Rows sharing a natural key (NULL equals NULL), per source table."""
    frames = []
    for name, keys in DUPLICATE_KEYS:
        df = _src(wh, name).select(*keys)
        g = duplicate_key_counts(df, keys)
        agg = g.agg(F.coalesce(F.sum(F.when(F.col("n") >= 2, F.col("n"))), F.lit(0)).alias("duplicate_rows"),
                    F.coalesce(F.sum("n"), F.lit(0)).alias("rows"))
        frames.append(agg.select(F.lit(name).alias("table_name"), F.lit(" + ".join(keys)).alias("key_checked"),
                                 F.col("duplicate_rows").cast("bigint"),
                                 F.coalesce(F.try_divide(F.col("duplicate_rows").cast("double"), F.col("rows")),
                                            F.lit(0.0)).alias("duplicate_rate")))
    return union_all(frames)


class ValueCounts:
    """How many rows of a source table hold each value of a column.

    Whether a value occurs in another table is then looked up once per distinct
    value, so no column with a few frequent values is shuffled row by row.
    Counts taken from several tables are added up.
    """

    def __init__(self, wh: Warehouse):
        self._wh = wh

    def of(self, table: str, column: str) -> DataFrame:
        """Columns ``v`` (as text, NULL included) and ``n``."""
        return _src(self._wh, table).groupBy(F.col(column).cast("string").alias("v")).agg(
            F.count(F.lit(1)).alias("n"))

    def known(self, column: str, *tables: str) -> DataFrame:
        """The distinct values of ``column`` over ``tables``, without NULL."""
        return union_all([self.of(t, column).select("v") for t in tables]).where("v is not null").distinct()

    def missing(self, table: str, column: str, known: DataFrame) -> DataFrame:
        """Value counts of ``table`` whose value is not ``known``; NULL never is."""
        return self.of(table, column).join(known, "v", "left_anti")

    @property
    def countries(self) -> DataFrame:
        return self.known("country", "store_customers", "store_orders", "store_stock")

    @property
    def channels(self) -> DataFrame:
        return self.known("channel", "store_channels", "store_orders", "store_order_lines", "store_campaigns")


def relationship_profile(wh: Warehouse) -> DataFrame:
    """Matched and unmatched rows for ten source relationships; NULL never matches."""
    values = ValueCounts(wh)
    customers, orders, products = (values.known(key, table) for key, table in (
        ("customer_id", "store_customers"), ("sale_id", "store_orders"), ("product_id", "store_products")))
    specs = [
        ("store_orders", "customer_id", customers, "customers.customer_id"),
        ("store_order_lines", "sale_id", orders, "orders.sale_id"),
        ("store_order_lines", "product_id", products, "products.product_id"),
        ("store_stock", "product_id", products, "products.product_id"),
        ("store_orders", "country", values.countries, "geography list"),
        ("store_customers", "country", values.countries, "geography list"),
        ("store_stock", "country", values.countries, "geography list"),
        ("store_orders", "channel", values.channels, "channel dimension"),
        ("store_order_lines", "channel", values.channels, "channel dimension"),
        ("store_campaigns", "channel", values.channels, "channel dimension"),
    ]

    def rows_of(table: str, column: str, known: DataFrame, parent: str) -> DataFrame:
        found = values.of(table, column).join(known.withColumn("hit", F.lit(True)), "v", "left")
        return found.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("source_rows"),
                         F.coalesce(F.sum(F.when(F.col("hit"), F.col("n"))), F.lit(0)).alias("matched_rows")).select(
            F.lit(f"{SHORT[table]}.{column} -> {parent}").alias("relationship"), "source_rows", "matched_rows")

    rows = union_all([rows_of(*spec) for spec in specs])
    un = F.col("source_rows") - F.col("matched_rows")
    return rows.select("relationship", "source_rows", "matched_rows", un.alias("unmatched_rows"),
                       F.coalesce(F.try_divide(F.col("matched_rows").cast("double"), F.col("source_rows")),
                                  F.lit(0.0)).alias("match_rate"),
                       F.when(un == 0, "OK").otherwise("Need Review").alias("status"))


def grain_validation(wh: Warehouse) -> DataFrame:
    """Uniqueness and NULL key parts at the declared grain of orders, lines and stock."""
    specs = [("store_orders", ["sale_id"]), ("store_order_lines", ["item_id"]), ("store_stock", ["product_id", "country"])]
    frames = []
    for t, keys in specs:
        df = _src(wh, t).select(*keys)
        g = duplicate_key_counts(df, keys)
        nulls = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()
        agg = g.agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_keys"),
                    F.coalesce(F.sum(F.when(nulls, F.col("n"))), F.lit(0)).alias("null_key_rows"))
        frames.append(agg.select(F.lit(t).alias("table_name"), F.lit(", ".join(keys)).alias("key_columns"),
                                 F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                                 F.col("distinct_keys").cast("bigint"), F.col("null_key_rows").cast("bigint")))
    rows = union_all(frames)
    return rows.withColumn("is_unique", (F.col("distinct_keys") == F.col("rows")) & (F.col("null_key_rows") == 0))


def items_per_order(wh: Warehouse) -> DataFrame:
    """How many orders have each number of landed lines."""
    per = wh.source("store_order_lines").filter(F.col("sale_id").isNotNull()).groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("lines_per_order"))
    return per.groupBy("lines_per_order").agg(F.count(F.lit(1)).alias("orders"))


def _num(c: str) -> Column:
    return profile_number(c, 24, 4)


def _row_rules() -> list[tuple[str, str, Column, str]]:
    """Source table, rule, condition and example column of the rules that look at one row."""
    line_gap = F.abs(_num("item_total") - _num("quantity") * _num("unit_price"))
    return [
        ("store_customers", "customer_id null", F.col("customer_id").isNull(), "customer_id"),
        ("store_customers", "signup_date invalid", to_date_iso("signup_date").isNull(), "signup_date"),
        ("store_customers", "country null", F.col("country").isNull(), "country"),
        ("store_products", "catalog_price <= 0", _num("catalog_price") <= 0, "catalog_price"),
        ("store_products", "cost_price < 0", _num("cost_price") < 0, "cost_price"),
        ("store_products", "cost_price > catalog_price", _num("cost_price") > _num("catalog_price"), "product_id"),
        ("store_orders", "total_amount < 0", _num("total_amount") < 0, "total_amount"),
        ("store_order_lines", "quantity <= 0", _num("quantity") <= 0, "quantity"),
        ("store_order_lines", "item_total != quantity * unit_price", line_gap > F.lit(0.01), "item_id"),
        ("store_stock", "stock_quantity < 0", _num("stock_quantity") < 0, "stock_quantity"),
        ("store_campaigns", "start_date > end_date", to_date_iso("start_date") > to_date_iso("end_date"), "campaign_id"),
    ]


def invalid_value_profile(wh: Warehouse) -> DataFrame:
    """Sixteen source-level validity rules with counts, rates and up to five examples.

    One pass per table finds the rows that break its own rules; keys without a
    parent are found among the distinct values of their column.
    """
    values = ValueCounts(wh)
    products = values.known("product_id", "store_products")
    key_rules = [
        ("store_orders", "customer_id not in customers", "customer_id", values.known("customer_id", "store_customers")),
        ("store_order_lines", "sale_id not in sales", "sale_id", values.known("sale_id", "store_orders")),
        ("store_order_lines", "product_id not in products", "product_id", products),
        ("store_stock", "product_id not in products", "product_id", products),
        ("store_campaigns", "channel not in channel dimension", "channel", values.channels),
    ]
    row_rules = _row_rules()
    labels = [(table, rule) for table, rule, *_ in row_rules + key_rules]
    tables = list(dict.fromkeys(table for table, _ in labels))
    broken = [offending(_src(wh, t), [(i, fails, F.col(example)) for i, (table, _, fails, example)
                                      in enumerate(row_rules) if table == t]) for t in tables]
    broken += [values.missing(table, column, known).select(F.lit(i).alias("r"), "v", "n")
               for i, (table, _, column, known) in enumerate(key_rules, len(row_rules))]
    sizes = union_all([wh.source(t).agg(F.count(F.lit(1)).alias("rows")).withColumn("source", F.lit(t)) for t in tables])
    rules = wh.spark.createDataFrame([(i, t, PROFILE_NAMES.get(t, SHORT[t]), rule) for i, (t, rule) in enumerate(labels)],
                                     "r int, source string, table_name string, rule string")
    found = rules.join(sizes, "source").join(totals_and_samples(union_all(broken)), "r", "left")
    count = F.coalesce("issue_count", F.lit(0))
    return found.select("table_name", "rule", count.alias("invalid_count"),
                        F.coalesce(F.try_divide(count.cast("double"), F.col("rows")), F.lit(0.0)).alias("invalid_rate"),
                        F.coalesce("sample_values", F.lit("")).alias("example_values"))


def order_reconciliation(wh: Warehouse) -> DataFrame:
    """Per landed order row: line total sum, difference and whether it reconciles within 0.01."""
    orders = _src(wh, "store_orders").select("sale_id", profile_number("total_amount", 14, 2).alias("total_amount"))
    lines = (_src(wh, "store_order_lines").filter(F.col("sale_id").isNotNull())
             .groupBy("sale_id").agg(F.sum(profile_number("item_total", 14, 2)).cast("decimal(24,2)").alias("line_sum")))
    j = orders.join(lines, "sale_id", "left")
    diff = (F.col("total_amount") - F.coalesce("line_sum", F.lit(0))).cast("decimal(24,2)")
    return j.select("sale_id", "total_amount", "line_sum", diff.alias("amount_diff")).withColumn(
        "is_reconciled", F.coalesce(F.abs("amount_diff") <= F.lit(0.01), F.lit(False)))


def reconciliation_summary(rec: DataFrame) -> DataFrame:
    """Reconciled and unreconciled orders, rate and total absolute gap."""
    agg = rec.agg(F.count_if(F.col("is_reconciled")).alias("reconciled"),
                  F.count_if(~F.col("is_reconciled")).alias("unreconciled"),
                  F.count(F.lit(1)).alias("__n"),
                  F.coalesce(F.sum(F.abs("amount_diff")), F.lit(0)).cast("decimal(24,2)").alias("total_abs_diff"))
    return agg.select("reconciled", "unreconciled",
                      F.try_divide(F.col("reconciled").cast("double"), F.col("__n")).alias("reconciled_rate"),
                      "total_abs_diff")


def largest_gaps(rec: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` order rows with the largest absolute reconciliation gap."""
    return rec.filter(F.col("amount_diff").isNotNull()).orderBy(F.abs("amount_diff").desc(), "sale_id").limit(k)


def _line_numbers(wh: Warehouse) -> DataFrame:
    lines = _src(wh, "store_order_lines")
    prods = _src(wh, "store_products").select(
        F.col("product_id").alias("__pid"), "category", "brand", _num("cost_price").alias("cost_price"))
    j = lines.join(prods, lines["product_id"] == prods["__pid"], "left")
    q, op, it, cp = _num("quantity"), _num("original_price"), _num("item_total"), F.col("cost_price")
    gross, cost = q * op, q * cp
    return j.select(
        "item_id", "sale_id", "product_id", "category", "brand",
        q.alias("quantity"), op.alias("original_price"), _num("unit_price").alias("unit_price"),
        it.alias("item_total"), _num("discount_applied").alias("discount_applied"),
        to_percent("discount_percent").alias("discount_percent"), cp.alias("cost_price"),
        gross.alias("gross_amount"), it.alias("net_amount"), (gross - it).alias("discount_amount"),
        cost.alias("cost_amount"), (it - cost).alias("gross_profit"),
        F.when(it != 0, F.try_divide((it - cost).cast("double"), it.cast("double"))).alias("gross_margin"))


def line_measures_preview(wh: Warehouse) -> DataFrame:
    """W11's measures on unvalidated landed lines, products attached by left join."""
    n = _line_numbers(wh)
    d = lambda c: F.col(c).cast("double").alias(c)
    return n.select("item_id", "sale_id", "product_id", "category", "brand", d("quantity"), d("gross_amount"),
                    d("net_amount"), d("discount_amount"), d("cost_amount"), d("gross_profit"), d("gross_margin"))


def category_revenue_preview(preview: DataFrame) -> DataFrame:
    """Revenue and profit per landed category (variants stay separate)."""
    return preview.filter(F.col("category").isNotNull()).groupBy("category").agg(
        F.coalesce(F.sum("net_amount"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("gross_profit"), F.lit(0.0)).alias("profit"))


def _long(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                             F.col(c).cast("double").alias("value")) for c in cols])
    return df.select(F.explode(arr).alias("x")).select("x.*").filter(F.col("value").isNotNull())


def outlier_profile(wh: Warehouse) -> DataFrame:
    """Quartiles, tails and 1.5 x IQR outliers for ten landed measures."""
    lines = _line_numbers(wh)
    long = union_all([
        _long(lines, "line_measures_preview", ["quantity", "original_price", "unit_price", "item_total",
                                               "discount_applied", "discount_percent", "gross_profit",
                                               "gross_margin"]),
        _long(_src(wh, "store_orders").select(_num("total_amount").alias("total_amount")), "store_orders",
              ["total_amount"]),
        _long(_src(wh, "store_stock").select(_num("stock_quantity").alias("stock_quantity")), "store_stock",
              ["stock_quantity"]),
    ])
    keys = ["table_name", "column_name"]
    q = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("min"), F.avg("value").alias("mean"),
        F.max("value").alias("max"))
    q = q.join(percentiles(long, keys, "value", [0.01, 0.25, 0.5, 0.75, 0.99]).withColumnRenamed("percentiles", "__p"), keys)
    q = q.select(*keys, "n", "min", F.col("__p")[1].alias("q1"), F.col("__p")[2].alias("median"), "mean",
                 F.col("__p")[3].alias("q3"), "max", F.col("__p")[0].alias("p01"), F.col("__p")[4].alias("p99"))
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(*keys, (F.col("q1") - 1.5 * iqr).alias("lo"), (F.col("q3") + 1.5 * iqr).alias("hi"))
    out = long.join(F.broadcast(fences), keys).groupBy(*keys).agg(
        F.count_if((F.col("value") < F.col("lo")) | (F.col("value") > F.col("hi"))).alias("outlier_count"))
    j = q.join(out, keys)
    return j.select(*keys, "n", "min", "q1", "median", "mean", "q3", "max", "p01", "p99", "outlier_count",
                    (F.col("outlier_count") / F.col("n")).alias("outlier_rate"))


def describe(long: DataFrame, keys: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per group of a long table."""
    g = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    g = g.join(percentiles(long, keys, "value", [0.25, 0.5, 0.75]).withColumnRenamed("percentiles", "__p"), keys)
    return g.select(*keys, "n", "mean", F.when(F.col("n") >= 2, F.col("std")).alias("std"), "min",
                    F.col("__p")[0].alias("p25"), F.col("__p")[1].alias("p50"), F.col("__p")[2].alias("p75"), "max")


def describe_measures(wide: DataFrame, inventory: DataFrame, features: DataFrame) -> DataFrame:
    """Descriptive statistics of sales, stock and customer measures."""
    from vestis.plans.customers import FEATURES

    def lng(df, source, cols):
        arr = F.array(*[F.struct(F.lit(source).alias("source"), F.lit(c).alias("column_name"),
                                 F.col(c).cast("double").alias("value")) for c in cols])
        return df.select(F.explode(arr).alias("x")).select("x.*").filter(F.col("value").isNotNull())

    long = union_all([
        lng(wide, "sales_wide", ["quantity", "net_amount", "gross_profit", "discount_percent", "line_margin"]),
        lng(inventory, "fact_inventory", ["stock_quantity"]),
        lng(features, "customer_features", FEATURES),
    ])
    return describe(long, ["source", "column_name"])


def histogram(long: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width bin counts per ``series`` of a (series, value) table, empty bins included."""
    rng = long.groupBy("series").agg(F.min("value").alias("mn"), F.max("value").alias("mx"))
    same = F.col("mn") == F.col("mx")
    rng = rng.select("series", F.when(same, F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
                     F.when(same, F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    b = F.least(F.floor((F.col("value") - F.col("lo")) / width) + 1, F.lit(bins)).cast("int")
    # Rounding may put a value beside its bin; the edges as returned decide.
    b = (b + ((b < bins) & (F.col("value") >= F.col("lo") + b * width)).cast("int")
         - ((b > 1) & (F.col("value") < F.col("lo") + (b - 1) * width)).cast("int"))
    counts = long.join(F.broadcast(rng), "series").select("series", b.alias("bin")).groupBy("series", "bin").agg(
        F.count(F.lit(1)).alias("count"))
    grid = rng.select("series", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    w = (F.col("hi") - F.col("lo")) / bins
    grid = grid.select("series", F.col("bin").cast("int"), (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
                       F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * w).alias("upper"))
    j = grid.join(counts, ["series", "bin"], "left")
    return j.select("series", "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def histogram_bins(orders: DataFrame, features: DataFrame, bins: int = 30) -> DataFrame:
    """30-bin histograms of order value and of recency, frequency and spend."""
    def lng(df, cols):
        arr = F.array(*[F.struct(F.lit(c).alias("series"), F.col(c).cast("double").alias("value")) for c in cols])
        return df.select(F.explode(arr).alias("x")).select("x.*").filter(F.col("value").isNotNull())

    long = union_all([lng(orders, ["total_amount"]), lng(features, ["recency_days", "frequency", "monetary"])])
    return histogram(long, bins)


def approx_measure_quantiles(wh: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Monthly approximate quantiles (rank error below 1%) of order value and line net amount."""
    month = lambda c: F.format_string("%04d-%02d", (F.col(c) / 10000).cast("int"), ((F.col(c) / 100) % 100).cast("int"))
    long = union_all([
        wh.fact_order.select(F.lit("total_amount").alias("series"), month("sale_date_key").alias("year_month"),
                             F.col("total_amount").cast("double").alias("value")),
        wh.fact_sales.select(F.lit("net_amount").alias("series"), month("sale_date_key").alias("year_month"),
                             F.col("net_amount").cast("double").alias("value")),
    ]).filter(F.col("value").isNotNull())
    g = long.groupBy("series", "year_month").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("__q"),
        F.avg("value").alias("mean"))
    return g.select("series", "year_month", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
                    F.col("__q")[2].alias("p99"), "mean")
