"""Customer behaviour: date range, order frequency, RFM features and Pareto curve."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vestis.operators.keys import dense_index, running_sum
from vestis.plans.context import Warehouse
from vestis.plans.sales import SUM, ratio

FEATURES = ["recency_days", "frequency", "monetary", "avg_order_value", "tenure_days", "discount_usage_pct"]


def orders_with_dates(wh: Warehouse) -> DataFrame:
    """Order rows with their sale day."""
    return wh.fact_order.join(
        wh.dim_date.select(F.col("date_key").alias("sale_date_key"), F.col("full_date").alias("sale_date")),
        "sale_date_key")


def sales_date_range(wh: Warehouse) -> DataFrame:
    """First and last order day, their span and the snapshot day (last + 1)."""
    agg = orders_with_dates(wh).agg(F.min("sale_date").alias("min_sale_date"),
                                    F.max("sale_date").alias("max_sale_date"))
    return agg.select("min_sale_date", "max_sale_date",
                      F.datediff("max_sale_date", "min_sale_date").cast("int").alias("date_span_days"),
                      F.date_add("max_sale_date", 1).alias("snapshot_date"))


def order_frequency(wh: Warehouse) -> DataFrame:
    """Active, inactive and repeat customers and the repeat share."""
    per = wh.fact_order.groupBy("customer_key").agg(F.count(F.lit(1)).alias("n"))
    a = per.agg(F.count(F.lit(1)).alias("active"), F.count_if(F.col("n") >= 2).alias("repeat"),
                F.max("n").alias("max_orders"))
    inactive = wh.dim_customer.select("customer_key").join(per, "customer_key", "left_anti").agg(
        F.count(F.lit(1)).alias("inactive"))
    row = a.crossJoin(inactive)
    return row.select("active", "inactive", "repeat", ratio("repeat", "active").alias("repeat_share"),
                      F.col("max_orders").cast("bigint"))


def churn_feasibility(wh: Warehouse, days: int = 60) -> DataFrame:
    """Enough history (span >= 2 x days) and enough repeat buyers (>= 10%)."""
    row = sales_date_range(wh).select("date_span_days").crossJoin(order_frequency(wh).select("repeat_share"))
    span_ok = F.coalesce(F.col("date_span_days") >= 2 * days, F.lit(False))
    repeat_ok = F.coalesce(F.col("repeat_share") >= 0.10, F.lit(False))
    return row.select("date_span_days", "repeat_share", span_ok.alias("span_ok"), repeat_ok.alias("repeat_ok"),
                      (span_ok & repeat_ok).alias("feasible"))


def customer_features(wh: Warehouse) -> DataFrame:
    """One row per customer with orders: recency, frequency, spend, AOV, tenure, channel, discount use.

    The preferred channel is an aggregate (most order rows, ties to the smaller
    name) rather than a ranking window, so a customer with a very large order
    history is reduced map-side.
    """
    orders = orders_with_dates(wh).join(wh.dim_channel.select("channel_key", "channel_name"), "channel_key", "left")
    per = orders.groupBy("customer_key").agg(
        F.max("sale_date").alias("last_purchase_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_amount").cast(SUM).alias("monetary"),
        F.count_if(F.col("is_discounted")).alias("discounted"),
    )
    by_channel = (orders.filter(F.col("channel_name").isNotNull())
                  .groupBy("customer_key", "channel_name").agg(F.count(F.lit(1)).alias("n"))
                  .groupBy("customer_key").agg(
                      F.min_by("channel_name", F.struct((-F.col("n")).alias("m"), F.col("channel_name"))).alias(
                          "preferred_channel")))
    snap = sales_date_range(wh).select("snapshot_date")
    cust = (wh.dim_customer.filter(F.col("is_current"))
            .select("customer_key", "customer_id", "age_range", "signup_date", "geography_key")
            .join(wh.dim_geography.select("geography_key", "country"), "geography_key", "left"))
    j = (per.join(cust, "customer_key").join(by_channel, "customer_key", "left").crossJoin(F.broadcast(snap)))
    return j.select(
        "customer_key", "customer_id", "age_range", "country", "signup_date", "last_purchase_date",
        F.greatest(F.datediff("snapshot_date", "last_purchase_date"), F.lit(1)).cast("int").alias("recency_days"),
        "frequency", "monetary",
        ratio("monetary", "frequency").alias("avg_order_value"),
        F.greatest(F.datediff("last_purchase_date", "signup_date"), F.lit(0)).cast("int").alias("tenure_days"),
        "preferred_channel",
        F.round(F.col("discounted").cast("decimal(20,0)") * 100 / F.col("frequency").cast("decimal(20,0)"), 2)
        .cast("double").alias("discount_usage_pct"),
    )


def scale_rfm(features: DataFrame) -> DataFrame:
    """z-scores (population deviation) of recency, ln(1 + frequency) and ln(1 + spend)."""
    rows = features.filter(F.col("recency_days").isNotNull() & F.col("frequency").isNotNull()
                           & F.col("monetary").isNotNull())
    vals = rows.select("customer_key", F.col("recency_days").cast("double").alias("r"),
                       F.log1p(F.col("frequency").cast("double")).alias("f"),
                       F.log1p(F.col("monetary").cast("double")).alias("m"))
    stats = vals.agg(*[F.avg(c).alias(f"mu_{c}") for c in "rfm"], *[F.stddev_pop(c).alias(f"sd_{c}") for c in "rfm"])
    j = vals.crossJoin(F.broadcast(stats))

    def z(c):
        sd = F.col(f"sd_{c}")
        return F.when(sd > 0, (F.col(c) - F.col(f"mu_{c}")) / sd).otherwise(F.lit(0.0))

    return j.select("customer_key", z("r").alias("z_recency"), z("f").alias("z_frequency"), z("m").alias("z_monetary"))


def pareto_curve(features: DataFrame, pct: float = 80.0) -> DataFrame:
    """Customers by spend with cumulative revenue, shares and the cut-off row."""
    rows = features.select("customer_key", F.col("monetary").cast(SUM).alias("monetary"))
    pos = dense_index(rows, "position", [F.col("monetary").desc(), F.col("customer_key").asc()])
    cum = running_sum(pos, "monetary", "cumulative_revenue", ["position"])
    totals = rows.agg(F.sum("monetary").alias("__total"), F.count(F.lit(1)).alias("__n"))
    j = cum.crossJoin(F.broadcast(totals))
    share = F.try_divide(F.col("cumulative_revenue").cast("double") * 100.0, F.col("__total").cast("double"))
    j = j.select("position", "customer_key", "monetary", F.col("cumulative_revenue").cast(SUM), share.alias("revenue_share"),
                 (F.col("position") * 100.0 / F.col("__n")).alias("customer_share"))
    cut = j.filter(F.col("revenue_share") >= pct).agg(F.min("position").alias("__cut"))
    return (j.crossJoin(F.broadcast(cut))
            .withColumn("is_cutoff", F.coalesce(F.col("position") == F.col("__cut"), F.lit(False)))
            .drop("__cut"))


def customers_by_order_count(wh: Warehouse) -> DataFrame:
    """How many customers placed one order, two orders and so on, with their cumulative share."""
    per = wh.fact_order.groupBy("customer_key").agg(F.count(F.lit(1)).alias("order_count"))
    counts = per.groupBy("order_count").agg(F.count(F.lit(1)).alias("customers"))
    total = per.agg(F.count(F.lit(1)).alias("total"))
    summed = running_sum(counts, "customers", "up_to", ["order_count"]).crossJoin(F.broadcast(total))
    return summed.select("order_count", "customers", (100 * ratio("customers", "total")).alias("customer_pct"),
                         (100 * ratio("up_to", "total")).alias("cumulative_pct"))


def sales_cohorts(wh: Warehouse) -> DataFrame:
    """Customers by signup month with their orders and revenue by months since signup.

    Orders from before the signup month keep a negative number; month 0 is
    always there, with zeros where nobody bought.
    """
    cohort = wh.dim_customer.select("customer_key", F.trunc("signup_date", "month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    monthly = orders_with_dates(wh).groupBy("customer_key", F.trunc("sale_date", "month").alias("sale_month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))
    since = F.months_between("sale_month", "cohort_month").cast("int")
    bought = monthly.join(cohort, "customer_key").select(
        "cohort_month", since.alias("months_since_signup"), F.lit(1).alias("active"), "orders", "revenue")
    first = sizes.select("cohort_month", F.lit(0).alias("months_since_signup"), F.lit(0).alias("active"),
                         F.lit(0).cast("bigint").alias("orders"), F.lit(0).cast(SUM).alias("revenue"))
    per = bought.unionByName(first).groupBy("cohort_month", "months_since_signup").agg(
        F.sum("active").alias("active_customers"), F.sum("orders").alias("orders"),
        F.sum("revenue").cast(SUM).alias("revenue"))
    return per.join(sizes, "cohort_month").select(
        "cohort_month", "months_since_signup", "cohort_customers", "active_customers", "orders", "revenue",
        (100 * ratio("active_customers", "cohort_customers")).alias("retention_pct"))
