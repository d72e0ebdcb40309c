"""Sales reports over the star schema.

``sales_wide`` joins each sales line to all its dimensions once; the reports
aggregate it. Revenue is the sum of net amounts, profit the sum of gross
profit, orders the distinct count of sale ids, average order value revenue
over orders and margin profit over revenue (NULL when revenue is 0).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vestis.functions.rules import valid_rows
from vestis.operators.keys import dense_index
from vestis.operators.percentiles import medians
from vestis.plans.context import Warehouse

SUM = "decimal(24,2)"
CALENDAR = ["full_date", "day_of_week", "day_name", "day_of_month", "week_of_year", "month_number", "month_name",
            "quarter_number", "year_number", "is_weekend"]
FACT_SALES_COLUMNS = ["sales_key", "item_id", "sale_id", "sale_date_key", "customer_key", "product_key",
                      "channel_key", "campaign_key", "quantity", "original_price", "unit_price", "gross_amount",
                      "net_amount", "discount_amount", "discount_percent", "cost_amount", "gross_profit",
                      "is_discounted"]


def ratio(num, den) -> Column:
    """``num / den`` as double, NULL when ``den`` is 0 or NULL."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))


def sales_wide(wh: Warehouse, columns: Sequence[str] | None = None) -> DataFrame:
    """Sales lines with product, customer, channel, calendar, country and campaign attributes.

    With ``columns`` only those are returned, and only the dimensions that hold
    them are looked up.
    """
    def wanted(*names: str) -> list[str]:
        return [n for n in names if columns is None or n in columns]

    country = wanted("country")
    # Customers come first, as the lines are moved to them while they are still narrow.
    lookups = [
        (wh.dim_customer, "customer_key", wanted("customer_id", "age_range") + (["geography_key"] if country else [])),
        (wh.dim_geography, "geography_key", country),
        (wh.dim_product, "product_key", wanted("product_name", "category", "brand", "color", "size")),
        (wh.dim_channel, "channel_key", wanted("channel_name")),
        (wh.dim_date.withColumnRenamed("date_key", "sale_date_key"), "sale_date_key", wanted(*CALENDAR)),
        (wh.dim_campaign, "campaign_key", wanted("campaign_name")),
    ]
    j = wh.fact_sales
    for dimension, key, names in lookups:
        if names:
            j = j.join(dimension.select(key, *names), key, "left")
    made = {"campaign_name": lambda: F.coalesce("campaign_name", F.lit("No Campaign")).alias("campaign_name"),
            "line_margin": lambda: ratio("gross_profit", "net_amount").alias("line_margin")}
    return j.select(*(made[c]() if c in made else F.col(c) for c in wanted(
        *FACT_SALES_COLUMNS, "product_name", "category", "brand", "color", "size", "customer_id", "age_range",
        "channel_name", *CALENDAR, "country", "campaign_name", "line_margin")))


def _measures(extra: list | None = None) -> list[Column]:
    return [
        F.sum("net_amount").cast(SUM).alias("revenue"),
        F.sum("gross_profit").cast(SUM).alias("profit"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.count_distinct("sale_id").alias("orders"),
        *(extra or []),
    ]


def _avg_discount() -> Column:
    return F.avg("discount_percent").cast("double").alias("avg_discount")


def grouped(wide: DataFrame, keys: list[str], extra: list | None = None) -> DataFrame:
    """Revenue, profit, quantity and orders per group; groups with a NULL key part are dropped."""
    rows = wide
    for k in keys:
        rows = rows.filter(F.col(k).isNotNull())
    return rows.groupBy(*keys).agg(*_measures(extra))


def sales_kpis(wide: DataFrame) -> DataFrame:
    """Revenue, orders, quantity, average order value, profit and margin over all lines."""
    agg = wide.agg(*_measures())
    return agg.select("revenue", "orders", "quantity", ratio("revenue", "orders").alias("aov"), "profit",
                      ratio("profit", "revenue").alias("margin"))


def monthly_sales(wide: DataFrame) -> DataFrame:
    """Revenue, orders and quantity per month with first, last and active days."""
    g = grouped(wide, ["year_number", "month_number"], [
        F.min("full_date").alias("first_date"), F.max("full_date").alias("last_date"),
        F.count_distinct("full_date").alias("active_days")])
    return g.select("year_number", "month_number",
                    F.format_string("%04d-%02d", "year_number", "month_number").alias("label"),
                    "revenue", "orders", "quantity", "first_date", "last_date", "active_days")


def sales_by_country(wide: DataFrame) -> DataFrame:
    """Revenue, profit, orders, quantity, AOV and margin per customer country, ranked by revenue."""
    g = grouped(wide, ["country"])
    g = dense_index(g, "rank_by_revenue", [F.col("revenue").desc(), F.col("country").asc()])
    return g.select("country", "revenue", "profit", "orders", "quantity", ratio("revenue", "orders").alias("aov"),
                    ratio("profit", "revenue").alias("margin"), F.col("rank_by_revenue").cast("int"))


def sales_by_channel(wide: DataFrame) -> DataFrame:
    """Per channel: revenue, profit, orders, quantity, AOV, margin and mean line discount."""
    g = grouped(wide, ["channel_name"], [_avg_discount()])
    return g.select("channel_name", "revenue", "profit", "orders", "quantity",
                    ratio("revenue", "orders").alias("aov"), ratio("profit", "revenue").alias("margin"),
                    "avg_discount")


def sales_by_category(wide: DataFrame) -> DataFrame:
    """Per category: revenue, profit, quantity, orders, mean discount and margin."""
    g = grouped(wide, ["category"], [_avg_discount()])
    return g.select("category", "revenue", "profit", "quantity", "orders", "avg_discount",
                    ratio("profit", "revenue").alias("margin"))


def sales_by_product(wide: DataFrame) -> DataFrame:
    """Per (product name, category, brand) group: the same measures as per category."""
    g = grouped(wide, ["product_name", "category", "brand"], [_avg_discount()])
    return g.select("product_name", "category", "brand", "revenue", "profit", "quantity", "orders",
                    "avg_discount", ratio("profit", "revenue").alias("margin"))


def top_products(by_product: DataFrame, k: int = 10) -> DataFrame:
    """The top ``k`` product groups by revenue, by profit and by quantity."""
    frames = []
    for measure in ["revenue", "profit", "quantity"]:
        order = [F.col(measure).desc(), "product_name", "category", "brand"]
        top = by_product.orderBy(*order).limit(k)
        ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
        frames.append(ranked.select(F.lit(measure).alias("measure"), "position", "product_name", "category",
                                    "brand", "revenue", "profit", "quantity"))
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def quadrant_labels(df: DataFrame, x: str, y: str, x_label: str, y_label: str, out: str = "quadrant") -> DataFrame:
    """Label rows High or Low in two measures against their medians.

    The two medians are one-row aggregates joined back by broadcast; a NULL in
    the second measure gives Low - Low.
    """
    med = medians(df, __mx=x, __my=y)
    j = df.crossJoin(F.broadcast(med))
    hx = F.when(F.col(x) >= F.col("__mx"), "High").otherwise("Low")
    hy = F.when(F.col(y) >= F.col("__my"), "High").otherwise("Low")
    label = F.when(F.col(y).isNull(), F.lit(f"Low {x_label} - Low {y_label}")).otherwise(
        F.concat(hx, F.lit(f" {x_label} - "), hy, F.lit(f" {y_label}")))
    return j.withColumn(out, label).drop("__mx", "__my")


def product_quadrants(by_product: DataFrame) -> DataFrame:
    """Products, revenue, profit and quantity per revenue-margin quadrant."""
    lab = quadrant_labels(by_product, "revenue", "margin", "Revenue", "Margin")
    return lab.groupBy("quadrant").agg(
        F.count(F.lit(1)).alias("products"), F.sum("revenue").cast(SUM).alias("revenue"),
        F.sum("profit").cast(SUM).alias("profit"), F.sum("quantity").cast("bigint").alias("quantity"))


def campaign_performance(wh: Warehouse) -> DataFrame:
    """Lines, revenue and profit per campaign name, unattributed lines apart."""
    j = wh.fact_sales.join(wh.dim_campaign.select("campaign_key", "campaign_name"), "campaign_key", "left")
    name = F.coalesce("campaign_name", F.lit("No Campaign / Unmapped"))
    return j.groupBy(name.alias("campaign_name")).agg(
        F.count(F.lit(1)).alias("line_items"), F.sum("net_amount").cast(SUM).alias("revenue"),
        F.sum("gross_profit").cast(SUM).alias("gross_profit"))


def revenue_by_month_channel(wh: Warehouse) -> DataFrame:
    """Order-header revenue and orders per year, month and channel."""
    j = (wh.fact_order
         .join(wh.dim_date.select(F.col("date_key").alias("sale_date_key"), "year_number", "month_number"),
               "sale_date_key")
         .join(wh.dim_channel.select("channel_key", "channel_name"), "channel_key"))
    return j.groupBy("year_number", "month_number", "channel_name").agg(
        F.sum("total_amount").cast(SUM).alias("revenue"), F.sum("order_count").cast("bigint").alias("orders"))


def sales_by_month_category_country(wh: Warehouse) -> DataFrame:
    """Gross, discount, net and profit per year, month, category and customer country."""
    j = (wh.fact_sales
         .join(wh.dim_date.select(F.col("date_key").alias("sale_date_key"), "year_number", "month_number"),
               "sale_date_key")
         .join(wh.dim_product.select("product_key", "category"), "product_key")
         .join(wh.dim_customer.select("customer_key", "geography_key"), "customer_key")
         .join(wh.dim_geography.select("geography_key", "country"), "geography_key"))
    return j.groupBy("year_number", "month_number", "category", "country").agg(
        F.sum("gross_amount").cast(SUM).alias("total_gross"),
        F.sum("discount_amount").cast(SUM).alias("total_discount"),
        F.sum("net_amount").cast(SUM).alias("total_net"),
        F.sum("gross_profit").cast(SUM).alias("total_profit"),
    ).orderBy(F.col("total_net").desc())


def top_customers_per_month(wh: Warehouse, k: int = 10) -> DataFrame:
    """Customers whose monthly revenue ranks within the top ``k``, ties kept.

    Revenue is summed per customer and month first; the rank filter is applied
    per month, and Spark limits each partition to the top rows before the
    month shuffle, so a busy month never gathers all of its customers.
    """
    j = (wh.fact_sales.select("sale_date_key", "customer_key", "net_amount")
         .join(wh.dim_date.select(F.col("date_key").alias("sale_date_key"), "year_number", "month_number"),
               "sale_date_key")
         .join(wh.dim_customer.select("customer_key", "customer_id"), "customer_key"))
    per = j.groupBy("customer_id", "year_number", "month_number").agg(
        F.sum("net_amount").cast(SUM).alias("customer_revenue"))
    w = Window.partitionBy("year_number", "month_number").orderBy(F.col("customer_revenue").desc())
    ranked = per.withColumn("revenue_rank", F.rank().over(w).cast("int")).filter(F.col("revenue_rank") <= k)
    return ranked.select("customer_id", "year_number", "month_number", "customer_revenue", "revenue_rank")


def discount_level_effects(wide: DataFrame) -> DataFrame:
    """Mean and total quantity, mean line margin and lines per discount level."""
    rows = wide.filter(F.col("discount_percent").isNotNull())
    return rows.groupBy("discount_percent").agg(
        F.avg("quantity").cast("double").alias("avg_quantity"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.avg("line_margin").alias("avg_margin"),
        F.count(F.lit(1)).alias("lines"))


def order_kpis(wh: Warehouse) -> DataFrame:
    """Revenue, order rows and average order value from order headers."""
    agg = wh.fact_order.agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast(SUM).alias("revenue"),
                            F.count(F.lit(1)).alias("orders"))
    return agg.select("revenue", "orders", ratio("revenue", "orders").alias("aov"))


def warehouse_kpis(wh: Warehouse) -> DataFrame:
    """Eight headline figures as (kpi, value) rows."""
    val = "decimal(38,2)"
    fo = wh.fact_order.agg(F.sum("total_amount").cast(val).alias("a"), F.sum("order_count").cast(val).alias("b"))
    fs = wh.fact_sales.agg(F.sum("net_amount").cast(val).alias("c"), F.sum("quantity").cast(val).alias("d"),
                           F.sum("gross_profit").cast(val).alias("e"))
    cu = wh.dim_customer.agg(F.count(F.lit(1)).cast(val).alias("f"))
    pr = wh.dim_product.agg(F.count(F.lit(1)).cast(val).alias("g"))
    inv = wh.fact_inventory.agg(F.sum("stock_quantity").cast(val).alias("h"))
    row = fo.crossJoin(fs).crossJoin(cu).crossJoin(pr).crossJoin(inv)
    names = [("Revenue from fact_order", "a"), ("Revenue from fact_sales", "c"), ("Orders", "b"),
             ("Customers", "f"), ("Products", "g"), ("Quantity Sold", "d"), ("Gross Profit", "e"),
             ("Inventory Quantity", "h")]
    return row.select(F.explode(F.array(*[F.struct(F.lit(n).alias("kpi"), F.col(c).alias("value"))
                                          for n, c in names])).alias("x")).select("x.kpi", "x.value")


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products in the same order and how much more often than by chance.

    ``lines`` are staged order lines; an order counts a product once.
    """
    held = valid_rows(lines).select("sale_id", "product_id").distinct()
    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = held.agg(F.count_distinct("sale_id").alias("total"))
    a, b = (held.withColumnRenamed("product_id", name) for name in ("product_a", "product_b"))
    together = (a.join(b, "sale_id").filter("product_a < product_b").groupBy("product_a", "product_b")
                .agg(F.count(F.lit(1)).alias("orders_together")))
    j = (together.join(orders.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
         .join(orders.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
         .crossJoin(F.broadcast(total)))
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return j.select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * F.col("total") / chance).alias("lift"))


def dashboard_kpis(wh: Warehouse) -> DataFrame:
    """Sales, orders and customers per month and country, with totals over either and both.

    The key that a total spans is NULL. Sums are added up from the months and
    countries; customers and products are counted anew for every total.
    """
    keys = ["month", "country"]
    months = wh.dim_date.select("date_key", F.trunc("full_date", "month").alias("month"))
    countries = wh.dim_customer.select("customer_key", "geography_key").join(
        wh.dim_geography.select("geography_key", "country"), "geography_key").select("customer_key", "country")

    def placed(fact: DataFrame, day: str) -> DataFrame:
        return fact.join(months, fact[day] == months["date_key"]).join(countries, "customer_key")

    sales = placed(wh.fact_sales, "sale_date_key")
    sums = [
        sales.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("net_amount", "quantity", "discount_amount", "gross_amount",
                                                               "gross_profit")]),
        placed(wh.fact_order, "sale_date_key").groupBy(*keys).agg(F.sum("order_count").alias("orders"),
                                                                  F.sum("total_amount").alias("total_amount")),
        placed(wh.fact_customer_activity, "activity_date_key").groupBy(*keys).agg(F.sum("signup_count").alias("new_customers")),
    ]
    counts = [sales.select(*keys, key).distinct().cube(*keys).agg(F.count_distinct(key).alias(name))
              for key, name in (("customer_key", "active_customers"), ("product_key", "products_sold"))]
    totals = [s.cube(*keys).agg(*[F.sum(c).alias(c) for c in s.columns if c not in keys]) for s in sums]
    parts = totals[0]
    for part in totals[1:] + counts:
        parts = parts.unionByName(part, allowMissingColumns=True)
    k = parts.groupBy(*keys).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in parts.columns if c not in keys])
    whole = lambda c: F.col(c).cast("bigint").alias(c)
    return k.select(
        *keys, F.col("net_amount").cast(SUM).alias("revenue"), whole("quantity"),
        ratio("discount_amount", "gross_amount").alias("discount_rate"), ratio("gross_profit", "net_amount").alias("margin"),
        whole("active_customers"), whole("products_sold"), whole("orders"),
        ratio("total_amount", "orders").alias("avg_order_value"), whole("new_customers"))
