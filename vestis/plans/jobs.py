"""Ready-to-run jobs: each takes a Spark session and a source folder.

A source folder holds the seven landed tables (``store_customers.parquet``
and so on). Jobs over the same folder in one session share one
:class:`~vestis.plans.context.Warehouse`, so the sources are staged and the
star schema built only once. Every job returns a DataFrame; jobs that publish
tables write them to the layered store first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vestis.operators import facts
from vestis.plans import churn as ch
from vestis.plans import customers as cu
from vestis.plans import forecast as fc
from vestis.plans import history as hi
from vestis.plans import inventory as inv
from vestis.plans import pipeline as pl
from vestis.plans import profiling as pr
from vestis.plans import quality as q
from vestis.plans import sales as sa
from vestis.plans import segmentation as sg
from vestis.plans import stats as st
from vestis.plans.context import Warehouse
from vestis.plans.upkeep import SalesUpkeep
from vestis.sources import raw
from vestis.sources.incremental import IncrementalLoader
from vestis.sources.store import catalog_inventory as list_catalog
from vestis.sources.store import table_row_counts as count_tables
from vestis.sources.store import write_table
from vestis.sources.tables import read_source
from vestis.streaming import daily_sales, order_lines
from vestis.streaming.landing import default_locations


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse.of(spark, source_dir)


# staging
def stg_customers(spark, source_dir) -> DataFrame:
    """Typed and validated customers."""
    return _wh(spark, source_dir).staging("stg_customers")


def stg_products(spark, source_dir) -> DataFrame:
    """Typed and validated product catalogue."""
    return _wh(spark, source_dir).staging("stg_products")


def stg_orders(spark, source_dir) -> DataFrame:
    """Typed and validated order headers."""
    return _wh(spark, source_dir).staging("stg_orders")


def stg_order_lines(spark, source_dir) -> DataFrame:
    """Typed and validated order lines."""
    return _wh(spark, source_dir).staging("stg_order_lines")


def stg_stock(spark, source_dir) -> DataFrame:
    """Typed and validated stock rows."""
    return _wh(spark, source_dir).staging("stg_stock")


def stg_campaigns(spark, source_dir) -> DataFrame:
    """Typed and validated campaign calendar."""
    return _wh(spark, source_dir).staging("stg_campaigns")


def stg_channels(spark, source_dir) -> DataFrame:
    """Typed and validated channel list."""
    return _wh(spark, source_dir).staging("stg_channels")


# warehouse
def dim_date(spark, source_dir) -> DataFrame:
    """Gap-free calendar dimension."""
    return _wh(spark, source_dir).dim_date


def dim_geography(spark, source_dir) -> DataFrame:
    """Country dimension."""
    return _wh(spark, source_dir).dim_geography


def dim_channel(spark, source_dir) -> DataFrame:
    """Channel dimension."""
    return _wh(spark, source_dir).dim_channel


def dim_customer(spark, source_dir) -> DataFrame:
    """Customer dimension."""
    return _wh(spark, source_dir).dim_customer


def dim_product(spark, source_dir) -> DataFrame:
    """Product dimension."""
    return _wh(spark, source_dir).dim_product


def dim_campaign(spark, source_dir) -> DataFrame:
    """Campaign dimension."""
    return _wh(spark, source_dir).dim_campaign


def fact_order(spark, source_dir) -> DataFrame:
    """Order fact."""
    return _wh(spark, source_dir).fact_order


def fact_sales(spark, source_dir) -> DataFrame:
    """Sales-line fact."""
    return _wh(spark, source_dir).fact_sales


def fact_inventory(spark, source_dir) -> DataFrame:
    """Inventory snapshot fact."""
    return _wh(spark, source_dir).fact_inventory


def fact_customer_activity(spark, source_dir) -> DataFrame:
    """Daily customer activity fact."""
    return _wh(spark, source_dir).fact_customer_activity


def campaign_attribution(spark, source_dir) -> DataFrame:
    """Valid order lines with their first matching campaign and match count."""
    wh = _wh(spark, source_dir)
    return facts.campaign_attribution(wh.stg, wh.dim_campaign, wh.dim_channel)


def mart_daily_demand(spark, source_dir) -> DataFrame:
    """Publish and return the daily demand mart."""
    return pl.mart_daily_demand(_wh(spark, source_dir))


# pipeline runs
def raw_ingest(spark, source_dir) -> DataFrame:
    """Write the raw layer (replace mode) and return the raw order lines."""
    return raw.raw_ingest(spark, source_dir)


def incremental_raw_load(spark, source_dir) -> DataFrame:
    """Load unseen landing files of the order tables; a rerun loads nothing more."""
    loader = IncrementalLoader(spark, landing=source_dir)
    loader.run(source_dir)
    loader.run(source_dir)
    return loader.summary()


def incremental_warehouse_refresh(spark, source_dir) -> DataFrame:
    """Take the landing files that are new since the last run; the demand mart over all of them."""
    upkeep = SalesUpkeep(spark, source_dir)
    upkeep.run()
    return upkeep.demand()


def order_lines_stream_staging(spark, source_dir) -> DataFrame:
    """Stream landing order lines into staging and return the staged rows."""
    target, progress = default_locations(spark, source_dir, "order_lines_stream", "stg_order_lines")
    return order_lines.order_lines_stream_staging(spark, source_dir, target, progress)


def live_daily_sales(spark, source_dir) -> DataFrame:
    """Stream landed order headers into daily sales per channel, re-sent orders counted once."""
    target, progress = default_locations(spark, source_dir, "daily_sales_groups", "daily_sales")
    return daily_sales.stream_daily_sales(spark, source_dir, target, progress)


def staging_build(spark, source_dir) -> DataFrame:
    """Write all staging tables; total, valid and invalid rows per table."""
    return pl.staging_build(Warehouse.renewed(spark, source_dir))


def warehouse_build(spark, source_dir) -> DataFrame:
    """Write the dimensions and facts; row count per table."""
    return pl.warehouse_build(Warehouse.renewed(spark, source_dir))


def warehouse_refresh(spark, source_dir) -> DataFrame:
    """Full refresh of all layers; row count per written table."""
    return pl.warehouse_refresh(spark, source_dir)


def data_quality_audit(spark, source_dir) -> DataFrame:
    """Run and write the audit table."""
    return pl.data_quality_audit(_wh(spark, source_dir))


def source_profiling(spark, source_dir) -> DataFrame:
    """Write the source profiles and return the readiness summary."""
    return pl.source_profiling(_wh(spark, source_dir))


def customer_segmentation_run(spark, source_dir) -> DataFrame:
    """Cluster customers, name segments and write the segment tables."""
    return pl.customer_segmentation_run(_wh(spark, source_dir))


def churn_run(spark, source_dir) -> DataFrame:
    """Gate, train, evaluate and write the churn model outputs."""
    return pl.churn_run(_wh(spark, source_dir))


def table_row_counts(spark, source_dir) -> DataFrame:
    """Row counts of the 26 refreshed tables (absent tables reported, not raised)."""
    pl.warehouse_refresh(spark, source_dir)
    return count_tables(spark, pl.REFRESH_TABLES)


def catalog_inventory(spark, source_dir) -> DataFrame:
    """Columns and types of every table in the four layers after a refresh."""
    pl.warehouse_refresh(spark, source_dir)
    return list_catalog(spark)


# audit and validation
def dq_duplicate_keys(spark, source_dir) -> DataFrame:
    """Raw rows whose natural key repeats."""
    return q.public(q.dq_duplicate_keys(_wh(spark, source_dir)))


def dq_invalid_rows(spark, source_dir) -> DataFrame:
    """Invalid rows per staging table."""
    return q.public(q.dq_invalid_rows(_wh(spark, source_dir)))


def dq_missing_values(spark, source_dir) -> DataFrame:
    """NULLs per staging column."""
    return q.public(q.dq_missing_values(_wh(spark, source_dir)))


def dq_orphans(spark, source_dir) -> DataFrame:
    """Child keys absent from their parents."""
    return q.public(q.dq_orphans(_wh(spark, source_dir)))


def dq_amount_reconciliation(spark, source_dir) -> DataFrame:
    """Order totals that differ from their line totals."""
    return q.public(q.dq_amount_reconciliation(_wh(spark, source_dir)))


def dq_row_counts(spark, source_dir) -> DataFrame:
    """Fact rows against valid staging rows."""
    return q.public(q.dq_row_counts(_wh(spark, source_dir)))


def dq_null_foreign_keys(spark, source_dir) -> DataFrame:
    """NULL mandatory keys in the facts."""
    return q.public(q.dq_null_foreign_keys(_wh(spark, source_dir)))


def dq_unmapped_campaign(spark, source_dir) -> DataFrame:
    """Sales lines without a campaign (informational)."""
    return q.public(q.dq_unmapped_campaign(_wh(spark, source_dir)))


def dq_negative_measures(spark, source_dir) -> DataFrame:
    """Negative fact measures."""
    return q.public(q.dq_negative_measures(_wh(spark, source_dir)))


def _audit(spark, source_dir) -> DataFrame:
    wh = _wh(spark, source_dir)
    cached = getattr(wh, "_audit", None)
    if cached is None:
        cached = wh._keep(q.data_quality_audit(wh), "data_quality_issues")
        wh._audit = cached
    return cached


def dq_summary(spark, source_dir) -> DataFrame:
    """Audit rules and issues per status and severity."""
    return q.dq_summary(_audit(spark, source_dir))


def dq_open_issues(spark, source_dir) -> DataFrame:
    """Non-passing audit rules, worst first."""
    return q.dq_open_issues(_audit(spark, source_dir))


def fact_reconciliation(spark, source_dir) -> DataFrame:
    """Fact rows against valid staging rows, with pass or fail."""
    return q.fact_reconciliation(_wh(spark, source_dir))


def fk_null_counts(spark, source_dir) -> DataFrame:
    """NULLs in the fact key columns."""
    return q.fk_null_counts(_wh(spark, source_dir))


def validation_gate(spark, source_dir) -> DataFrame:
    """Whether the load passes (non-strict: returns the row)."""
    return q.validation_gate(_wh(spark, source_dir), _audit(spark, source_dir))


def warehouse_duplicate_keys(spark, source_dir) -> DataFrame:
    """Duplicated keys in dimensions and facts."""
    return q.warehouse_duplicate_keys(_wh(spark, source_dir))


def join_fanout_check(spark, source_dir) -> DataFrame:
    """Sales lines before and after the dimension joins."""
    return q.join_fanout_check(_wh(spark, source_dir))


def campaign_channel_mismatch(spark, source_dir) -> DataFrame:
    """Attributed lines whose channel differs from the campaign's."""
    return q.campaign_channel_mismatch(_wh(spark, source_dir))


def campaign_coverage(spark, source_dir) -> DataFrame:
    """Share of sales lines with a campaign."""
    return q.campaign_coverage(_wh(spark, source_dir))


# profiling
def table_overview(spark, source_dir) -> DataFrame:
    """Rows, columns, key and role per source table."""
    return pr.table_overview(_wh(spark, source_dir))


def missing_profile(spark, source_dir) -> DataFrame:
    """Missing values per source column."""
    return pr.missing_profile(_wh(spark, source_dir))


def duplicate_profile(spark, source_dir) -> DataFrame:
    """Rows sharing a natural key per source table."""
    return pr.duplicate_profile(_wh(spark, source_dir))


def relationship_profile(spark, source_dir) -> DataFrame:
    """Matched rows for ten source relationships."""
    return pr.relationship_profile(_wh(spark, source_dir))


def missing_matrix(spark, source_dir) -> DataFrame:
    """Table x column matrix of missing rates of the landed sources."""
    return pr.missing_matrix(pr.missing_profile(_wh(spark, source_dir)))


def reconciliation_gaps(spark, source_dir) -> DataFrame:
    """The twenty landed orders with the largest gap between total and line sum."""
    return pr.largest_gaps(pr.order_reconciliation(_wh(spark, source_dir)), 20)


def grain_validation(spark, source_dir) -> DataFrame:
    """Grain uniqueness of orders, lines and stock."""
    return pr.grain_validation(_wh(spark, source_dir))


def items_per_order(spark, source_dir) -> DataFrame:
    """Distribution of lines per order."""
    return pr.items_per_order(_wh(spark, source_dir))


def invalid_value_profile(spark, source_dir) -> DataFrame:
    """Sixteen source validity rules."""
    return pr.invalid_value_profile(_wh(spark, source_dir))


def order_reconciliation(spark, source_dir) -> DataFrame:
    """Per landed order: line sum, difference and reconciliation flag."""
    return pr.order_reconciliation(_wh(spark, source_dir))


def reconciliation_summary(spark, source_dir) -> DataFrame:
    """Totals of the order reconciliation."""
    return pr.reconciliation_summary(pr.order_reconciliation(_wh(spark, source_dir)))


def line_measures_preview(spark, source_dir) -> DataFrame:
    """Line measures on unvalidated landed lines."""
    return pr.line_measures_preview(_wh(spark, source_dir))


def category_revenue_preview(spark, source_dir) -> DataFrame:
    """Revenue and profit per landed category."""
    return pr.category_revenue_preview(pr.line_measures_preview(_wh(spark, source_dir)))


def outlier_profile(spark, source_dir) -> DataFrame:
    """Quartiles and IQR outliers of landed measures."""
    return pr.outlier_profile(_wh(spark, source_dir))


def _features(spark, source_dir) -> DataFrame:
    return sg.segmentation_of(_wh(spark, source_dir)).features


def describe_measures(spark, source_dir) -> DataFrame:
    """Descriptive statistics of sales, stock and customer measures."""
    wh = _wh(spark, source_dir)
    lines = _wide(wh, "quantity", "net_amount", "gross_profit", "discount_percent", "line_margin")
    return pr.describe_measures(lines, wh.fact_inventory, _features(spark, source_dir))


def histogram_bins(spark, source_dir) -> DataFrame:
    """30-bin histograms of order value and customer features."""
    wh = _wh(spark, source_dir)
    return pr.histogram_bins(wh.fact_order, _features(spark, source_dir))


def approx_measure_quantiles(spark, source_dir) -> DataFrame:
    """Approximate monthly quantiles of order value and line net amount."""
    return pr.approx_measure_quantiles(_wh(spark, source_dir))


# sales
# What every sales report sums up.
MEASURES = ("sale_id", "quantity", "net_amount", "gross_profit")


def _wide(wh: Warehouse, *columns: str) -> DataFrame:
    """The named columns of the sales lines with their attributes."""
    return sa.sales_wide(wh, columns)


def sales_wide(spark, source_dir) -> DataFrame:
    """Sales lines with all dimension attributes and margin."""
    return sa.sales_wide(_wh(spark, source_dir))


def order_kpis(spark, source_dir) -> DataFrame:
    """Revenue, orders and AOV from order headers."""
    return sa.order_kpis(_wh(spark, source_dir))


def warehouse_kpis(spark, source_dir) -> DataFrame:
    """Eight headline warehouse figures."""
    return sa.warehouse_kpis(_wh(spark, source_dir))


def sales_kpis(spark, source_dir) -> DataFrame:
    """Headline sales-line KPIs."""
    return sa.sales_kpis(_wide(_wh(spark, source_dir), *MEASURES))


def monthly_sales(spark, source_dir) -> DataFrame:
    """Monthly sales."""
    return sa.monthly_sales(_wide(_wh(spark, source_dir), *MEASURES, "full_date", "year_number", "month_number"))


def sales_by_country(spark, source_dir) -> DataFrame:
    """Sales per customer country."""
    return sa.sales_by_country(_wide(_wh(spark, source_dir), *MEASURES, "country"))


def sales_by_channel(spark, source_dir) -> DataFrame:
    """Sales per channel."""
    return sa.sales_by_channel(_wide(_wh(spark, source_dir), *MEASURES, "discount_percent", "channel_name"))


def sales_by_category(spark, source_dir) -> DataFrame:
    """Sales per category."""
    return sa.sales_by_category(_wide(_wh(spark, source_dir), *MEASURES, "discount_percent", "category"))


def sales_by_product(spark, source_dir) -> DataFrame:
    """Sales per product name, category and brand."""
    return sa.sales_by_product(_wide(_wh(spark, source_dir), *MEASURES, "discount_percent", "product_name", "category", "brand"))


def top_products(spark, source_dir) -> DataFrame:
    """Top ten product groups by revenue, profit and quantity."""
    return sa.top_products(sales_by_product(spark, source_dir))


def product_quadrants(spark, source_dir) -> DataFrame:
    """Product groups per revenue-margin quadrant."""
    return sa.product_quadrants(sales_by_product(spark, source_dir))


def campaign_performance(spark, source_dir) -> DataFrame:
    """Lines, revenue and profit per campaign."""
    return sa.campaign_performance(_wh(spark, source_dir))


def revenue_by_month_channel(spark, source_dir) -> DataFrame:
    """Order revenue per year, month and channel."""
    return sa.revenue_by_month_channel(_wh(spark, source_dir))


def sales_by_month_category_country(spark, source_dir) -> DataFrame:
    """Star aggregate per month, category and customer country."""
    return sa.sales_by_month_category_country(_wh(spark, source_dir))


def top_customers_per_month(spark, source_dir) -> DataFrame:
    """Top ten customers by revenue in each month, ties kept."""
    return sa.top_customers_per_month(_wh(spark, source_dir))


def discount_level_effects(spark, source_dir) -> DataFrame:
    """Quantity and margin per discount level."""
    return sa.discount_level_effects(_wide(_wh(spark, source_dir), "discount_percent", "quantity", "line_margin"))


# inventory
def _inv(wh: Warehouse) -> DataFrame:
    return inv.inventory_wide(wh)


def _turnover(wh: Warehouse) -> DataFrame:
    cached = getattr(wh, "_turnover", None)
    if cached is None:
        cached = wh._keep(inv.inventory_turnover(wh, _inv(wh)), "inventory_turnover")
        wh._turnover = cached
    return cached


def inventory_wide(spark, source_dir) -> DataFrame:
    """Stock rows with product attributes and country."""
    return _inv(_wh(spark, source_dir))


def stock_by_category(spark, source_dir) -> DataFrame:
    """Stock per category."""
    return inv.stock_by(_inv(_wh(spark, source_dir)), "category")


def stock_by_country(spark, source_dir) -> DataFrame:
    """Stock per country."""
    return inv.stock_by(_inv(_wh(spark, source_dir)), "country")


def top_stock_products(spark, source_dir) -> DataFrame:
    """Ten products with the most stock."""
    return inv.top_stock_products(_inv(_wh(spark, source_dir)))


def inventory_turnover(spark, source_dir) -> DataFrame:
    """Units sold over units in stock per product."""
    return _turnover(_wh(spark, source_dir))


def slow_movers(spark, source_dir) -> DataFrame:
    """High-stock, slow-turnover products."""
    return inv.slow_movers(_turnover(_wh(spark, source_dir)))


def inventory_quadrants(spark, source_dir) -> DataFrame:
    """Products per stock-turnover quadrant."""
    return inv.inventory_quadrants(_turnover(_wh(spark, source_dir)))


def stock_shortfall(spark, source_dir) -> DataFrame:
    """Product and country pairs whose stock minus sold is below ten."""
    return inv.stock_shortfall(_wh(spark, source_dir))


def sales_inventory_drill_across(spark, source_dir) -> DataFrame:
    """Sold and stock per day, product and country, zero-filled."""
    return inv.sales_inventory_drill_across(_wh(spark, source_dir))


# statistics
def order_values(spark, source_dir) -> DataFrame:
    """Order value per order and channel, and per order and country."""
    return st.order_values(_wide(_wh(spark, source_dir), "sale_id", "net_amount", "channel_name", "country"))


def welch_t_test(spark, source_dir) -> DataFrame:
    """Welch t-test of order value, Web Shop against Mobile App."""
    return st.welch_t_test(order_values(spark, source_dir).filter(F.col("grouping") == "channel"))


def one_way_anova(spark, source_dir) -> DataFrame:
    """F-test of order value across countries."""
    return st.one_way_anova(order_values(spark, source_dir))


def pearson_test(spark, source_dir) -> DataFrame:
    """Pearson tests of discount against quantity and line margin."""
    return st.pearson_test(_wide(_wh(spark, source_dir), "discount_percent", "quantity", "line_margin"))


def contingency_table(spark, source_dir) -> DataFrame:
    """Lines per channel and discount flag."""
    return st.contingency_table(_wide(_wh(spark, source_dir), "channel_name", "is_discounted"))


def chi_square_test(spark, source_dir) -> DataFrame:
    """Chi-square test of channel against discount flag."""
    return st.chi_square_test(contingency_table(spark, source_dir))


def skewness_screen(spark, source_dir) -> DataFrame:
    """Bias-adjusted skewness of the customer features."""
    return st.skewness_screen(_features(spark, source_dir))


def spearman_matrix(spark, source_dir) -> DataFrame:
    """Rank correlations of the customer features."""
    return st.spearman_matrix(_features(spark, source_dir))


def _seg(spark, source_dir) -> sg.Segmentation:
    return sg.segmentation_of(_wh(spark, source_dir))


def normality_by_group(spark, source_dir) -> DataFrame:
    """Shapiro-Wilk of spend on 50 seeded customers per segment."""
    return st.normality_by_group(_seg(spark, source_dir).segments)


def mann_whitney_test(spark, source_dir) -> DataFrame:
    """Mann-Whitney U of spend between two clusters."""
    return st.mann_whitney_test(_seg(spark, source_dir).labelled)


def kruskal_wallis_test(spark, source_dir) -> DataFrame:
    """Kruskal-Wallis H of spend across clusters."""
    return st.kruskal_wallis_test(_seg(spark, source_dir).labelled)


# customers and segmentation
def sales_date_range(spark, source_dir) -> DataFrame:
    """First and last order day, span and snapshot day."""
    return cu.sales_date_range(_wh(spark, source_dir))


def order_frequency(spark, source_dir) -> DataFrame:
    """Active, inactive and repeat customers."""
    return cu.order_frequency(_wh(spark, source_dir))


def churn_feasibility(spark, source_dir) -> DataFrame:
    """Whether a churn model is worth fitting."""
    return cu.churn_feasibility(_wh(spark, source_dir))


def customer_features(spark, source_dir) -> DataFrame:
    """RFM and behaviour features per buying customer."""
    return _features(spark, source_dir)


def scale_rfm(spark, source_dir) -> DataFrame:
    """Standardised recency, log frequency and log spend."""
    return _seg(spark, source_dir).scaled


def pareto_curve(spark, source_dir) -> DataFrame:
    """Cumulative revenue curve of customers by spend."""
    return cu.pareto_curve(_features(spark, source_dir))


def kmeans_sweep(spark, source_dir) -> DataFrame:
    """Inertia and silhouette for k = 2..8."""
    return _seg(spark, source_dir).sweep


def kmeans_segments(spark, source_dir) -> DataFrame:
    """Cluster per customer with the chosen k."""
    return _seg(spark, source_dir).labels


def silhouette_score(spark, source_dir) -> DataFrame:
    """Exact Euclidean silhouette of the chosen clustering."""
    return sg.silhouette_score(_seg(spark, source_dir).labels)


def pca_projection(spark, source_dir) -> DataFrame:
    """Two main components of the scaled vectors."""
    return sg.pca_projection(_seg(spark, source_dir).scaled)


def cluster_profile(spark, source_dir) -> DataFrame:
    """Profile per cluster."""
    return _seg(spark, source_dir).profile


def label_segments(spark, source_dir) -> DataFrame:
    """Segment name per cluster."""
    return _seg(spark, source_dir).names


def segment_metrics(spark, source_dir) -> DataFrame:
    """Means and discount users per segment."""
    return sg.segment_metrics(_seg(spark, source_dir).segments)


def segment_by_country(spark, source_dir) -> DataFrame:
    """Customers per country and segment."""
    return sg.segment_by_country(_seg(spark, source_dir).segments)


def segment_by_age(spark, source_dir) -> DataFrame:
    """Customers and AOV per age range and segment."""
    return sg.segment_by_age(_seg(spark, source_dir).segments)


def segment_by_channel(spark, source_dir) -> DataFrame:
    """Preferred channels per segment."""
    return sg.segment_by_channel(_seg(spark, source_dir).segments)


def segment_summary(spark, source_dir) -> DataFrame:
    """Segment summary with description and action."""
    return sg.segment_summary(_seg(spark, source_dir).segments)


# churn
def churn_labels(spark, source_dir) -> DataFrame:
    """Churn classes and the class-size gate."""
    return ch.churn_labels(_features(spark, source_dir))


def churn_features(spark, source_dir) -> DataFrame:
    """Churn model matrix."""
    return ch.churn_features(_features(spark, source_dir))


def stratified_split(spark, source_dir) -> DataFrame:
    """Seeded stratified 80/20 split."""
    split = ch.stratified_split(ch.churn_features(_features(spark, source_dir)))
    return split.select("customer_key", "churned", "split")


def churn_model(spark, source_dir) -> DataFrame:
    """Scored test customers."""
    return pl.churn_outputs(_wh(spark, source_dir))[1]


def churn_classification_report(spark, source_dir) -> DataFrame:
    """Classification report of the churn model."""
    return pl.churn_outputs(_wh(spark, source_dir))[3]


def churn_roc_auc(spark, source_dir) -> DataFrame:
    """ROC AUC of the churn model."""
    return pl.churn_outputs(_wh(spark, source_dir))[4]


def churn_cross_validation(spark, source_dir) -> DataFrame:
    """Stratified five-fold AUC; no rows where the churn gates fail."""
    if not pl.churn_gate(_wh(spark, source_dir)):
        return spark.createDataFrame([], "fold int, auc double, mean_auc double, std_auc double")
    return ch.cross_validation(ch.churn_features(_features(spark, source_dir)))


def churn_coefficients(spark, source_dir) -> DataFrame:
    """Churn model coefficients by magnitude."""
    return pl.churn_outputs(_wh(spark, source_dir))[2]


# history, cohorts, baskets and follow-up
def customer_history(spark, source_dir) -> DataFrame:
    """Versions of customer attributes across the master extracts."""
    return pl.master_history(hi.customer_history(read_source(spark, source_dir, "store_customer_loads", False)), "customers")


def product_history(spark, source_dir) -> DataFrame:
    """Versions of product attributes and prices across the catalogue extracts."""
    return pl.master_history(hi.product_history(read_source(spark, source_dir, "store_product_loads", False)), "products")


def profit_at_sale_cost(spark, source_dir) -> DataFrame:
    """Monthly profit per category at the cost on the day of sale, beside today's."""
    return hi.profit_at_sale_cost(_wh(spark, source_dir).staging("stg_order_lines"), product_history(spark, source_dir))


def sales_cohorts(spark, source_dir) -> DataFrame:
    """Signup cohorts with orders and revenue by months since signup."""
    return pl.sales_cohorts(_wh(spark, source_dir))


def customers_by_order_count(spark, source_dir) -> DataFrame:
    """Customers with one order, two orders and so on."""
    return cu.customers_by_order_count(_wh(spark, source_dir))


def products_bought_together(spark, source_dir) -> DataFrame:
    """Product pairs that share orders, with their lift."""
    return sa.products_bought_together(_wh(spark, source_dir).staging("stg_order_lines"))


def dashboard_kpis(spark, source_dir) -> DataFrame:
    """Figures per month and country with all totals."""
    return sa.dashboard_kpis(_wh(spark, source_dir))


def sale_campaign_bridge(spark, source_dir) -> DataFrame:
    """Store and return each sale's revenue shared among its campaigns; also store the revenue per campaign."""
    wh = _wh(spark, source_dir)
    lines = facts.sold_lines(wh.stg, wh.dim_customer, wh.dim_product, wh.dim_channel)
    shared = facts.campaign_credit(lines, wh.dim_campaign, wh.dim_channel)
    bridge = spark.table(write_table(shared, "analytics", "sale_campaign_bridge"))
    write_table(bridge.groupBy("campaign_id", "campaign_name").agg(F.sum("credited_revenue").alias("credited_revenue")),
                "analytics", "campaign_credit")
    return bridge


def demand_forecast(spark, source_dir) -> DataFrame:
    """Units per category and day, forecast for four weeks and checked on the last four."""
    return fc.demand_forecast(_wh(spark, source_dir).daily_demand)


def stock_coverage(spark, source_dir) -> DataFrame:
    """Days that stock lasts at its recent rate of sale."""
    return inv.stock_coverage(_wh(spark, source_dir))


def quarantine_rows(spark, source_dir) -> DataFrame:
    """Invalid and orphaned staging rows with their errors."""
    return pl.quarantine_rows(_wh(spark, source_dir))
