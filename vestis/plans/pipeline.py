"""End-to-end runs: staging, warehouse, audit, profiling, full refresh, segmentation, churn.

Each run builds its tables with the operators, writes every table once to the
layered store and returns a small summary. Audit findings never stop a run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vestis.functions.checks import union_all
from vestis.functions.parse import profile_value
from vestis.operators.staging import BUILDERS, STAGING_SOURCES
from vestis.plans import churn as ch
from vestis.plans import customers as cu
from vestis.plans import history as hi
from vestis.plans import profiling as pr
from vestis.plans import quality as q
from vestis.plans import segmentation as sg
from vestis.plans import stats as st
from vestis.plans.context import DIMENSIONS, FACTS, POSITIONED_STAGING, StoredWarehouse, Warehouse
from vestis.sources import raw
from vestis.sources.store import read_table, register_table, table_row_counts, write_table
from vestis.sources.tables import SOURCE_TABLES, check_sources, column_types, read_csv_text

STAGING_TABLES = ["stg_customers", "stg_products", "stg_orders", "stg_order_lines", "stg_stock", "stg_campaigns",
                  "stg_channels"]
# Layers for source profiles and for segmentation and churn outputs, kept apart
# from the four warehouse layers.
PROFILING_LAYER = "profiling"
ANALYTICS_LAYER = "analytics"
# Rows set aside for follow-up, and versions of the masters.
QUARANTINE_LAYER = "quarantine"
HISTORY_LAYER = "history"
# The 26 tables a full refresh writes, by layer.
REFRESH_TABLES = ([("raw", n) for n in SOURCE_TABLES] + [("staging", n) for n in STAGING_TABLES]
                  + [("staging", "data_quality_issues")] + [("dwh", n) for n in DIMENSIONS + FACTS]
                  + [("mart", "daily_demand")])


def staging_build(wh: Warehouse, root: str | None = None) -> DataFrame:
    """Write the seven staging tables; per table: total, valid and invalid rows."""
    frames = []
    for name in STAGING_TABLES:
        table = wh.staging(name)
        if name in POSITIONED_STAGING or root is not None or isinstance(wh, StoredWarehouse):
            write_table(table, "staging", name, "replace", root)
        else:
            register_table(wh.spark, "staging", name, wh.location(name))
        t = read_table(wh.spark, "staging", name)
        frames.append(t.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col("is_valid")).alias("valid_rows"))
                      .select(F.lit(name).alias("table_name"), "total_rows", "valid_rows",
                              (F.col("total_rows") - F.col("valid_rows")).alias("invalid_rows")))
    return union_all(frames)


def warehouse_build(wh: Warehouse, root: str | None = None) -> DataFrame:
    """Build and publish the six dimensions (geography before customers, channels before campaigns) and four facts.

    Each table is written once, into the warehouse's build folder, and
    published from there; with an explicit ``root`` it is copied into it.
    """
    for name in DIMENSIONS + FACTS:
        publish(wh, "dwh", name, root)
    return table_row_counts(wh.spark, [("dwh", n) for n in DIMENSIONS + FACTS]).select(
        "table_name", "row_count")


def data_quality_audit(wh: Warehouse, checked_at: dt.datetime = q.DEFAULT_CHECKED_AT, write_all: bool = True,
                       root: str | None = None) -> DataFrame:
    """Run every audit rule and write ``staging.data_quality_issues``."""
    audit = q.data_quality_audit(wh, checked_at, write_all)
    write_table(audit, "staging", "data_quality_issues", "replace", root)
    return read_table(wh.spark, "staging", "data_quality_issues")


def mart_daily_demand(wh: Warehouse, root: str | None = None) -> DataFrame:
    """Publish the daily demand mart as ``mart.daily_demand``."""
    publish(wh, "mart", "daily_demand", root)
    return read_table(wh.spark, "mart", "daily_demand")


def publish(wh: Warehouse, layer: str, name: str, root: str | None = None) -> None:
    """Make a built warehouse table ``layer.name``, without copying when it can."""
    df = wh.table(name)
    if root is None and not isinstance(wh, StoredWarehouse):
        register_table(wh.spark, layer, name, wh.location(name))
    else:
        write_table(df, layer, name, "replace", root)


def warehouse_refresh(spark: SparkSession, source_dir: str, batch_id: str = raw.DEFAULT_BATCH,
                      loaded_at: dt.datetime = raw.DEFAULT_LOADED_AT, as_of: dt.date | None = None,
                      checked_at: dt.datetime = q.DEFAULT_CHECKED_AT, root: str | None = None,
                      skip_raw: bool = False, skip_audit: bool = False) -> DataFrame:
    """Raw, staging, warehouse, audit and mart, in that order, replacing every table.

    ``skip_raw`` keeps the existing raw layer; ``skip_audit`` leaves the audit
    table as it is. Audit findings never stop the run.
    """
    check_sources(source_dir)
    wh = Warehouse.renewed(spark, source_dir, as_of) if as_of else Warehouse.renewed(spark, source_dir)
    if not skip_raw:
        raw.raw_ingest(spark, source_dir, batch_id, loaded_at, "replace", root)
    staging_build(wh, root)
    warehouse_build(wh, root)
    if not skip_audit:
        data_quality_audit(wh, checked_at, True, root)
    mart_daily_demand(wh, root)
    counts = table_row_counts(spark, REFRESH_TABLES)
    return counts.select("layer", "table_name", "row_count")


def source_profiling(wh: Warehouse, root: str | None = None) -> DataFrame:
    """Write every profile table to the staging layer and return the readiness summary."""
    spark = wh.spark
    profiles = {
        "profile_table_overview": pr.table_overview(wh),
        "profile_missing": pr.missing_profile(wh),
        "profile_duplicates": pr.duplicate_profile(wh),
        "profile_relationships": pr.relationship_profile(wh),
        "profile_grain": pr.grain_validation(wh),
        "profile_invalid_values": pr.invalid_value_profile(wh),
        "profile_order_reconciliation": pr.order_reconciliation(wh),
        "profile_line_measures": pr.line_measures_preview(wh),
        "profile_outliers": pr.outlier_profile(wh),
    }
    for name, df in profiles.items():
        write_table(df, PROFILING_LAYER, name, "replace", root)
    t = lambda n: read_table(spark, PROFILING_LAYER, n)
    ov = t("profile_table_overview")
    counts = ov.agg(*[F.max(F.when(F.col("table_name") == n, F.col("row_count"))).alias(f"{a}_rows")
                      for n, a in [("store_customers", "customers"), ("store_products", "products"),
                                   ("store_orders", "orders"), ("store_order_lines", "order_lines"),
                                   ("store_stock", "stock")]])
    rec = t("profile_order_reconciliation").agg(
        F.try_divide(F.count_if(F.col("is_reconciled")).cast("double"), F.count(F.lit(1))).alias("reconciled_rate"))
    dup = t("profile_duplicates").agg(F.coalesce(F.sum("duplicate_rows"), F.lit(0)).cast("bigint").alias("duplicate_key_rows"))
    rel = t("profile_relationships").agg(F.count_if(F.col("status") != "OK").alias("failing_relationships"))
    inv = t("profile_invalid_values").agg(F.coalesce(F.sum("invalid_count"), F.lit(0)).cast("bigint").alias("invalid_values"))
    return counts.crossJoin(rec).crossJoin(dup).crossJoin(rel).crossJoin(inv)


def customer_segmentation_run(wh: Warehouse, root: str | None = None) -> DataFrame:
    """Features, scaling, k sweep, clustering, naming and segment reports, written to the mart layer."""
    seg = sg.segmentation_of(wh)
    segments = seg.segments
    outputs = {
        "customer_features": seg.features,
        "kmeans_sweep": seg.sweep,
        "customer_segments": segments.select("customer_key", "customer_id", "cluster", "segment"),
        "cluster_profile": seg.profile,
        "segment_labels": seg.names,
        "segment_summary": sg.segment_summary(segments),
        "segment_metrics": sg.segment_metrics(segments),
        "segment_by_country": sg.segment_by_country(segments),
        "segment_by_age": sg.segment_by_age(segments),
        "segment_by_channel": sg.segment_by_channel(segments),
        "segment_spend_tests": cluster_spend_tests(seg.labelled),
    }
    for name, df in outputs.items():
        write_table(df, ANALYTICS_LAYER, name, "replace", root)
    return read_table(wh.spark, ANALYTICS_LAYER, "segment_summary")


def cluster_spend_tests(labelled: DataFrame) -> DataFrame:
    """Mann-Whitney (two clusters) or Kruskal-Wallis (more) on customer spend, as one row."""
    mw = st.mann_whitney_test(labelled).select(F.lit("mann_whitney").alias("test"), F.col("u").alias("statistic"),
                                               "p_value", "significant")
    kw = st.kruskal_wallis_test(labelled).select(F.lit("kruskal_wallis").alias("test"), F.col("h").alias("statistic"),
                                                 "p_value", "significant")
    return mw.unionByName(kw)


def churn_run(wh: Warehouse, days: int = 60, seed: int = 42, root: str | None = None) -> DataFrame:
    """Gate on feasibility and class sizes, then split, train, evaluate and write the churn outputs."""
    spark = wh.spark
    write_table(ch.churn_labels(sg.segmentation_of(wh).features, days), ANALYTICS_LAYER, "churn_labels", "replace", root)
    if not churn_gate(wh, days):
        return spark.createDataFrame([("churn_model", False, None)], "step string, fitted boolean, auc double")
    model, scored, coef, report, auc = churn_outputs(wh, days, seed)
    write_table(scored, ANALYTICS_LAYER, "churn_scores", "replace", root)
    write_table(report, ANALYTICS_LAYER, "churn_report", "replace", root)
    write_table(coef, ANALYTICS_LAYER, "churn_coefficients", "replace", root)
    return auc.select(F.lit("churn_model").alias("step"), F.lit(True).alias("fitted"), "auc")


def churn_gate(wh: Warehouse, days: int = 60) -> bool:
    """Whether the sales span and both classes allow a churn model."""
    return bool(cu.churn_feasibility(wh, days).first()["feasible"]
                and ch.churn_labels(sg.segmentation_of(wh).features, days).first()["gate_passed"])


def churn_outputs(wh: Warehouse, days: int = 60, seed: int = 42):
    """(model, scored test rows, coefficients, classification report, AUC row), built once per warehouse.

    Where a gate fails no model is fitted: it is None and the tables have no rows.
    """
    cached = getattr(wh, "_churn", None)
    if cached is None and not churn_gate(wh, days):
        scored = wh.spark.createDataFrame([], "customer_key long, churned boolean, probability double, predicted boolean")
        coef = wh.spark.createDataFrame([], "feature string, coefficient double, magnitude double")
        cached = wh._churn = (None, scored, coef, ch.classification_report(scored).limit(0), ch.roc_auc(scored).limit(0))
    if cached is None:
        seg = sg.segmentation_of(wh)
        feats = wh._keep(ch.churn_features(seg.features, days), "churn_features")
        split = wh._keep(ch.stratified_split(feats, 0.2, seed), "churn_split")
        model, scored = ch.churn_model(split)
        scored = wh._keep(scored, "churn_scores")
        cached = (model, scored, ch.churn_coefficients(model), ch.classification_report(scored), ch.roc_auc(scored))
        wh._churn = cached
    return cached


def quarantine_rows(wh: Warehouse, root: str | None = None) -> DataFrame:
    """Write one quarantine table per staging table and list all their rows with their errors."""
    listed = []
    for name in STAGING_TABLES:
        write_table(q.quarantined(wh, name), QUARANTINE_LAYER, name, "replace", root)
        rows = read_table(wh.spark, QUARANTINE_LAYER, name)
        source = F.col("source_file") if "source_file" in rows.columns else F.lit(None).cast("string")
        listed.append(rows.select(F.lit(name).alias("table_name"), F.col(q.RECORD_IDS[name]).cast("string").alias("record_id"),
                                  source.alias("source_file"), "errors"))
    return union_all(listed)


def sales_cohorts(wh: Warehouse, root: str | None = None) -> DataFrame:
    """Publish the signup cohorts as ``mart.customer_cohort``."""
    write_table(cu.sales_cohorts(wh), "mart", "customer_cohort", "replace", root)
    return read_table(wh.spark, "mart", "customer_cohort")


def master_history(history: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Write a customer or product history, which later loads can update, and return its versions."""
    write_table(history, HISTORY_LAYER, name, "replace", root)
    return read_table(history.sparkSession, HISTORY_LAYER, name).drop(hi.SEEN)


def csv_staging(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write all seven staging tables from CSV files and return the staged products."""
    for source, rows in read_csv_text(spark, folder, with_position=False).items():
        name = next(n for n, s in STAGING_SOURCES.items() if s == source)
        write_table(BUILDERS[name](rows), "staging", name, "replace", root)
    return read_table(spark, "staging", "stg_products")


def csv_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Type and missing values of every column of the CSV files, without the load's own columns."""
    frames = []
    for name, rows in read_csv_text(spark, folder, with_position=False).items():
        values = [profile_value(F.col(f"`{c}`")).alias(c) for c in rows.columns if c not in ("source_file", "loaded_at")]
        frames.append(column_types(rows.select(*values)).select(F.lit(name).alias("table_name"), "column_name", "position",
                                                                "data_type", "missing_count"))
    return union_all(frames)
