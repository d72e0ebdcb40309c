"""Data-quality audit and warehouse validation.

The audit reports one row per rule over the raw sources, the staging tables
and the warehouse: duplicate keys, invalid rows, missing values, orphans,
amount reconciliation, row counts, NULL foreign keys, unmapped campaigns and
negative measures. Findings are recorded, never raised. The validation gate,
reconciliation, key and fan-out checks sit on top of it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vestis.functions.checks import AUDIT_COLUMNS, Check, evaluate, status_of, union_all
from vestis.functions.rules import valid_rows
from vestis.operators.staging import STAGING_COLUMNS
from vestis.plans.context import Warehouse

STAGING_ORDER = ["stg_customers", "stg_products", "stg_orders", "stg_order_lines", "stg_stock", "stg_campaigns",
                 "stg_channels"]
# Natural keys of the landed tables checked for repeats, in audit order.
DUPLICATE_KEYS = [
    ("store_customers", ["customer_id"]),
    ("store_products", ["product_id"]),
    ("store_orders", ["sale_id"]),
    ("store_order_lines", ["item_id"]),
    ("store_campaigns", ["campaign_id"]),
    ("store_stock", ["product_id", "country"]),
]
# Columns where a NULL is expected and not reported.
OPTIONAL_COLUMNS = {("stg_campaigns", "discount_percent_value"), ("stg_campaigns", "discount_amount_value"),
                    ("stg_channels", "description")}
# Child key -> parent key relationships between staging tables.
ORPHAN_RULES = [
    ("stg_orders", "customer_id", "stg_customers", "customer_id"),
    ("stg_order_lines", "sale_id", "stg_orders", "sale_id"),
    ("stg_order_lines", "product_id", "stg_products", "product_id"),
    ("stg_stock", "product_id", "stg_products", "product_id"),
]
# Mandatory dimension keys of each fact.
FACT_KEYS = {
    "fact_order": ["sale_date_key", "customer_key", "channel_key"],
    "fact_sales": ["sale_date_key", "customer_key", "product_key", "channel_key"],
    "fact_inventory": ["snapshot_date_key", "product_key", "geography_key"],
    "fact_customer_activity": ["activity_date_key", "customer_key"],
}
# Measures that must not be negative.
NEGATIVE_MEASURES = {
    "fact_order": ["total_amount", "order_count"],
    "fact_sales": ["quantity", "net_amount", "gross_amount", "cost_amount"],
    "fact_inventory": ["stock_quantity", "stock_value_at_cost"],
}
DEFAULT_CHECKED_AT = dt.datetime(2025, 7, 1, 0, 0, 0)


def duplicate_key_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct key values with their row count ``n`` (NULL keys group together)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def dq_duplicate_keys(wh: Warehouse, severity: str = "Warning") -> DataFrame:
    """Every raw row whose natural key occurs more than once, per source table."""
    frames = []
    for i, (table, keys) in enumerate(DUPLICATE_KEYS):
        src = wh.source(table).select(*[F.col(k).cast("string").alias(k) for k in keys])
        grouped = duplicate_key_counts(src, keys)
        sample = F.concat_ws(":", *[F.col(k) for k in keys]) if len(keys) > 1 else F.col(keys[0])
        if len(keys) > 1:
            sample = F.when(F.greatest(*[F.col(k).isNull() for k in keys]) == F.lit(False), sample)
        check = Check("raw", table, "duplicate key: " + " + ".join(keys), F.col("n") >= 2, sample, severity)
        frames.append(evaluate(grouped, [check], weight=F.col("n"), seq_base=i))
    return union_all(frames)


def _invalid_check(name: str, i: int, part: int, severity: str) -> Check:
    return Check("staging", name, "invalid rows", ~F.coalesce(F.col("is_valid"), F.lit(False)),
                 F.col("validation_errors"), severity, (part, i))


def _missing_columns(name: str) -> list[str]:
    return [c for c in STAGING_COLUMNS[name] if c != "validation_errors" and (name, c) not in OPTIONAL_COLUMNS]


def _missing_checks(name: str, seq: int, part: int, severity: str) -> list[Check]:
    return [Check("staging", name, f"missing value: {c}", F.col(c).isNull(), None, severity, (part, seq + j))
            for j, c in enumerate(_missing_columns(name))]


def dq_invalid_rows(wh: Warehouse, severity: str = "Warning") -> DataFrame:
    """Invalid rows of each staging table, sampling their error texts."""
    return union_all([evaluate(wh.staging(n), [_invalid_check(n, i, 0, severity)])
                      for i, n in enumerate(STAGING_ORDER)])


def dq_missing_values(wh: Warehouse, severity: str = "Warning") -> DataFrame:
    """NULL values in every staging column except the error text and optional columns."""
    frames, seq = [], 0
    for name in STAGING_ORDER:
        frames.append(evaluate(wh.staging(name), _missing_checks(name, seq, 0, severity)))
        seq += len(_missing_columns(name))
    return union_all(frames)


def staging_checks(wh: Warehouse, invalid_part: int, missing_part: int, severity: str = "Warning") -> DataFrame:
    """Invalid-row and missing-value rules of every staging table, one pass per table."""
    frames, seq = [], 0
    for i, name in enumerate(STAGING_ORDER):
        checks = [_invalid_check(name, i, invalid_part, severity)] + _missing_checks(name, seq, missing_part, severity)
        frames.append(evaluate(wh.staging(name), checks))
        seq += len(_missing_columns(name))
    return union_all(frames)


def orphans(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose key is absent from the parent; NULL matches only a NULL parent key.

    Non-NULL keys go through an anti join on the distinct parent keys. NULL
    child keys, which would all hash to one shuffle partition, never enter
    the join: they are kept or dropped by a one-row flag saying whether the
    parent holds a NULL key.
    """
    keys = parent.select(F.col(parent_key).alias("__k")).filter(F.col("__k").isNotNull()).distinct()
    present = child.filter(F.col(child_key).isNotNull())
    lost = present.join(keys, present[child_key] == keys["__k"], "left_anti")
    parent_null = parent.agg(F.count_if(F.col(parent_key).isNull()).alias("__pn"))
    nulls = (child.filter(F.col(child_key).isNull()).crossJoin(F.broadcast(parent_null))
             .filter(F.col("__pn") == 0).drop("__pn"))
    return lost.unionByName(nulls)


def dq_orphans(wh: Warehouse, severity: str = "Warning") -> DataFrame:
    """Child keys of four relationships absent from their parent staging table."""
    frames = []
    for i, (child, ck, parent, pk) in enumerate(ORPHAN_RULES):
        lost = orphans(wh.staging(child).select(ck), ck, wh.staging(parent), pk)
        check = Check("staging", child, f"{ck} not found in {parent}", F.lit(True), F.col(ck), severity)
        frames.append(evaluate(lost, [check], seq_base=i))
    return union_all(frames)


def order_line_sums(lines: DataFrame, amount: str = "item_total") -> DataFrame:
    """Sum of a line amount per sale_id (NULL amounts skipped, NULL sale_id ignored)."""
    return (lines.filter(F.col("sale_id").isNotNull())
            .groupBy("sale_id").agg(F.sum(amount).alias("line_sum")))


def dq_amount_reconciliation(wh: Warehouse, severity: str = "Warning") -> DataFrame:
    """Order headers whose total differs from their line totals by more than one cent."""
    orders = wh.staging("stg_orders").select("sale_id", "total_amount")
    sums = order_line_sums(wh.staging("stg_order_lines"))
    rec = orders.join(sums, "sale_id", "left")
    diff = F.coalesce("total_amount", F.lit(0)) - F.coalesce("line_sum", F.lit(0))
    rec = rec.withColumn("diff", diff)
    sample = F.concat(F.col("sale_id").cast("string"), F.lit(" diff="), F.col("diff").cast("decimal(38,2)").cast("string"))
    check = Check("staging", "orders_vs_order_lines", "total_amount differs from sum item_total",
                  F.abs("diff") > F.lit(0.01).cast("decimal(3,2)"), sample, severity)
    return evaluate(rec, [check])


def dq_row_counts(wh: Warehouse, write_all: bool = True, severity: str = "Warning") -> DataFrame:
    """Fact rows against valid staging rows, for sales lines and orders."""
    pairs = [("fact_sales", "stg_order_lines"), ("fact_order", "stg_orders")]
    frames = []
    for i, (fact, stg) in enumerate(pairs):
        exp = valid_rows(wh.staging(stg)).agg(F.count(F.lit(1)).alias("expected"))
        act = wh.table(fact).agg(F.count(F.lit(1)).alias("actual"))
        row = exp.crossJoin(act)
        gap = F.abs(F.col("expected") - F.col("actual"))
        same = F.col("expected") == F.col("actual")
        row = row.select(
            F.lit(0).alias("part"), F.lit(i).alias("seq"), F.lit("dwh").alias("layer_name"), F.lit(fact).alias("table_name"),
            F.when(same, f"row count equals valid {stg}").otherwise(f"row count differs from valid {stg}")
            .alias("rule_name"),
            status_of(gap, F.lit(severity)).alias("status"),
            gap.cast("bigint").alias("issue_count"),
            F.format_string("expected=%d, actual=%d", F.col("expected"), F.col("actual")).alias("sample_values"),
            F.lit(severity).alias("severity"),
        )
        if not write_all:
            row = row.filter(F.col("issue_count") > 0)
        frames.append(row)
    return union_all(frames)


def _fk_checks(part: int, severity: str) -> dict[str, list[Check]]:
    out, seq = {}, 0
    for fact, cols in FACT_KEYS.items():
        out[fact] = [Check("dwh", fact, f"FK null: {c}", F.col(c).isNull(), None, severity, (part, seq + j))
                     for j, c in enumerate(cols)]
        seq += len(cols)
    return out


def _unmapped_check(part: int) -> Check:
    return Check("dwh", "fact_sales", "unmapped campaign_key allowed by design", F.col("campaign_key").isNull(),
                 F.col("sale_id"), "Info", (part, 0))


def _negative_checks(part: int, severity: str) -> dict[str, list[Check]]:
    out, seq = {}, 0
    for fact, cols in NEGATIVE_MEASURES.items():
        out[fact] = [Check("dwh", fact, f"negative measure: {c}", F.coalesce(F.col(c) < 0, F.lit(False)), F.col(c),
                           severity, (part, seq + j)) for j, c in enumerate(cols)]
        seq += len(cols)
    return out


def dq_null_foreign_keys(wh: Warehouse, severity: str = "Warning") -> DataFrame:
    """NULL mandatory dimension keys in the four facts."""
    return union_all([evaluate(wh.table(f), cs) for f, cs in _fk_checks(0, severity).items()])


def dq_unmapped_campaign(wh: Warehouse) -> DataFrame:
    """Sales lines without a campaign, reported at Info severity."""
    return evaluate(wh.fact_sales, [_unmapped_check(0)])


def dq_negative_measures(wh: Warehouse, severity: str = "Warning") -> DataFrame:
    """Negative values in eight fact measures."""
    return union_all([evaluate(wh.table(f), cs) for f, cs in _negative_checks(0, severity).items()])


def fact_checks(wh: Warehouse, fk_part: int, unmapped_part: int, negative_part: int,
                severity: str = "Warning") -> DataFrame:
    """NULL-key, unmapped-campaign and negative-measure rules, one pass per fact."""
    fk, neg = _fk_checks(fk_part, severity), _negative_checks(negative_part, severity)
    frames = []
    for fact in FACT_KEYS:
        checks = fk[fact] + neg.get(fact, []) + ([_unmapped_check(unmapped_part)] if fact == "fact_sales" else [])
        frames.append(evaluate(wh.table(fact), checks))
    return union_all(frames)


def public(rows: DataFrame) -> DataFrame:
    """Rule rows in their order, without the ordering columns."""
    return rows.orderBy("part", "seq").select(*AUDIT_COLUMNS)


def data_quality_audit(wh: Warehouse, checked_at: dt.datetime = DEFAULT_CHECKED_AT,
                       write_all: bool = True) -> DataFrame:
    """All audit rules as one table with ``issue_id`` and ``checked_at``.

    The audit has a fixed number of rules, so the final numbering runs over a
    table of about a hundred rows.
    """
    part = lambda df, i: df.withColumn("part", F.lit(i))
    tagged = union_all([
        part(dq_duplicate_keys(wh), 0),
        staging_checks(wh, invalid_part=1, missing_part=2),
        part(dq_orphans(wh), 3),
        part(dq_amount_reconciliation(wh), 4),
        part(dq_row_counts(wh, write_all), 5),
        fact_checks(wh, fk_part=6, unmapped_part=7, negative_part=8),
    ])
    if not write_all:
        tagged = tagged.filter(F.col("issue_count") > 0)
    issue_id = F.row_number().over(Window.orderBy("part", "seq")).cast("bigint")
    return tagged.select(issue_id.alias("issue_id"), *AUDIT_COLUMNS,
                         F.lit(checked_at.isoformat(sep=" ")).cast("timestamp_ntz").alias("checked_at"))


def dq_summary(audit: DataFrame) -> DataFrame:
    """Rules, issues and open rules per status and severity."""
    return (audit.groupBy("status", "severity")
            .agg(F.count(F.lit(1)).alias("rules"),
                 F.coalesce(F.sum("issue_count"), F.lit(0)).cast("bigint").alias("issues"),
                 F.count_if(F.col("status") != "PASS").alias("open_rules"))
            .orderBy("status", "severity"))


def dq_open_issues(audit: DataFrame, limit: int | None = None) -> DataFrame:
    """Non-passing rules by status, then issue count descending."""
    open_rows = audit.filter(F.col("status") != "PASS")
    order = [F.col("status").asc(), F.col("issue_count").desc(), "layer_name", "table_name", "rule_name"]
    pos = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    out = open_rows.select(pos.alias("position"), "layer_name", "table_name", "rule_name", "status",
                           "issue_count", "severity")
    if limit is not None:
        out = out.filter(F.col("position") <= limit)
    return out


def fact_reconciliation(wh: Warehouse) -> DataFrame:
    """Expected against actual rows for the three staged facts."""
    pairs = [("fact_order", "stg_orders"), ("fact_sales", "stg_order_lines"), ("fact_inventory", "stg_stock")]
    frames = []
    for fact, stg in pairs:
        exp = valid_rows(wh.staging(stg)).agg(F.count(F.lit(1)).alias("expected_rows"))
        act = wh.table(fact).agg(F.count(F.lit(1)).alias("actual_rows"))
        frames.append(exp.crossJoin(act).select(F.lit(fact).alias("table_name"), "expected_rows", "actual_rows"))
    rows = union_all(frames)
    diff = F.col("actual_rows") - F.col("expected_rows")
    return rows.select("table_name", "expected_rows", "actual_rows", diff.alias("diff"),
                       F.when(diff == 0, "PASS").otherwise("FAIL").alias("status"))


def fk_null_counts(wh: Warehouse) -> DataFrame:
    """NULLs in the thirteen fact key columns; the campaign key is nullable by design."""
    frames = []
    layout = [("fact_order", FACT_KEYS["fact_order"]),
              ("fact_sales", FACT_KEYS["fact_sales"] + ["campaign_key"]),
              ("fact_inventory", FACT_KEYS["fact_inventory"]),
              ("fact_customer_activity", FACT_KEYS["fact_customer_activity"])]
    for fact, cols in layout:
        counts = wh.table(fact).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        label = {c: ("campaign_key_nullable_by_design" if c == "campaign_key" else c) for c in cols}
        frames.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(fact).alias("table_name"), F.lit(label[c]).alias("fk_column"),
                     F.col(c).cast("bigint").alias("null_count")) for c in cols])).alias("x")).select("x.*"))
    return union_all(frames)


class ValidationFailed(RuntimeError):
    """Raised by the strict validation gate when the load does not pass."""


def validation_gate(wh: Warehouse, audit: DataFrame | None = None, strict: bool = False) -> DataFrame:
    """Pass when counts reconcile, mandatory keys are filled and no rule warns or fails."""
    audit = audit if audit is not None else data_quality_audit(wh)
    a = fact_reconciliation(wh).agg(F.count_if(F.col("status") != "PASS").alias("failed_facts"))
    b = fk_null_counts(wh).agg(F.count_if((F.col("fk_column") != "campaign_key_nullable_by_design")
                                          & (F.col("null_count") > 0)).alias("null_key_columns"))
    c = audit.agg(F.count_if(F.col("status").isin("WARN", "FAIL")).alias("warn_or_fail_rules"))
    row = a.crossJoin(b).crossJoin(c)
    passed = (F.col("failed_facts") == 0) & (F.col("null_key_columns") == 0) & (F.col("warn_or_fail_rules") == 0)
    out = row.select("failed_facts", "null_key_columns", "warn_or_fail_rules", passed.alias("passed"))
    if strict:
        out = out.withColumn("passed", F.when(F.col("passed"), F.lit(True)).otherwise(
            F.raise_error(F.format_string("validation gate failed: %d facts, %d key columns, %d rules",
                                          "failed_facts", "null_key_columns", "warn_or_fail_rules")).cast("boolean")))
    return out


WAREHOUSE_KEYS = [
    ("dim_customer", ["customer_id"]), ("dim_product", ["product_id"]), ("dim_date", ["full_date"]),
    ("dim_geography", ["country"]), ("dim_channel", ["channel_name"]), ("dim_campaign", ["campaign_id"]),
    ("fact_sales", ["item_id"]), ("fact_order", ["sale_id"]),
    ("fact_inventory", ["snapshot_date_key", "product_key", "geography_key"]),
    ("fact_customer_activity", ["activity_date_key", "customer_key"]),
]


def warehouse_duplicate_keys(wh: Warehouse) -> DataFrame:
    """Distinct key values held by more than one row, in six dimensions and four facts."""
    frames = []
    for table, keys in WAREHOUSE_KEYS:
        dup = duplicate_key_counts(wh.table(table).select(*keys), keys).agg(
            F.count_if(F.col("n") > 1).alias("duplicate_keys"))
        frames.append(dup.select(F.lit(table).alias("table_name"), F.lit(", ".join(keys)).alias("key_columns"),
                                 F.col("duplicate_keys").cast("bigint")))
    return union_all(frames)


def join_fanout_check(wh: Warehouse) -> DataFrame:
    """Sales lines before and after joining each dimension once."""
    fs = wh.fact_sales
    joined = (fs
              .join(wh.dim_date.select(F.col("date_key").alias("sale_date_key")), "sale_date_key")
              .join(wh.dim_customer.select("customer_key", "geography_key"), "customer_key")
              .join(wh.dim_geography.select("geography_key"), "geography_key")
              .join(wh.dim_product.select("product_key"), "product_key")
              .join(wh.dim_channel.select("channel_key"), "channel_key")
              .join(wh.dim_campaign.select("campaign_key"), "campaign_key", "left"))
    base = fs.agg(F.count(F.lit(1)).alias("base_rows"))
    after = joined.agg(F.count(F.lit(1)).alias("joined_rows"))
    return base.crossJoin(after).select("base_rows", "joined_rows",
                                        (F.col("base_rows") != F.col("joined_rows")).alias("fans_out"))


def campaign_channel_mismatch(wh: Warehouse) -> DataFrame:
    """Attributed lines whose channel differs from their campaign's channel."""
    names = wh.dim_channel.select("channel_key", "channel_name")
    camp = wh.dim_campaign.select("campaign_key", "campaign_name", F.col("channel_key").alias("campaign_channel_key"))
    j = (wh.fact_sales.filter(F.col("campaign_key").isNotNull())
         .select("item_id", "sale_id", "channel_key", "campaign_key")
         .join(camp, "campaign_key")
         .filter(F.col("campaign_channel_key").isNotNull() & (F.col("channel_key") != F.col("campaign_channel_key"))))
    j = j.join(names.withColumnRenamed("channel_name", "line_channel"), "channel_key", "left")
    j = j.join(names.select(F.col("channel_key").alias("campaign_channel_key"),
                            F.col("channel_name").alias("campaign_channel")), "campaign_channel_key", "left")
    return j.select("item_id", "sale_id", "line_channel", "campaign_name", "campaign_channel")


def campaign_coverage(wh: Warehouse) -> DataFrame:
    """Lines with a campaign, all lines and their ratio."""
    agg = wh.fact_sales.agg(F.count("campaign_key").alias("lines_with_campaign"),
                            F.count(F.lit(1)).alias("all_lines"))
    return agg.select("lines_with_campaign", "all_lines",
                      F.try_divide(F.col("lines_with_campaign").cast("double"), F.col("all_lines")).alias("coverage_rate"))


# What identifies a row of each staging table.
RECORD_IDS = {"stg_customers": "customer_id", "stg_products": "product_id", "stg_orders": "sale_id",
              "stg_order_lines": "item_id", "stg_stock": "product_id", "stg_campaigns": "campaign_id",
              "stg_channels": "channel"}


def quarantined(wh: Warehouse, name: str) -> DataFrame:
    """Rows of a staging table that are invalid or hold an orphan key, with all columns and their ``errors``.

    The orphan keys are found among the distinct keys, so a frequent key is
    looked up once, and only they are joined back to the rows.
    """
    rows, messages = wh.staging(name), [F.when(F.col("validation_errors") != "", F.col("validation_errors"))]
    columns = rows.columns
    for i, (child, key, parent, parent_key) in enumerate(ORPHAN_RULES):
        if child != name:
            continue
        known = wh.staging(parent).select(F.col(parent_key).alias(key))
        lost = wh.staging(name).select(key).filter(F.col(key).isNotNull()).distinct().join(known, key, "left_anti")
        rows = rows.join(lost.withColumn(f"__lost{i}", F.lit(True)), key, "left")
        messages.append(F.when(F.col(f"__lost{i}"), F.lit(f"{key} not found in {parent}")))
    return rows.withColumn("errors", F.concat_ws("; ", *messages)).filter(F.col("errors") != "").select(*columns, "errors")
