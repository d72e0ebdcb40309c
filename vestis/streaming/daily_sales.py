"""Daily sales per channel from a stream of order headers, right despite re-sent and late orders.

Spark keeps the version of every order that counts as state. When a newer one
arrives, the stream writes corrections: the old version leaves its day and
channel, the new one joins its own. Every task adds its corrections up before
it writes them, and the daily table is the sum of all corrections. Progress,
state and written files are committed together, so a restarted stream neither
repeats nor loses any.

Orders share their state in ``GROUPS`` groups, dealt by a hash of their id, so
that Python handles many orders at a time.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vestis.functions.rules import valid_rows
from vestis.operators.staging import stg_orders
from vestis.streaming.landing import read_landing

# Tasks run the Python helpers of this module; ship them with the task so
# executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: What decides between versions of an order, in this order; the greatest counts.
VERSION = ["loaded", "cents", "day", "channel"]
#: The versions that count in one group of orders, as an Arrow stream.
STATE_SCHEMA = "versions binary"
CHANGE = ["day", "channel", "orders", "cents"]
CHANGE_SCHEMA = "day int, channel string, orders long, cents long"
GROUPS = 256


def newest(versions: pd.DataFrame) -> pd.DataFrame:
    """The version of each order that counts."""
    return versions.sort_values(["sale_id", *VERSION]).drop_duplicates("sale_id", keep="last")


def daily_sums(versions: pd.DataFrame, sign: int) -> pd.DataFrame:
    """Orders and cents by day and channel, times ``sign``."""
    found = versions.groupby(["day", "channel"], as_index=False).agg(orders=("cents", "size"), cents=("cents", "sum"))
    return found.assign(orders=found["orders"] * sign, cents=found["cents"] * sign)


def corrections(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What changes in the daily figures when versions of a group's orders arrive."""
    arrived = newest(pd.concat([frame[["sale_id", *VERSION]] for frame in frames]))
    if not state.exists:
        kept, changes = arrived, daily_sums(arrived, 1)
    else:
        old = pa.ipc.open_stream(state.get[0]).read_pandas()
        kept = newest(pd.concat([old, arrived]))
        changes = pd.concat([daily_sums(old, -1), daily_sums(kept, 1)]).groupby(["day", "channel"], as_index=False).sum()
        changes = changes[(changes["orders"] != 0) | (changes["cents"] != 0)]
        if not len(changes) and len(kept) == len(old) and (kept[VERSION].to_numpy() == old[VERSION].to_numpy()).all():
            return
    table = pa.Table.from_pandas(kept, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as stream:
        stream.write_table(table)
    state.update((sink.getvalue().to_pybytes(),))
    yield changes[CHANGE]


def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sums of a task's corrections by day and channel."""
    total = pd.DataFrame(columns=CHANGE)
    for frame in frames:
        both = pd.concat([total, frame]) if len(total) else frame
        total = both.groupby(["day", "channel"], as_index=False)[["orders", "cents"]].sum()
    if len(total):
        yield total


def stream_daily_sales(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                       files_per_batch: int = 1000) -> DataFrame:
    """Take in all orders landed since the last run and return the daily table."""
    orders = valid_rows(stg_orders(read_landing(spark, source_dir, "store_orders", files_per_batch)))
    versions = orders.select(
        F.pmod(F.xxhash64("sale_id"), F.lit(GROUPS)).alias("group"), "sale_id",
        F.coalesce(F.col("loaded_at").cast("string"), F.lit("")).alias("loaded"),
        (F.col("total_amount") * 100).cast("long").alias("cents"), F.unix_date("sale_date").alias("day"), "channel")
    changes = versions.groupBy("group").applyInPandasWithState(
        corrections, CHANGE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    (changes.mapInPandas(add_up, CHANGE_SCHEMA).writeStream.format("parquet").option("path", target)
     .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start()
     .awaitTermination())
    return daily_sales(spark, target)


def daily_sales(spark: SparkSession, target: str) -> DataFrame:
    """Orders and revenue per sale day and channel, as of the last committed batch."""
    total = spark.read.schema(CHANGE_SCHEMA).parquet(target).groupBy("day", "channel").agg(
        F.sum("orders").alias("orders"), F.sum("cents").alias("cents"))
    return total.where("orders > 0").select(
        F.date_from_unix_date("day").alias("sale_date"), "channel", "orders",
        (F.col("cents").cast("decimal(24,2)") / 100).cast("decimal(24,2)").alias("revenue"))
