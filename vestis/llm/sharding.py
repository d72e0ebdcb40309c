"""Uniform shuffle of a table into shards of exact sizes.

How many rows each input partition sends to each shard is drawn from the
multivariate hypergeometric distribution, which is what a uniform shuffle of
the whole table would give. Each partition then deals its rows out at random
in these numbers, the rows are exchanged once, and every shard is put into
random order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vestis.llm.storage import checkpointed

IN_PARTITION = (1 << 33) - 1


def shard_sizes(rows: int, shards: int) -> np.ndarray:
    """Rows per shard: equal, but for one more in the first ones."""
    return rows // shards + (np.arange(shards) < rows % shards)


def communication_matrix(partition_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that partition p (row) sends to shard s (column); both margins are exact."""
    draw = np.random.default_rng(seed)
    left = shard_sizes(sum(partition_rows), shards)
    matrix = np.zeros((len(partition_rows), shards), np.int64)
    for p, rows in enumerate(partition_rows):
        matrix[p] = draw.multivariate_hypergeometric(left, rows, method="marginals")
        left = left - matrix[p]
    return matrix


def deal(partition: int, to_shards: np.ndarray, cells: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shard, cell and sort key of each row of a partition, by its place in the partition."""
    draw = np.random.default_rng([seed, partition])
    shards = draw.permutation(np.repeat(np.arange(len(to_shards), dtype=np.int32), to_shards))
    keys = draw.integers(0, 1 << 62, len(shards))
    return shards, (keys >> 31) * cells >> 31, keys


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0, cell_rows: int = 10_000) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in its shard), replacing such columns.

    Shard sizes differ by one row at most, whatever the rows hold: nulls,
    equal rows and texts of any length count as one row each. The same input
    files and seed on the same partitions give the same shuffle. A shard is
    sorted in cells of about ``cell_rows`` rows, so no task holds a whole one.
    The driver holds one number per input partition and shard.
    """
    spark = docs.sparkSession
    docs = checkpointed(docs.drop("shard", "slot").withColumn("_place", F.monotonically_increasing_id()))
    counted = docs.groupBy(F.shiftright("_place", 33).alias("partition")).count().orderBy("partition").collect()
    matrix = communication_matrix([r["count"] for r in counted], shards, seed)
    rows_to = {r["partition"]: matrix[k] for k, r in enumerate(counted)}
    cells = max(1, -(-int(matrix.sum()) // (shards * cell_rows)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealt, now = None, None
        for batch in batches:
            place = batch["_place"].to_numpy()
            if not len(place):
                continue
            if now != place[0] >> 33:  # a task reads one partition
                now = place[0] >> 33
                dealt = deal(int(now), rows_to[int(now)], cells, seed)
            shard, cell, key = (x[place & IN_PARTITION] for x in dealt)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(shard), pa.array(cell), pa.array(key)],
                [*batch.schema.names, "shard", "_cell", "_key"])

    def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for partition in batch["partition"].to_pylist():
                shard, cell, _ = deal(partition, rows_to[partition], cells, seed)
                codes, rows = np.unique(shard * np.int64(cells) + cell, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((codes // cells).astype(np.int32)), pa.array(codes % cells), pa.array(rows.astype(np.int64))],
                    ["shard", "_cell", "rows"])

    placed = T.StructType([*docs.schema, T.StructField("shard", T.IntegerType()),
                           T.StructField("_cell", T.LongType()), T.StructField("_key", T.LongType())])
    partitions = spark.createDataFrame([(int(p),) for p in rows_to], "partition long")
    sizes = partitions.mapInArrow(count_cells, "shard int, _cell long, rows long").groupBy("shard", "_cell").agg(
        F.sum("rows").alias("rows"))
    before = F.expr("sum(rows) over (partition by shard order by _cell) - rows").alias("_before")
    row = F.expr("row_number() over (partition by shard, _cell order by _key, _place)")
    return (
        docs.mapInArrow(assign, placed)
        .withColumn("_row", row)
        .join(sizes.select("shard", "_cell", before), ["shard", "_cell"])
        .withColumn("slot", F.col("_before") + F.col("_row") - 1)
        .select(*(c for c in docs.columns if c != "_place"), "shard", "slot")
    )
