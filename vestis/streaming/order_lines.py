"""Stream landing order lines into staging with restartable progress.

The landed table is read as a file stream; each micro-batch is typed and
validated exactly as the batch staging does (the same projection) and
appended to a Parquet staging table. Progress lives in a checkpoint folder in
the cluster's shared checkpoint location, so a restarted query resumes after
the last committed batch: no row is repeated or skipped. Nothing is dropped
for lateness; rows are stateless and accepted whenever they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vestis.operators.staging import stg_order_lines
from vestis.streaming.landing import read_landing


def order_lines_stream_staging(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                               files_per_batch: int = 1000) -> DataFrame:
    """Run the stream over everything landed so far and return the staging rows.

    Every micro-batch has a fixed cost, so it takes many files at a time.
    """
    staged = stg_order_lines(read_landing(spark, source_dir, "store_order_lines", files_per_batch))
    (staged.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
     .outputMode("append").trigger(availableNow=True).start().awaitTermination())
    return spark.read.parquet(target)
