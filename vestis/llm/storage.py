"""Cutting lineage with tables in the shared checkpoint folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from vestis.session import checkpoint_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared checkpoint folder.

    The files survive the loss of any executor; Spark removes them when the
    returned DataFrame is no longer referenced, if the session says so.
    """
    spark = df.sparkSession
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        checkpoint_dir(spark)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """``df`` written as compressed Parquet to a new folder beside the checkpoints and read back."""
    folder = f"{checkpoint_dir(df.sparkSession)}/table-{uuid4()}"
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
