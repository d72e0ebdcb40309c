"""Landed tables as file streams, and where streams keep their results and progress."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vestis.session import checkpoint_dir
from vestis.sources.incremental import landing_tag
from vestis.sources.tables import is_folder, source_path


def read_landing(spark: SparkSession, source_dir: str, name: str, files_per_batch: int) -> DataFrame:
    """A stream of one landed table, be it a single file or a folder to which files are added."""
    path = source_path(source_dir, name)
    stream = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", files_per_batch)
    if is_folder(path):
        return stream.parquet(path)
    return stream.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def default_locations(spark: SparkSession, source_dir: str, stream: str, table: str) -> tuple[str, str]:
    """Target and progress folders for one landing folder, under the shared checkpoint folder."""
    base = os.path.join(checkpoint_dir(spark), stream, landing_tag(source_dir))
    return os.path.join(base, table), os.path.join(base, "_progress")
