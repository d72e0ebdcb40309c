"""From raw documents to shuffled shards of training text.

``STAGES`` lists the steps in order. Each takes the documents that the step
before has kept and returns what it keeps, in the same columns; the last adds
the shard and slot of every document.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vestis.llm import decontamination, domain_mixing, language_id, sharding, simhash
from vestis.llm.jobs import DOMAIN_TARGET, SHARDS, table
from vestis.session import checkpoint_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a recognisable language, which replaces the one they came with."""
    found = language_id.identify_languages(docs, language_id.learn_languages(docs))
    kept = found.where(F.col("lang_pred") != language_id.UNKNOWN).withColumn("lang", F.col("lang_pred"))
    return kept.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints differ in 3 bits or fewer."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages; those that are mostly benchmark text go."""
    cleaned = decontamination.remove_items(docs, table(spark, folder, "benchmark"))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as it takes to meet the target shares of good, poor and toxic text."""
    return domain_mixing.mix(docs, table(spark, folder, "labels"), DOMAIN_TARGET)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in random order, dealt to shards of equal size."""
    return sharding.shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("mixing", mix_domains),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder.

    Each stage is written to a new folder beside the session's checkpoints and
    read back, so a lost executor costs no more than part of one stage.
    """
    docs = table(spark, folder, "documents")
    root = f"{checkpoint_dir(spark)}/corpus-{uuid4()}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
