"""One ready-to-run job per operator, over a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url) and
``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vestis.llm import (
    alignment, chat_format, context_mixing, decontamination, domain_mixing, host_quality, jaccard, language_id,
    resampling, sharding, simhash, spelling, url_rules,
)

URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
SHARDS = 8
#: Token shares of a training mix; toxic text gets none.
DOMAIN_TARGET = {"good": 0.97, "poor": 0.03, "toxic": 0.0}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of so many folds, by the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds == fold


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight of every document and whether it is in the sample that resembles good text."""
    return resampling.resample(table(spark, folder, "documents"), table(spark, folder, "labels"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every text under a model of nine tenths of the documents."""
    return context_mixing.score_documents(
        table(spark, folder, "documents"), "crc32(coalesce(cast(doc_id as string), '')) % 10 = 0")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule that decides on every page's URL, and its verdict."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, url_rules.rule_table(spark, URL_RULES)).select(
        "page_id", "host", "path", "rule", "verdict")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.group_near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_distance=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def host_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, and what remains after the rules for documents and hosts."""
    return host_quality.judge_by_host(table(spark, folder, "documents"))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often every document goes into a mix with the target shares of good, poor and toxic text."""
    return domain_mixing.document_rates(
        table(spark, folder, "documents"), table(spark, folder, "labels"), DOMAIN_TARGET).drop("text_hash")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of those that name theirs."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    parser = language_id.learn_languages(docs.where(~in_fold(4, 2)))
    return language_id.identify_languages(docs.select("doc_id", "text"), parser).select(
        "doc_id", in_fold(4, 2).alias("held_out"), "lang_pred", "score")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document after a uniform shuffle; shard sizes differ by one row at most."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shuffle_into_shards(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Counts and digests of conversations, read back from their training text."""
    return chat_format.read_back(chat_format.format_turns(conversations))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in benchmark passages, and the items they come from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_items(docs, table(spark, folder, "benchmark"))
    hit = F.aggregate(F.transform("hits", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)), F.lit(0).cast("long"), lambda a, x: a + x)
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return jaccard.similar_groups(table(spark, folder, "documents"), width=4, percent=85)


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Groups and links between the tokens that a byte-level and a piece vocabulary cut every text into."""
    aligned = alignment.align(table(spark, folder, "documents"), alignment.Tokenizers.read())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.rate_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The usual form of every word of seven letters or more that occurs twice in ``docs``."""
    return spelling.group_variants(spelling.count_words(docs))
