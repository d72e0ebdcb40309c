"""Document quality rules, and verdicts on whole hosts drawn from them.

A host (website, feed or other source) whose documents mostly fail the rules
is not worth keeping even where a document passes by luck. The observed
failure rate of a small host is noisy, so it is shrunk towards the rate of all
hosts with a beta prior that is estimated from the hosts themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vestis.llm.storage import checkpointed

SYMBOLS = b"#*$%&|<>"
BETWEEN_WORDS = b" \t\n\r\x0b\x0c"
CONTINUATION = bytes(range(0x80, 0xC0))
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes], width: int = 5) -> int:
    """How many words stand in windows of ``width`` words that occur twice or more.

    Windows are compared by a 64-bit hash.
    """
    windows = len(words) - width + 1
    if windows < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    keys = np.zeros(windows, np.uint64)
    for k in range(width):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + windows]
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(keys, twice))
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + width] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def measure(text: bytes | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text; null counts as empty."""
    text = text or b""
    words = text.split()
    return (
        len(words),
        len(text.translate(None, BETWEEN_WORDS + CONTINUATION)),
        len(text) - len(text.translate(None, SYMBOLS)),
        repeated_lines(text),
        repeated_words(words),
    )


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.array([measure(t.as_py()) for t in batch["text"]], np.int64).reshape(-1, len(MEASURES))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["host"], *(pa.array(rows[:, k]) for k in range(len(MEASURES)))],
            ["doc_id", "host", *MEASURES])


def failure_prior(hosts: DataFrame) -> tuple[float, float]:
    """Mean and strength (in documents) of a beta prior for the hosts' failure rates.

    ``hosts`` has n documents and ``failed`` of them per host. The strength
    follows from how much more the rates differ between hosts than chance
    alone explains (method of moments). Without documents or differences the
    prior is strong, so that every host gets the common rate.
    """
    total = hosts.agg(F.sum("n").alias("n"), F.sum("failed").alias("failed"), F.count("*").alias("hosts"),
                      F.sum(F.pow("n", 2) * 1.0).alias("squares")).first()
    if not total["n"]:
        return 0.0, 1e6
    mean = total["failed"] / total["n"]
    chance = mean * (1 - mean)
    extra = total["n"] - total["squares"] / total["n"] - (total["hosts"] - 1)
    if chance == 0 or extra <= 0:
        return mean, 1e6
    spread = hosts.agg(F.sum(F.col("n") * F.pow(F.col("failed") / F.col("n") - mean, 2))).first()[0]
    share = min(max((spread / chance - (total["hosts"] - 1)) / extra, 1e-6), 0.999)
    return mean, 1 / share - 1


def judge_by_host(
    docs: DataFrame, host: str = "source", min_words: int = 10, max_repeat_percent: int = 20,
    max_host_rate: float = 0.5,
) -> DataFrame:
    """One row per document with its measures, ``base_failed``, the host's rate and ``kept``.

    ``docs`` needs ``doc_id``, ``text`` and the host column; others are
    ignored. A document fails the base rules with fewer than ``min_words``
    words, or more than ``max_repeat_percent`` of them in repeated windows.
    Hosts whose shrunk failure rate is above ``max_host_rate`` lose all their
    documents. A null text has no words and fails; documents without a host
    are judged by the base rules alone (``host_rate`` is null).
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = ", ".join(f"{m} long" for m in MEASURES)
    measured = docs.select("doc_id", F.col(host).cast("string").alias("host"), F.col("text").cast("binary").alias("text"))
    measured = checkpointed(
        measured.mapInArrow(_measure_batches, f"doc_id {id_type}, host string, {columns}")
        .withColumn("base_failed", (F.col("n_words") < min_words)
                    | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))))
    hosts = measured.where("host is not null").groupBy("host").agg(
        F.count("*").alias("n"), F.count_if("base_failed").alias("failed"))
    mean, strength = failure_prior(hosts)
    rates = hosts.select("host", ((F.col("failed") + mean * strength) / (F.col("n") + strength)).alias("host_rate"))
    return measured.join(rates, "host", "left").select(
        "doc_id", *MEASURES, "base_failed",
        (~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_host_rate)).alias("kept"),
        "host", "host_rate")
