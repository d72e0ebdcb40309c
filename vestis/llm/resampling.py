"""Quality classifier by importance resampling.

Two generative models of hashed n-grams, one of good documents and one of the
raw corpus, give each document the weight that makes a weighted sample of the
corpus look like the good documents. The sample is drawn without replacement
by the Gumbel top-k method.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vestis.llm.ngrams import class_counts, labelled_sample, log_ratios, weigh
from vestis.llm.storage import checkpointed

BITS = 19
DIGIT = 16


def gumbel(doc_id: object, seed: int) -> float:
    """Standard Gumbel noise that is fixed by the document's id."""
    uniform = ((xxh64_intdigest(str(doc_id).encode(), seed) >> 11) + 0.5) / (1 << 53)
    return float(-np.log(-np.log(uniform)))


def kth_largest(df: DataFrame, column: str, k: int) -> int | None:
    """The k-th largest value of a long column, found in four counting passes of 16 bits each."""
    sortable = F.col(column).bitwiseXOR(F.lit(-1 << 63))
    found = 0
    for shift in range(64 - DIGIT, -1, -DIGIT):
        digit = F.shiftrightunsigned(sortable, shift).bitwiseAND((1 << DIGIT) - 1).alias("digit")
        rest = df if shift == 64 - DIGIT else df.where(F.shiftrightunsigned(sortable, shift + DIGIT) == found)
        for value, n in rest.groupBy(digit).count().orderBy(F.desc("digit")).collect():
            if k <= n:
                found = found << DIGIT | value
                break
            k -= n
        else:
            return None
    return found - (1 << 63)


def resample(docs: DataFrame, labels: DataFrame, share: float | None = None, labelled: int = 20_000, seed: int = 0) -> DataFrame:
    """One row per document with its log importance weight, its noisy ``sort_key`` and ``selected``.

    The target model is learned from the documents labelled as of good quality
    and not toxic, among at most ``labelled`` labels; the raw model from all
    documents. ``share`` of the documents is selected, by default the share of
    good ones among the labels. Rows that tie with the last one selected are
    selected too, as repeated rows are. Null and empty texts weigh as much as
    the average document. Without good labels all weights are equal.
    """
    sample = labelled_sample(labels, labelled)
    good = {doc_id: 1 for doc_id, quality, toxic in sample if quality and not toxic}
    counts = class_counts(docs, good, BITS)
    ratios = log_ratios(counts[0], counts[1] if good else counts[0])
    if share is None:
        share = len(good) / len(sample) if good else 1.0

    def weigh_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = np.array([weigh(t.as_py(), ratios, BITS) for t in batch["text"]], np.float64)
            noisy = weights + np.array([gumbel(i, seed) for i in batch["doc_id"].to_pylist()], np.float64)
            bits = noisy.view(np.int64)
            ordered = np.where(bits < 0, ~bits ^ np.int64(-1 << 63), bits)  # sorts like the numbers
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(weights), pa.array(ordered)],
                                             ["doc_id", "log_weight", "sort_key"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    weighed = checkpointed(docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        weigh_batches, f"doc_id {id_type}, log_weight double, sort_key long"))
    last = kth_largest(weighed, "sort_key", max(1, round(share * weighed.count())))
    return weighed.withColumn("selected", F.col("sort_key") >= F.lit(last).cast("long"))
