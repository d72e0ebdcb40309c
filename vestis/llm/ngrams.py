"""Counts of hashed n-grams by class of document."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALNUM = b"".join(bytes([c]) for c in range(256) if c >= 0x80 or chr(c).isalnum())
ONLY_WORDS = bytes(c if c in ALNUM else 32 for c in range(256)).lower()
MIX = np.uint32(0x9E3779B1)
#: Stands for any word that is said four times in a row.
STUCK = np.uint32(1)
#: Documents at the expected rate that every bucket is given, so that rare n-grams weigh little.
PRIOR = 50.0
#: Documents that a task has in memory as Python objects at a time.
DOCUMENTS = 500
#: Standard deviations from the expected count at which an n-gram tells something.
CLEAR = 5.0


def sliced(batches: Iterator[pa.RecordBatch], documents: int = DOCUMENTS) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, at most ``documents`` at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, documents):
            yield batch.slice(start, documents)


def buckets(text: bytes | None, bits: int) -> np.ndarray:
    """Hash buckets of the words, word pairs and runs of marks in a text; null counts as empty.

    A word said again and again counts as one n-gram of its own, whatever the word.
    """
    text = text or b""
    words, marks = text.translate(ONLY_WORDS).split(), text.translate(None, ALNUM).split()
    coded = np.fromiter(map(crc32, words), np.uint32, len(words))
    signs = np.fromiter(map(crc32, marks), np.uint32, len(marks))
    pairs = coded[:-1] * MIX + coded[1:]
    same = coded[:-1] == coded[1:]
    pairs[:-2][same[:-2] & same[1:-1] & same[2:]] = STUCK
    return (np.concatenate((coded, pairs, ~signs)) * MIX >> np.uint32(32 - bits)).astype(np.int32)


def weigh(text: bytes | None, weights: np.ndarray, bits: int) -> np.ndarray:
    """Sum of the weights (by bucket in the last axis) of a text's n-grams; repeats add less and less."""
    found, times = np.unique(buckets(text, bits), return_counts=True)
    return weights[..., found] @ (1 + np.log(times))


def clear_log_ratios(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """log(seen / expected) by bucket, or 0 where the difference is small or may be chance.

    There are so many n-grams without a message that their noise would drown the others.
    """
    ratios = np.log((seen + PRIOR) / (expected + PRIOR))
    clear = (np.abs(seen - expected) > CLEAR * np.sqrt(expected + 1)) & (np.abs(ratios) > np.log(2))
    return np.where(clear, ratios, 0).astype(np.float32)


def log_ratios(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log probability ratio of each bucket between a target and the raw text.

    Both are put on one scale by the ratio of the typical n-gram, so that an
    ordinary document weighs about 0 at any length.
    """
    seen = np.flatnonzero(target)
    if not len(seen):
        return np.zeros(len(raw), np.float32)
    rates = target[seen] / raw[seen]
    order = np.argsort(rates)
    middle = np.searchsorted(np.cumsum(target[seen][order]), target.sum() / 2)
    return clear_log_ratios(target, raw * rates[order][middle])


def class_counts(docs: DataFrame, classes: dict[object, int], bits: int, whole: bool = True) -> np.ndarray:
    """Documents that hold each bucket's n-grams (column): of all ``docs`` (row 0) and of each class (rows from 1).

    Documents are counted rather than n-grams, or a word that one document
    repeats a thousand times would pass for a common one. Without ``whole``
    only the documents of the classes are read through.

    ``classes`` gives the class, from 1, of a bounded sample of doc_ids. Every
    task sends one number per class and bucket at most.
    """
    width = 1 << bits
    rows = 1 + max(classes.values(), default=0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((rows, width), np.int64)
        for batch in sliced(batches):
            found: dict[int, list[np.ndarray]] = {}
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                if whole or doc_id in classes:
                    found.setdefault(classes.get(doc_id, 0), []).append(np.unique(buckets(text.as_py(), bits)))
            for row, parts in found.items():
                grams = np.bincount(np.concatenate(parts), minlength=width)
                counts[0] += grams
                if row:
                    counts[row] += grams
        places = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(counts.ravel()[places])], ["place", "n"])

    found = (docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(count, "place long, n long")
             .groupBy("place").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(rows * width)
    counts[found["place"].to_numpy()] = found["n"].to_numpy()
    return counts.reshape(rows, width)


def labelled_sample(labels: DataFrame, limit: int) -> list[tuple[object, int, int]]:
    """(doc_id, quality, toxic) of at most ``limit`` labelled documents, in the order of a hash.

    Of contradicting labels the worse one counts; rows with a null are left out.
    """
    worst = labels.where("doc_id is not null and quality is not null and toxic is not null").groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return [tuple(r) for r in worst.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).collect()]
