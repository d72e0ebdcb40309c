"""Groups of documents whose sets of word n-grams are similar, by an exact join that uses what sets have in common.

The n-grams of a set stand in one order for all sets, rare ones first. Two
similar sets share one of their first n-grams, so only those are listed. The
lists are cut into blocks of sets of similar size, and the place of an n-gram in
a set tells which blocks can hold a partner; all others are skipped.

Within a list a few sets are compared with all others first. A set that is
similar to one of them takes over its answers: it joins its group and is never
compared with the rest of the group. What remains between different groups is
compared in the next rounds, with eight times as many sets in each, until all
pairs are settled. A group of thousands of near copies thus costs a few
comparisons for each of its members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vestis.llm.components import components
from vestis.llm.ngrams import sliced
from vestis.llm.storage import written

#: N-grams are counted in so many buckets (a power of two), to tell which are frequent.
BUCKET_BITS = 20
HASH_BITS = 57
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Sets of a list that are compared with all others in the first round, and how much more in each later one.
PIVOTS, GROWTH = 2, 8


def shingle_hashes(text: bytes | None, width: int) -> np.ndarray:
    """Distinct 57-bit hashes of the runs of ``width`` words, or of all words if there are fewer."""
    words = (text or b"").lower().split()
    coded = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    size = min(width, len(words))
    if not size:
        return coded
    hashes = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        hashes = (hashes ^ coded[k:len(coded) - size + 1 + k]) * FACTOR
        hashes ^= hashes >> np.uint64(32)
    return np.unique(hashes >> np.uint64(64 - HASH_BITS))


def bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int64)


def frequency_levels(docs: DataFrame, width: int) -> np.ndarray:
    """For each bucket how often its n-grams occur in all ``docs`` (text), in powers of two over the mean."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in sliced(batches):
            counts += np.bincount(np.concatenate([bucket(shingle_hashes(t.as_py(), width)) for t in batch["text"]]), minlength=len(counts))
        places = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(places.astype(np.int32)), pa.array(counts[places])], ["place", "n"])

    found = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "place int, n long").groupBy("place").agg(
        F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << BUCKET_BITS)
    counts[found["place"].to_numpy()] = found["n"].to_numpy()
    return np.log2(1 + counts / (1 + counts.mean())).astype(np.uint8)


def ordered(text: bytes | None, width: int, levels: np.ndarray) -> np.ndarray:
    """A text's set of n-grams as numbers in the common order."""
    hashes = shingle_hashes(text, width)
    return np.sort(levels[bucket(hashes)].astype(np.uint64) << np.uint64(HASH_BITS) | hashes).view(np.int64)


def _arrays(batches: Iterator[pa.RecordBatch], width: int, levels: np.ndarray, percent: int | None) -> Iterator[pa.RecordBatch]:
    """Each row with the hash of its set, the set's size and its n-grams: all, or those that a similar set must share one of."""
    for batch in sliced(batches):
        sets = [ordered(t.as_py(), width, levels) for t in batch["text"]]
        ids = pa.array([xxh64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets], pa.int64())
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        kept = sizes if percent is None else sizes - -(-sizes * percent // 100) + (sizes > 0)
        grams = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(kept))), pa.int32()),
                                         pa.array(np.concatenate([s[:k] for s, k in zip(sets, kept.tolist())])))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], ids, pa.array(sizes), grams],
                                         ["doc_id", "text_hash", "set", "size", "grams"])


def size_block(size: Column, percent: int) -> Column:
    """Number of the block for sets of a size; similar sets are at most two blocks apart."""
    return F.floor(F.log(size.cast("double")) / log(100.5 / percent)).cast("int")


def similar_groups(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    Two documents are linked if their sets of distinct runs of ``width`` words
    have at least ``percent`` % of their union in common. ``component_id`` is
    the smallest doc_id that links can reach. A text with fewer words is one
    run; a text without words, or null, is linked with nothing. Null ids are
    never the smallest. Equal sets are one point of the graph, however many
    documents have them. Sets and runs are told apart by hashes of 64 and 57
    bits. Other columns are left out.
    """
    levels = frequency_levels(docs, width)
    read = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, set long, size long, grams array<long>"
    signed = written(read.mapInArrow(lambda batches: _arrays(batches, width, levels, percent), schema))
    sets = written(signed.where("set is not null").groupBy("set").agg(
        F.first("size").alias("size"), F.first("grams").alias("grams"), F.min("doc_id").alias("first_id"),
        F.min(F.struct("doc_id", "text_hash")).alias("row")).withColumn("row", F.xxhash64("row.doc_id", "row.text_hash")))

    #: The largest partner that has enough n-grams left from this one on.
    most = F.floor((F.col("size") - F.col("place")) * (100 + percent) / percent) - F.col("size")
    listed = sets.select("set", "size", F.posexplode("grams").alias("place", "gram")).select("gram", "set", "size", most.alias("most"))
    lists = listed.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
    lists = written(listed.join(lists, "gram"))

    def whole(some: DataFrame) -> DataFrame:
        """All n-grams of ``some`` sets (set), from one text of each."""
        rows = written(sets.join(some, "set", "left_semi").select("row"))
        texts = read.withColumn("row", F.xxhash64("doc_id", "text_hash")).join(rows, "row", "left_semi").dropDuplicates(["row"])
        return written(texts.drop("row").mapInArrow(lambda batches: _arrays(batches, width, levels, None), schema).select("set", "grams"))

    roots = settle(lists, sets.select("set", "size", "grams"), whole, percent)
    rooted = sets.select("set", "first_id").join(roots.withColumnRenamed("node", "set"), "set", "left").withColumn(
        "root", F.coalesce("root", "set"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component_of = rooted.join(smallest, "root").select("set", "component_id")
    return signed.select("doc_id", F.col("size").alias("n_shingles"), "set").join(component_of, "set", "left").select(
        "doc_id", "n_shingles", F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def similar_pairs(pairs: DataFrame, sets: DataFrame, whole: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that are similar.

    The first n-grams of both, which ``sets`` (set, size, grams) holds, rule
    out most of the others; ``whole`` gives all n-grams of what is left.
    """
    def with_grams(pairs: DataFrame, sets: DataFrame) -> DataFrame:
        for c in ("a", "b"):
            pairs = pairs.join(sets.select(*(F.col(n).alias(c if n == "set" else f"{n}_{c}") for n in sets.columns)), c)
        return pairs.withColumn("common", F.size(F.array_intersect("grams_a", "grams_b")))

    unseen = F.when(F.element_at("grams_a", -1) < F.element_at("grams_b", -1), F.col("size_a") - F.size("grams_a")).otherwise(
        F.col("size_b") - F.size("grams_b"))
    possible = (100 + percent) * (F.col("common") + unseen) >= percent * (F.col("size_a") + F.col("size_b"))
    pairs = written(with_grams(pairs, sets).where(possible).select("a", "b"))
    if pairs.isEmpty():
        return pairs
    found = with_grams(pairs, whole(pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()))
    union = F.size("grams_a") + F.size("grams_b") - F.col("common")
    return written(found.where(100 * F.col("common") >= percent * union).select("a", "b"))


def settle(lists: DataFrame, sets: DataFrame, whole: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """(node, root) of the sets that are linked, from ``lists`` (gram, set, size, most, n); see :func:`similar_pairs`."""
    links: list[DataFrame] = []
    roots, done, now = None, 0, PIVOTS
    lists = lists.withColumn("turn", F.pmod(F.xxhash64("set"), F.lit(1 << 40)) / float(1 << 40) * F.col("n"))
    while True:
        grouped = lists.withColumn("root", F.col("set")) if roots is None else lists.join(
            roots.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
        if roots is not None:  # lists within one group are settled
            open_lists = grouped.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
            grouped = written(grouped.join(open_lists.select("gram"), "gram", "left_semi"))
            lists = grouped.drop("root")
        waiting = grouped.where(F.col("turn") >= done).withColumn("block", size_block(F.col("size"), percent))
        reach = F.sequence(size_block(F.ceil(F.col("size") * percent / 100), percent), size_block(F.greatest("most", "size"), percent))
        pivots = grouped.where(f"turn >= {done} and turn < {now}").select(
            "gram", F.explode(reach).alias("block"), *(F.col(c).alias(f"pivot_{c}") for c in ("set", "size", "most", "root")))
        met = pivots.join(waiting, ["gram", "block"]).where("root <> pivot_root and size <= pivot_most and pivot_size <= most")
        pairs = met.select(F.least("set", "pivot_set").alias("a"), F.greatest("set", "pivot_set").alias("b")).distinct()
        links.append(similar_pairs(pairs, sets, whole, percent))
        lists = lists.where(F.col("n") > now)
        roots = components(reduce(DataFrame.union, links))
        if lists.isEmpty():
            return roots
        done, now = now, now * GROWTH
