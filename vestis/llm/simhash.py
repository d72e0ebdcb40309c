"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints that differ in k bits have a common point half way between
them. Every fingerprint therefore emits all variants within half the radius,
and fingerprints that meet on a variant are compared. For an odd radius half a
bit is missing: the variants are then taken over three ways of leaving out a
third of the bits, of which at least one leaves out a differing bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vestis.llm.components import components
from vestis.llm.ngrams import sliced
from vestis.llm.storage import checkpointed

BITS = 64
HASH_SEED = 42
BLOCK = 1 << 16


def simhash(text: bytes | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a text: bits set in over half of its shingles' XXH64.

    A-Z count as lower case; words stand between ASCII white space. Shorter
    texts are one shingle; a text without words, or null, has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    width = min(shingle_words, len(words))
    starts = np.concatenate(([0], spaces + 1))[:len(words) - width + 1]
    ends = np.concatenate((spaces, [len(joined)]))[width - 1:]
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(starts), BLOCK):
        cuts = zip(starts[k:k + BLOCK].tolist(), ends[k:k + BLOCK].tolist(), strict=True)
        hashes = np.fromiter((xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in cuts), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view(np.uint64)[0])


def variant_masks(max_distance: int) -> list[tuple[int, int]]:
    """(bits kept, bits flipped) of every variant a fingerprint emits; a variant is ``kept & print ^ flipped``."""
    half = max_distance // 2
    if max_distance % 2 == 0:
        left_out = [range(0)]
    else:  # any max_distance bits hit one of the parts, as all but max_distance - 1 bits are in one
        left_out = [range(part, BITS - max_distance + 1, 3) for part in range(3)]
    masks = []
    for part in left_out:
        kept = [b for b in range(BITS) if b not in part]
        keep = sum(1 << b for b in kept)
        masks += [(keep, sum(1 << b for b in flips)) for n in range(half + 1) for flips in combinations(kept, n)]
    return masks


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def linked_pairs(prints: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Pairs within ``max_distance`` that connect all of ``prints`` that such pairs can connect.

    At most one pair per fingerprint is returned.
    """
    pairs, rest = [], prints
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = np.bitwise_count((rest ^ one).view(np.uint64)) <= max_distance
            if near.any():
                pairs += [(int(one), int(other)) for other in rest[near]]
                reached += list(rest[near])
                rest = rest[~near]
    return pairs


def near_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) between distinct ``fingerprint`` values (long) that connect all within ``max_distance`` bits."""
    masks = F.array(*(F.struct(F.lit(_signed(keep)).alias("keep"), F.lit(_signed(flip)).alias("flip"))
                      for keep, flip in variant_masks(max_distance)))
    variants = prints.select("fingerprint", F.explode(masks).alias("m")).select(
        F.col("fingerprint").bitwiseAND(F.col("m.keep")).bitwiseXOR(F.col("m.flip")).alias("variant"), "fingerprint")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = (np.zeros(0, np.int64), np.zeros(0, np.int64))
        for batch in chain(batches, [None]):
            if batch is None:
                keys, values, cut = *carried, len(carried[0])
            else:
                keys = np.concatenate((carried[0], batch["variant"].to_numpy()))
                values = np.concatenate((carried[1], batch["fingerprint"].to_numpy()))
                cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last variant may go on
            carried = (keys[cut:], values[cut:])
            keys, values = keys[:cut], values[:cut]
            edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True]))) if cut else np.zeros(1, np.int64)
            sizes = np.diff(edges)
            two = edges[:-1][sizes == 2]
            near = np.bitwise_count((values[two] ^ values[two + 1]).view(np.uint64)) <= max_distance if len(two) else np.zeros(0, bool)
            pairs = [p for s, n in zip(edges[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True)
                     for p in linked_pairs(values[s:s + n], max_distance)]
            more = np.array(pairs, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate((values[two][near], more[:, 0]))),
                 pa.array(np.concatenate((values[two + 1][near], more[:, 1])))], ["a", "b"])

    return variants.repartition("variant").sortWithinPartitions("variant").mapInArrow(meet, "a long, b long").distinct()


def group_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One row per document: doc_id, text_hash, fingerprint (long) and component_id.

    ``component_id`` is the smallest doc_id that can be reached over
    fingerprints that differ in ``max_distance`` bits or fewer. Documents with
    the same fingerprint are one point of the graph, however many they are.
    Texts without words have fingerprint 0 and are linked like any other;
    null ids are never the smallest, and a group of nothing else has a null
    component_id. ``text_hash`` tells apart rows that share a doc_id.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            values = np.fromiter((simhash(t.as_py(), shingle_words) for t in batch["text"]), np.uint64, len(batch["text"]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(values.view(np.int64))],
                                             ["doc_id", "text_hash", "fingerprint"])

    printed = checkpointed(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
        .mapInArrow(prints, f"doc_id {id_type}, text_hash long, fingerprint long"))
    points = checkpointed(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = components(near_fingerprints(points.select("fingerprint"), max_distance))
    rooted = points.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component_of = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return printed.join(component_of, "fingerprint", "left").select("doc_id", "text_hash", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id.

    Of rows that share that doc_id one stays. In a group without any doc_id
    one row stays.
    """
    grouped = group_near_duplicates(docs, shingle_words, max_distance)
    first = grouped.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    named = first.where("doc_id is not null").groupBy("doc_id").agg(F.min("text_hash").alias("text_hash"))
    nameless = first.where("doc_id is null").groupBy("fingerprint").agg(F.min("text_hash").alias("text_hash"))
    nameless = nameless.select(F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id"), "text_hash")
    kept = named.union(nameless).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    hashed = docs.withColumn("_text_hash", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash"))
    return hashed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_text_hash"]).select(docs.columns)
