"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other.

Tokens of both kinds cut the same bytes. Every token points to the token of the
other kind that overlaps it and reaches farthest to the right; a token that ends
where one of the other kind ends points to itself or to that one. Following the
pointers, with the steps doubled in each round, brings all tokens of a connected
piece of text to its last token, which names their group.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vestis.llm.ngrams import sliced
from vestis.llm.storage import written

#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The split pattern runs out of stack on longer white space.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")
#: Documents are aligned together up to this many characters; a longer one is a block of its own.
BLOCK_CHARS = 2_000_000


@dataclass(frozen=True)
class Tokenizers:
    """The files of a byte-level BPE (ranks) and of a piece model, so that executors need no copy."""

    ranks: bytes
    pieces: bytes

    @staticmethod
    def read(folder: str | None = None, ranks: str = "byte_bpe_50k.tiktoken", pieces: str = "piece_bpe_32k.model") -> Tokenizers:
        """Both from ``folder``, by default the one that TOKENIZER_DIR names."""
        files = []
        for name in (ranks, pieces):
            with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
                files.append(file.read())
        return Tokenizers(*files)


class Vocabulary(NamedTuple):
    """What each token id stands for, and how it is written before each separator."""

    data: list[bytes]
    sizes: np.ndarray
    told: list[str]


def vocabulary(data: list[bytes], last: str) -> Vocabulary:
    told = [f"{k}{mark}" for mark in (",", last) for k in range(len(data))]
    return Vocabulary(data, np.fromiter(map(len, data), np.int64, len(data)), told)


class Aligner:
    """Encodes texts with both tokenizers and links their tokens."""

    def __init__(self, files: Tokenizers) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, files.ranks.splitlines())}
        self.byte_level = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.a = vocabulary([token for token, _ in sorted(ranks.items(), key=lambda item: item[1])], "|")
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=files.pieces)
        self.b = vocabulary([self._piece(k) for k in range(self.pieces.get_piece_size())], ";")

    def _piece(self, k: int) -> bytes:
        piece = self.pieces.id_to_piece(k)
        return bytes([int(piece[3:-1], 16)]) if self.pieces.is_byte(k) else piece.replace("▁", " ").encode()

    def _byte_level(self, text: str) -> list[int]:
        """Ids of ``text``; long white space up to its last character is one part of the split."""
        ids, at = [], 0
        for space in LONG_SPACE.finditer(text) if len(text) > 10_000 else ():
            end = space.end() - (space.end() < len(text))
            ids += self.byte_level.encode_ordinary(text[at:space.start()])
            ids += self.byte_level._encode_single_piece(text[space.start():end])
            at = end
        return ids + self.byte_level.encode_ordinary(text[at:])

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Token ids of each text after a space; none if the pieces' bytes do not give the text back.

        Those of the byte-level tokens always do.
        """
        a = [self._byte_level(f" {text}") if text else [] for text in texts]
        b = self.pieces.encode([text or "" for text in texts], num_threads=1)
        for k, text in enumerate(texts):
            if text and b"".join(map(self.b.data.__getitem__, b[k])) != f" {text}".encode():
                a[k], b[k] = [], []
        return a, b


@lru_cache(maxsize=1)
def aligner(files: Tokenizers) -> Aligner:
    """One for each Python process."""
    return Aligner(files)


def last_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For each token of both kinds (a, then b) the last token, of kind b, of the group it is in.

    The ends are places in the same bytes, in order, and the last two are equal.
    """
    n = len(ends_a)
    over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    tokens_b = n + np.arange(len(ends_b))
    successor = np.concatenate((n + over_a, np.where(ends_a[over_b] == ends_b, tokens_b, over_b)))
    while True:
        doubled = successor[successor]
        if np.array_equal(doubled, successor):
            return successor - n
        successor = doubled


def links(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of tokens that overlap."""
    first = np.searchsorted(ends_b, np.concatenate(([0], ends_a[:-1])), side="right")
    times = np.searchsorted(ends_b, ends_a) - first + 1
    a = np.repeat(np.arange(len(ends_a)), times)
    return a, first[a] + np.arange(len(a)) - (np.cumsum(times) - times)[a]


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that are aligned together."""
    for batch in sliced(batches, 1000):
        sizes = np.cumsum([len(t) for t in batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()])
        edges = np.flatnonzero(np.diff(sizes // BLOCK_CHARS)) + 1
        for start, end in zip([0, *edges], [*edges, batch.num_rows]):
            yield batch.slice(start, end - start)


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pa.array(values))


def align_block(batch: pa.RecordBatch, tool: Aligner, block: int) -> pa.RecordBatch:
    """The tokens, groups and links of each text in ``batch``."""
    ids_a, ids_b = tool.encode(batch["text"].to_pylist())
    n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (ids_a, ids_b))
    a, b = (np.fromiter(chain.from_iterable(side), np.int64, n) for side, n in ((ids_a, n_a.sum()), (ids_b, n_b.sum())))
    rows = np.arange(batch.num_rows)
    told = [""] * len(rows)
    n_groups, n_links, n_pairs = (np.zeros(len(rows), np.int64) for _ in range(3))
    pairs, uses, place, times = (np.zeros(0, np.int64) for _ in range(4))
    if len(a):
        ends_a, ends_b = np.cumsum(tool.a.sizes[a]), np.cumsum(tool.b.sizes[b])
        last = last_tokens(ends_a, ends_b)
        is_last = np.zeros(len(b), bool)
        is_last[last] = True
        group = (np.cumsum(is_last) - 1)[last]
        group_a, group_b = group[:len(a)], group[len(a):]
        n_groups = np.bincount(np.repeat(rows, n_b)[is_last], minlength=len(rows))

        ends_group_a = np.diff(group_a, append=group_a[-1] + 1)
        in_groups_a, in_groups_b = np.bincount(group_a), np.bincount(group_b)
        merged = np.zeros(len(a) + len(b), np.int64)  # tokens as they are told: of each group first a, then b
        merged[np.arange(len(a)) + (np.cumsum(in_groups_b) - in_groups_b)[group_a]] = a + ends_group_a * len(tool.a.data)
        merged[np.arange(len(b)) + np.cumsum(in_groups_a)[group_b]] = b + is_last * len(tool.b.data) + len(tool.a.told)
        marks = [*tool.a.told, *tool.b.told]
        edges = np.cumsum(n_a + n_b)
        told = ["".join(map(marks.__getitem__, merged[end - n:end].tolist()))[:-1] for n, end in zip(n_a + n_b, edges)]

        one, other = links(ends_a, ends_b)
        of_row = np.repeat(rows, n_a)[one]
        n_links = np.bincount(of_row, minlength=len(rows))
        pairs, found, uses = np.unique(a[one] << 32 | b[other], return_inverse=True, return_counts=True)
        in_row, times = np.unique(of_row * len(pairs) + found, return_counts=True)
        n_pairs = np.bincount(in_row // len(pairs), minlength=len(rows))
        place = in_row % len(pairs)
    first = (rows == 0).astype(np.int64)  # the pairs of the whole block go with its first row
    columns = {
        "doc_id": batch["doc_id"], "n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(n_groups.astype(np.int64)),
        "n_links": pa.array(n_links.astype(np.int64)), "groups": pa.array(told, pa.string()),
        "block": pa.array(np.full(len(rows), block)), "places": _lists(place.astype(np.int32), n_pairs),
        "times": _lists(times.astype(np.int32), n_pairs), "pairs": _lists(pairs, first * len(pairs)),
        "uses": _lists(uses.astype(np.int64), first * len(pairs))}
    return pa.RecordBatch.from_pydict(columns)


def align(docs: DataFrame, files: Tokenizers) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with the tokens of both kinds in groups that cover the same bytes.

    ``groups`` tells the ids as ``a1,a2|b1;a3|b2,b3``; n_a, n_b, n_groups and
    n_links count tokens, groups and overlapping pairs. The other columns hold
    the pairs for :func:`rate_links`. Texts that are null, empty or not given
    back by the tokens' bytes have no tokens. Other columns are left out.
    """
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for k, batch in enumerate(blocks(batches)):
            yield align_block(batch, aligner(files), task + k)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        aligned, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups string, block long, "
                 "places array<int>, times array<int>, pairs array<long>, uses array<long>")


def rate_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with n_best and count_sum in place of the pairs.

    The count of an id pair is how many links hold it in all texts. count_sum
    adds the counts of a text's links; n_best says how many of them have the
    highest count of their b token, ties included. A pair is counted once per
    block of texts before it is shuffled, and no block holds more than its
    texts.
    """
    aligned = written(aligned)
    listed = aligned.select("block", F.posexplode(F.arrays_zip("pairs", "uses")).alias("place", "p")).select(
        "block", "place", F.col("p.pairs").alias("pair"), F.col("p.uses").alias("uses"))
    counts = listed.groupBy("pair").agg(F.sum("uses").alias("n"))
    highest = F.expr("n = max(n) over (partition by pair & 4294967295)")
    rated = listed.join(counts.withColumn("best", highest), "pair").select(F.col("block").alias("in_block"), "place", "n", "best")
    kept = [c for c in aligned.columns if c not in ("block", "places", "times", "pairs", "uses")]

    def add_up(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        place = pairs["place"].to_numpy()
        n, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
        n[place], best[place] = pairs["n"].to_numpy(), pairs["best"].to_numpy()
        lengths = np.array([len(x) for x in texts["places"]], np.int64)
        found, times = (np.concatenate([c.flatten().to_numpy() for c in texts[name].chunks]) for name in ("places", "times"))
        row = np.repeat(np.arange(len(lengths)), lengths)
        sums = np.zeros((2, len(lengths)), np.int64)
        np.add.at(sums[0], row, best[found] * times)
        np.add.at(sums[1], row, n[found] * times)
        return texts.select(kept).append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))

    schema = aligned.select(*kept, F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum")).schema
    return aligned.drop("pairs", "uses").groupBy("block").cogroup(rated.groupBy("in_block")).applyInArrow(add_up, schema)
