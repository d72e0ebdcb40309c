"""Finding and removing benchmark test items in training text.

All test items go into one suffix automaton over their words. Each training
text runs through it word by word, which gives the longest item passage that
ends at every word; passages of ``window`` words or more, and whole items that
are shorter, count as contamination.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vestis.llm.automaton import SuffixAutomaton
from vestis.llm.ngrams import sliced

WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: Digits, letters and everything beyond ASCII stay, A-Z in lower case; all else parts words.
NORMALISED = bytes(c if WORD.fullmatch(bytes([c])) else 32 for c in range(256)).lower()

#: Characters of test items that one automaton holds.
BLOCK_CHARS = 20_000_000


def words_of(text: bytes) -> list[bytes]:
    return text.translate(NORMALISED).split()


class ItemIndex:
    """Suffix automaton of test items that tells which items hold a matched window."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int) -> None:
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.automaton = SuffixAutomaton()
        coded = [(item_id, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words_of(text)])
                 for item_id, text in items]
        coded = [(item_id, codes) for item_id, codes in coded if codes]
        self.shortest = min((min(len(codes), window) for _, codes in coded), default=window)
        for _, codes in coded:
            self.automaton.add(codes)
        #: Items by the state of a whole window, or of the whole item if it is shorter.
        self.items: dict[int, set[str | None]] = {}
        self.short: set[int] = set()
        for item_id, codes in coded:
            for at, state, length in self.matches(codes):
                if length >= window:
                    self.items.setdefault(self.window_state(state), set()).add(item_id)
                elif at == len(codes) - 1 == length - 1:
                    self.items.setdefault(state, set()).add(item_id)
                    self.short.add(state)

    def matches(self, codes: list[int]) -> Iterator[tuple[int, int, int]]:
        """For each word: its place, the automaton's state and the length of the longest passage ending there."""
        edges, links, lengths = self.automaton.edges, self.automaton.links, self.automaton.lengths
        state = length = 0
        for at, code in enumerate(codes):
            while code not in edges[state]:
                state = links[state]
                length = lengths[state]
            state = edges[state][code]
            length += 1
            yield at, state, length

    def window_state(self, state: int) -> int:
        """The state of the last ``window`` words of a longer match."""
        links, lengths = self.automaton.links, self.automaton.lengths
        while lengths[links[state]] >= self.window:
            state = links[state]
        return state

    def _found(self, state: int, length: int) -> Iterator[tuple[int, int]]:
        """(words, state) of the window and the short items that end where the match does."""
        links, lengths = self.automaton.links, self.automaton.lengths
        if length >= self.window:
            yield self.window, self.window_state(state)
        if self.short:
            if length < lengths[state]:
                state = links[state]
            while state > 0:
                if state in self.short:
                    yield lengths[state], state
                state = links[state]

    def scan(self, words: list[bytes]) -> tuple[np.ndarray, set[str | None]]:
        """Which words are hit, and the items found. Only runs of words known from items can match."""
        codes = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int32, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([False], codes >= 0, [False]))))
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= self.shortest
        hit, items = np.zeros(len(words), bool), set()
        for start, end in zip(starts[long].tolist(), ends[long].tolist(), strict=True):
            for at, state, length in self.matches(codes[start:end].tolist()):
                if length >= self.shortest:
                    for n, found in self._found(state, length):
                        hit[start + at + 1 - n:start + at + 1] = True
                        items |= self.items[found]
        return hit, items


def without_hits(text: bytes, hit: np.ndarray) -> bytes:
    """``text`` without each run of hit words and what stands between them."""
    kept, at, run = [], 0, None
    for flag, word in zip(hit.tolist(), WORD.finditer(text), strict=True):
        if flag and run is None:
            run = word.start()
            kept.append(text[at:run])
        if flag:
            at = word.end()
        else:
            run = None
    return b"".join([*kept, text[at:]])


def _runs(hit: np.ndarray) -> list[int]:
    """Starts and ends of the runs of hit words, in turn."""
    return np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])))).tolist()


def _scan_batches(batches: Iterator[pa.RecordBatch], index: ItemIndex) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        counts, runs, found = [], [], []
        for text, hits, items in zip(batch["_bytes"], batch["hits"].to_pylist(), batch["item_ids"].to_pylist(), strict=True):
            words = words_of(text.as_py() or b"")
            hit, new = index.scan(words)
            for start, end in zip(hits[::2], hits[1::2], strict=True):
                hit[start:end] = True
            counts.append(len(words))
            runs.append(_runs(hit))
            found.append(sorted({*items, *(new - {None})}))
        replaced = {"n_words": pa.array(counts, pa.int64()), "hits": pa.array(runs, pa.list_(pa.int32())),
                    "item_ids": pa.array(found, pa.list_(pa.string()))}
        yield pa.RecordBatch.from_arrays([replaced.get(n, batch[n]) for n in batch.schema.names], batch.schema.names)


def item_blocks(items: DataFrame, window: int, block_chars: int) -> Iterator[ItemIndex]:
    """Indexes of all items, each over about ``block_chars`` characters of them, which bounds its memory."""
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text"))
    items = items.where("text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_chars))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == block).collect()
        yield ItemIndex([(r["item_id"], bytes(r["text"])) for r in rows], window)


def find_items(docs: DataFrame, items: DataFrame, window: int = 10, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with n_words, hits and item_ids (replacing such columns).

    ``hits`` holds the start and end of each run of words that lie inside an
    item passage of ``window`` words or inside a whole shorter item;
    ``item_ids`` names the items found, as sorted text. Null and empty texts
    have no words, items without words match nothing, and items without an id
    hit words but are not named. Larger test sets are scanned in blocks.
    """
    found = _unscanned(docs)
    for index in item_blocks(items, window, block_chars):
        found = found.mapInArrow(partial(_scan_batches, index=index), found.schema)
    return found.drop("_bytes")


def _unscanned(docs: DataFrame) -> DataFrame:
    return docs.drop("n_words", "hits", "item_ids").withColumns({
        "_bytes": F.col("text").cast("binary"), "n_words": F.lit(0).cast("long"),
        "hits": F.array().cast("array<int>"), "item_ids": F.array().cast("array<string>")})


def _clean_batches(batches: Iterator[pa.RecordBatch], index: ItemIndex, max_coverage: float) -> Iterator[pa.RecordBatch]:
    """Scans for the items of ``index`` too, then drops or cleans each document."""
    for batch in _scan_batches(batches, index):
        texts, kept = [], []
        for text, words, runs in zip(batch["text"], batch["n_words"].to_pylist(), batch["hits"].to_pylist(), strict=True):
            text = text.as_py()
            kept.append(sum(runs[1::2]) - sum(runs[::2]) <= max_coverage * words)
            if runs and kept[-1]:
                hit = np.zeros(words, bool)
                for start, end in zip(runs[::2], runs[1::2], strict=True):
                    hit[start:end] = True
                text = without_hits(text.encode(), hit).decode()
            texts.append(text)
        cleaned = [pa.array(texts, pa.string()) if n == "text" else batch[n] for n in batch.schema.names]
        yield pa.RecordBatch.from_arrays(cleaned, batch.schema.names).filter(pa.array(kept, pa.bool_()))


def remove_items(docs: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without the passages of test items, in the columns of ``docs``.

    Runs of hit words are cut out of the text; documents with more than
    ``max_coverage`` of their words hit are dropped whole. All other documents
    stay as they are, those without a text included.
    """
    *others, last = item_blocks(items, window, BLOCK_CHARS)
    found = _unscanned(docs)
    for index in others:
        found = found.mapInArrow(partial(_scan_batches, index=index), found.schema)
    cleaned = found.mapInArrow(partial(_clean_batches, index=last, max_coverage=max_coverage), found.schema)
    return cleaned.select(docs.columns)
