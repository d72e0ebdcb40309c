"""Language identification by cross-parsing.

A suffix automaton holds all substrings of a text sample of each language. A
document is parsed against it into the longest phrases that the sample holds.
The more alike document and sample are, the fewer phrases it takes; the
language that needs the fewest bits to name its phrases wins.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vestis.llm.automaton import SuffixAutomaton
from vestis.llm.ngrams import sliced

UNKNOWN = "und"
GAP, OTHER = 0, 1
#: Texts are parsed in blocks of this many characters, many at a time; a phrase ends with its block.
BLOCK = 256
BATCH_CHARS = 4_000_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)


class CrossParser:
    """Suffix automata of one sample per language as one table of transitions."""

    def __init__(self, samples: dict[str, str], symbols: int = 250) -> None:
        self.languages = sorted(samples)
        seen = Counter(p for text in samples.values() for p in _points(text).tolist() if chr(p).isalpha())
        self.alphabet = {point: k + 2 for k, (point, _) in enumerate(seen.most_common(symbols))}
        self.width = len(self.alphabet) + 2
        tables, self.roots, self.phrase_bits, rows = [np.zeros(self.width, np.int32)], [], [], 1
        for language in self.languages:
            codes = self.codes(samples[language])
            automaton = SuffixAutomaton()
            automaton.add(codes.tolist())
            table = np.zeros((len(automaton.edges), self.width), np.int32)
            for state, edges in enumerate(automaton.edges):
                table[state, list(edges)] = [(rows + target) * self.width for target in edges.values()]
            root = rows * self.width
            tables.append(table.ravel())
            self.roots.append(root)
            self.phrase_bits.append(np.log2(len(codes) + 2))
            rows += len(table)
        self.table = np.concatenate(tables)

    def _code_of(self) -> np.ndarray:
        if not hasattr(self, "_codes"):
            self._codes = np.where(_letters(), OTHER, GAP).astype(np.int32)
            self._codes[list(self.alphabet)] = list(self.alphabet.values())
        return self._codes

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_codes"}

    def codes(self, text: str) -> np.ndarray:
        """Letters in lower case as numbers, with one ``GAP`` for all that stands between words."""
        codes = self._code_of()[_points(text)]
        return codes[(codes != GAP) | (np.concatenate(([OTHER], codes[:-1])) != GAP)]

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases that each text (row) takes in each language (column)."""
        lengths = np.array([len(t) for t in texts])
        blocks = -(-lengths // BLOCK)
        owner = np.repeat(np.arange(len(texts)), blocks)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        sizes = np.minimum(lengths[owner] - nth * BLOCK, BLOCK)
        starts = (np.cumsum(lengths) - lengths)[owner] + nth * BLOCK
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        stream = np.concatenate(texts)
        active = np.searchsorted(-sizes, -np.arange(BLOCK))  # blocks with more than so many characters
        counts = np.zeros((len(self.roots), len(owner)), np.int32)
        for language, root in enumerate(self.roots):
            state = np.full(len(owner), root, np.int32)
            first = self.table[root:root + self.width]
            first = np.where(first == 0, root, first)  # a symbol that the sample lacks is a phrase of its own
            count = counts[language]
            for step, n in enumerate(active.tolist()):
                code = stream[starts[:n] + step]
                following = self.table[state[:n] + code]
                ended = following == 0
                count[:n] += ended
                state[:n] = np.where(ended, first[code], following)
        totals = np.zeros((len(texts), len(self.roots)))
        np.add.at(totals, owner[order], counts.T + 1)
        return totals

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language and score of each text."""
        languages, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        coded: list[tuple[int, np.ndarray]] = []

        def decide() -> None:
            bits = self.phrases([c for _, c in coded]) * self.phrase_bits
            best = bits.argmin(axis=1)
            ordered = np.sort(bits, axis=1)
            rival = ordered[:, 1] if bits.shape[1] > 1 else np.array([len(c) for _, c in coded]) * self.phrase_bits[0] + 1
            for row, (at, _) in enumerate(coded):
                languages[at] = self.languages[best[row]]
                scores[at] = max(0.0, 1 - ordered[row, 0] / max(rival[row], ordered[row, 0]))
            coded.clear()

        held = 0
        for at, text in enumerate(texts):
            codes = self.codes(text) if text and self.roots else np.zeros(0, np.int32)
            if (codes != GAP).any():
                coded.append((at, codes))
                held += len(codes)
            if held > BATCH_CHARS:
                decide()
                held = 0
        if coded:
            decide()
        return languages, scores


def learn_languages(labelled: DataFrame, texts_per_language: int = 40, chars_per_text: int = 500) -> CrossParser:
    """A parser fitted on a bounded sample of ``labelled`` (text, lang).

    The sample is at most ``texts_per_language`` texts of each language, in
    the order of a hash, with at most ``chars_per_text`` characters of each.
    Rows without a text or language are left out.
    """
    ordered = labelled.where("text is not null and lang is not null").select(
        "lang", F.substring("text", 1, chars_per_text).alias("text"), F.xxhash64("text").alias("place"))
    nth = F.expr("row_number() over (partition by lang order by place)")
    rows = ordered.withColumn("nth", nth).where(F.col("nth") <= texts_per_language).collect()
    samples: dict[str, str] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["nth"])):
        samples[row["lang"]] = samples.get(row["lang"], "") + row["text"] + "\n"
    return CrossParser(samples)


def identify_languages(docs: DataFrame, parser: CrossParser) -> DataFrame:
    """``docs`` with lang_pred and score (replacing such columns); only ``text`` is looked at.

    Texts that are null or have no letter get ``und`` and score 0. The score
    is the share of bits that the best language saves against the second.
    Ties go to the language that comes first in the alphabet.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            languages, scores = parser.predict(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(languages, pa.string()), pa.array(scores)],
                                             [*batch.schema.names, "lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    with_prediction = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return docs.mapInArrow(predict, with_prediction)
