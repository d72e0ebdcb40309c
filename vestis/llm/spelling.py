"""Spelling variants of words, found over an index of grams of variable length.

Short grams that occur in many words are no help in finding a word's
neighbours, so a gram goes on for as long as it is a frequent one. One edit can
only change the grams that lie over its place. Every word therefore has two
grams that no single edit changes both: it looks up the two whose lists are the
shortest, one by its distance from the start and one by its distance from the
end, in the lists of all grams of the words that are as long or one letter
longer. Words that meet are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vestis.llm.ngrams import sliced
from vestis.llm.storage import checkpointed

#: Letters of the shortest words that are compared.
MIN_LENGTH = 7
#: Letters of the grams, marks for start and end included; longer ones than the longest count as rare.
SHORTEST, LONGEST = 3, 8
#: Frequent grams that every task holds, in 16 bytes each.
FREQUENT_GRAMS = 1_000_000
#: A gram that fewer words hold is never made longer.
RARE = 16
GRAMS_AT_ONCE = 4_000_000
WORDS_AT_ONCE = 200_000
START, END = 1, 2
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def count_words(docs: DataFrame, min_count: int = 2) -> DataFrame:
    """(word, n): runs of Latin letters up to U+00FF in all texts, and how often they occur.

    A-Z count as lower case, other letters stay as they are. Null and empty
    texts have no words. Words of fewer than ``MIN_LENGTH`` letters and words
    that occur fewer than ``min_count`` times are left out.
    """
    run = re.compile(rb"[a-z\xc0-\xff]{%d,}" % MIN_LENGTH)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            words = [w.decode("latin-1") for w in seen]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        seen: Counter[bytes] = Counter()
        for batch in sliced(batches):
            for text in batch["text"]:  # one byte a letter; letters beyond U+00FF part words, as "?" does
                seen.update(run.findall((text.as_py() or "").encode("latin-1", "replace").lower()))
            if len(seen) > WORDS_AT_ONCE:
                yield counted()
                seen.clear()
        yield counted()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).where(F.col("n") >= min_count)


def by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the words of each length, and their code points between a start and an end mark, a row each."""
    texts = words.to_pylist()
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    for length in np.unique(lengths).tolist():
        places = np.flatnonzero(lengths == length)
        joined = "".join(texts[k] for k in places.tolist())
        points = np.full((len(places), length + 2), START, np.uint64)
        points[:, 1:-1] = np.frombuffer(joined.encode("utf-32-le"), np.uint32).reshape(len(places), length)
        points[:, -1] = END
        yield places, points


def grams_of(points: np.ndarray, shortest: int, longest: int) -> Iterator[np.ndarray]:
    """Hashes of the grams of each length that start at each place (column) of each word (row)."""
    hashes = np.zeros_like(points)
    for length in range(1, longest + 1):
        width = points.shape[1] - length + 1
        if width <= 0:
            return
        hashes = (hashes[:, :width] + points[:, length - 1:]) * FACTOR
        hashes ^= hashes >> np.uint64(29)
        if length >= shortest:
            yield hashes


def frequent_grams(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (sorted) and counts of the grams that occur too often in ``words`` to stay as short as they are.

    The limit rises with the number of grams, so no more than
    ``FREQUENT_GRAMS`` can pass it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            grams, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n)], ["gram", "n"])

        held: list[np.ndarray] = []
        for batch in batches:
            for _, points in by_length(batch["word"]):
                held += [g.ravel() for g in grams_of(points, SHORTEST, LONGEST)]
            if sum(map(len, held)) > GRAMS_AT_ONCE:
                yield counted()
                held = []
        if held:
            yield counted()

    grams = checkpointed(words.select("word").mapInArrow(count, "gram long, n long").groupBy("gram").agg(
        F.sum("n").alias("n")).where(F.col("n") > 1))
    total = grams.agg(F.sum("n")).first()[0] or 0
    found = grams.where(F.col("n") > max(RARE, total // FREQUENT_GRAMS)).toArrow()
    hashes, counts = found["gram"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(hashes)
    return hashes[order], counts[order]


class GramIndex:
    """Grams of variable length, by which words of ``length`` letters are found from equal or one letter shorter ones."""

    def __init__(self, frequent: tuple[np.ndarray, np.ndarray], length: int) -> None:
        self.hashes, self.counts = frequent
        self.length = np.uint64(length)
        self.longest = (length + 2) // 2  # so that two grams fit beside each other

    def uses(self, grams: np.ndarray) -> np.ndarray:
        """How often each gram occurs in all words; 0 for those that are not frequent."""
        if not len(self.hashes):
            return np.zeros(grams.shape, np.int64)
        at = np.minimum(np.searchsorted(self.hashes, grams), len(self.hashes) - 1)
        return np.where(self.hashes[at] == grams, self.counts[at], 0)

    def decompose(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, length and number of uses of the gram at each place (column) of each word (row)."""
        shape = len(points), points.shape[1] - SHORTEST + 1
        gram, length, uses = np.zeros(shape, np.uint64), np.zeros(shape, np.int64), np.zeros(shape, np.int64)
        grows = np.ones(shape, bool)
        for size, longer in enumerate(grams_of(points, SHORTEST, self.longest), SHORTEST):
            row, place = np.nonzero(grows[:, :longer.shape[1]])
            found = longer[row, place]
            gram[row, place], length[row, place], uses[row, place] = found, size, self.uses(found)
            grows[row, place] = uses[row, place] > 0
        return gram, length, uses

    def keys(self, gram: np.ndarray, distance: np.ndarray, end: int) -> np.ndarray:
        """Keys of grams at a distance from the start (``end`` 0) or the end (1) of a word."""
        place = (distance.astype(np.uint64) * np.uint64(2) + np.uint64(end)) * np.uint64(1 << 20) + self.length
        return ((gram ^ place * FACTOR) * FACTOR).view(np.int64)

    def listed(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, key) of every gram from both ends."""
        gram, _, _ = self.decompose(points)
        row, place = (x.ravel() for x in np.indices(gram.shape))
        both = self.keys(gram.ravel(), place, 0), self.keys(gram.ravel(), points.shape[1] - place, 1)
        return np.concatenate((row, row)), np.concatenate(both)

    def looked_up(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, key) of the two least used grams of each word that no single edit changes both."""
        gram, length, uses = self.decompose(points)
        rows, places = gram.shape
        least = np.full((rows, points.shape[1] + 1), np.iinfo(np.int64).max // 2)  # uses of the best gram from a place on
        best = np.zeros(least.shape, np.int64)
        for place in range(places - 1, -1, -1):
            better = uses[:, place] < least[:, place + 1]
            least[:, place] = np.where(better, uses[:, place], least[:, place + 1])
            best[:, place] = np.where(better, place, best[:, place + 1])
        row, after = np.arange(rows), np.arange(places) + length
        first = (uses + np.take_along_axis(least, after, axis=1)).argmin(axis=1)
        second = best[row, after[row, first]]
        both = self.keys(gram[row, first], first, 0), self.keys(gram[row, second], points.shape[1] - second, 1)
        return np.concatenate((row, row)), np.concatenate(both)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (a, n_a, b, n_b) of the distinct ``words`` (word, n) that are one edit apart.

    An edit inserts, deletes or replaces one code point. All words need
    ``MIN_LENGTH`` letters, so that an edit leaves a gram unchanged.
    """
    frequent = frequent_grams(words)

    def post(batches: Iterator[pa.RecordBatch], look_up: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, points in by_length(batch["word"]):
                length = points.shape[1] - 2
                for longer in (0, 1) if look_up else (0,):
                    index = GramIndex(frequent, length + longer)
                    row, key = index.looked_up(points) if look_up else index.listed(points)
                    letters = np.bitwise_or.reduce(np.uint64(1) << points[:, 1:-1] % np.uint64(64), axis=1).view(np.int64)
                    found = batch.take(pa.array(places[row]))
                    yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(letters[row]), found["word"], found["n"]],
                                                     ["key", "letters", "word", "n"])

    posted = "key long, letters long, word string, n long"
    one = words.select("word", "n").mapInArrow(partial(post, look_up=True), posted).toDF("key", "letters_a", "a", "n_a")
    other = words.select("word", "n").mapInArrow(partial(post, look_up=False), posted).toDF("key", "letters_b", "b", "n_b")
    few_letters_differ = F.bit_count(F.col("letters_a").bitwiseXOR(F.col("letters_b"))) <= 2
    met = one.join(other, "key").where(few_letters_differ & F.expr("levenshtein(a, b, 1) = 1"))
    smaller_first = F.when(F.col("a") < F.col("b"), F.struct("a", "n_a", "b", "n_b")).otherwise(
        F.struct(F.col("b").alias("a"), F.col("n_b").alias("n_a"), F.col("a").alias("b"), F.col("n_a").alias("n_b")))
    return met.select(smaller_first.alias("pair")).select("pair.*").distinct()


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each of the distinct ``words`` (word, n).

    ``form`` is the most frequent of the ``n_near`` words one edit away (of
    equals the first in code-point order) if it occurs at least ``ratio``
    times as often as the word, else null; ``form_n`` is its n. ``root`` is
    reached by following forms to the last. Rows with a null and words of fewer
    than ``MIN_LENGTH`` letters are left out.
    """
    if ratio < 2:
        raise ValueError("a form has to be at least twice as frequent as its variants")
    words = checkpointed(words.where(f"length(word) >= {MIN_LENGTH} and n is not null").select("word", F.col("n").cast("long").alias("n")))
    pairs = near_words(words).select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n")))).alias("p")).select("p.*")
    best = pairs.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("best"))
    is_form = -F.col("best.order") >= ratio * F.col("n")
    formed = checkpointed(words.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, -F.col("best.order")).alias("form_n")))
    roots = last_forms(formed.where("form is not null").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) with every ``root`` replaced by the last that can be reached; each round doubles the steps taken."""
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = checkpointed(forms.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        forms = stepped.select("word", "root")
        if stepped.where("next is not null").isEmpty():
            return forms
