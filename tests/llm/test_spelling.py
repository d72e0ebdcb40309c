"""Spelling variants against all pairs of words."""

import random
from collections import Counter

import pytest

from vestis.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(counts, ratio):
    rows, forms = {}, {}
    for word, n in counts.items():
        near = [v for v in counts if one_edit(word, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= ratio * n:
            forms[word] = best
        rows[word] = (n, len(near))
    def last(word):
        return last(forms[word]) if word in forms else word
    return {(w, forms.get(w), last(w), n, near, counts[forms[w]] if w in forms else None) for w, (n, near) in rows.items()}


@pytest.fixture(scope="module")
def counts():
    """Invented words of few letters, most with misspellings, some with accents and one of 3,000 letters."""
    draw = random.Random(2)
    words = {"".join(draw.choices("abé", k=draw.randint(7, 13))): 10 ** draw.randint(0, 4) for _ in range(150)}
    for word, n in list(words.items()):
        for _ in range(4):
            at = draw.randrange(len(word))
            edited = word[:at] + draw.choice(["", "ü", "b", "ab"]) + word[at + 1:]
            if len(edited) >= 7:
                words.setdefault(edited, max(1, n // draw.choice([1, 9, 10, 11])))
    return {**words, "a" * 3000: 5, "a" * 2999: 50, "漢字漢字漢字漢": 3, "漢字漢字漢字字": 30}


@pytest.mark.parametrize("ratio", [2, 10])
def test_forms_match_all_pairs(spark, counts, ratio):
    table = spark.createDataFrame([*counts.items(), (None, 3), ("nothing", None), ("short", 9)], "word string, n int")
    got = [tuple(r) for r in spelling.group_variants(table, ratio).collect()]
    assert len(got) == len(counts) and set(got) == expected(counts, ratio)


def test_every_pair_is_found_while_all_grams_stay_short(spark, counts, monkeypatch):
    monkeypatch.setattr(spelling, "RARE", 1_000_000)
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(r)[:3] for r in spelling.group_variants(table).collect()} == {r[:3] for r in expected(counts, 10)}


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Naïveté naïveté, NAÏVETÉ", None, "", "under_scores scores2scores", "letters漢letters " * 4000, "Letters"]
    docs = spark.createDataFrame([(t, k) for k, t in enumerate(texts)], "text string, n long")
    # Only A-Z become lower case, so the last spelling of the first text is a word of its own.
    assert Counter({r["word"]: r["n"] for r in spelling.count_words(docs, 1).collect()}) == {
        "naïveté": 2, "naÏvetÉ": 1, "letters": 8001}
    assert spelling.group_variants(spelling.count_words(docs.where("false"))).count() == 0
