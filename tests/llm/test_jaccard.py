"""Groups of similar n-gram sets against all pairs."""

import random

import pytest

from vestis.llm import components as graph
from vestis.llm import jaccard


@pytest.fixture(scope="module")
def texts():
    """Invented texts with chains of edits, a large group of near copies, a shared passage and odd rows."""
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("abcdef", k=4))
    passage = [word() for _ in range(40)]
    rows = []
    for _ in range(12):
        words = [word() for _ in range(draw.randint(4, 90))]
        for _ in range(6):
            rows.append(" ".join(words))
            words = [*words]
            words[draw.randrange(len(words))] = word()
            words += [word()] * draw.randint(0, 2)
    rows += [" ".join([*passage, word(), word()]) for _ in range(60)]
    rows += [" ".join([*(word() for _ in range(draw.randint(3, 60))), *passage]) for _ in range(40)]
    return [*rows, *rows[:5], None, "", " \n", "Two words", "two WORDS", "two", "a b c d", "a b c d a b c d a b c d", "x " * 50_000]


def groups(texts, width, percent):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(texts)))
    for a, one in enumerate(sets):
        for b in range(a):
            common = len(one & sets[b])
            if one and 100 * common >= percent * (len(one) + len(sets[b]) - common) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    smallest = {g: group.index(g) for g in group}
    return {(k, len(s), smallest[g]) for k, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (2, 50)])
def test_groups_match_all_pairs(spark, texts, width, percent):
    docs = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)], "doc_id long, text string, size string").repartition(3)
    got = jaccard.similar_groups(docs, width, percent).collect()
    assert len(got) == len(texts) and {tuple(r) for r in got} == groups(texts, width, percent)


def test_rows_without_an_id_and_empty_tables(spark):
    rows = [(None, "a b c d e"), (7, "a b c d e"), (7, "a b c d e"), (None, "alone in here"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r["doc_id"], r["n_shingles"], r["component_id"]) for r in jaccard.similar_groups(docs).collect()), key=str)
    assert got == sorted([(None, 2, 7), (7, 2, 7), (7, 2, 7), (None, 1, None), (None, 0, None)], key=str)
    assert jaccard.similar_groups(docs.where("false")).count() == 0


@pytest.mark.parametrize("few", [0, 20, 1000])
def test_components_of_chains_and_stars(spark, few, monkeypatch):
    monkeypatch.setattr(graph, "FEW_LINKS", few)
    links = [(k, k + 1) for k in range(12)] + [(100, 100 + k) for k in range(1, 20)] + [(300, 301), (301, 300), (400, 400)]
    found = {r["node"]: r["root"] for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    for members in (range(13), range(100, 120), (300, 301)):
        assert len({found.pop(k) for k in members}) == 1
    assert not found
