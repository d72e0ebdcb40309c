"""Tokenizer alignment against a plain walk over token pairs."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from vestis.llm import alignment


@pytest.fixture(scope="module")
def files():
    return alignment.Tokenizers.read()


@pytest.fixture(scope="module")
def texts():
    """Invented texts: odd white space, marks of special tokens, rare scripts, bytes without a piece and long runs."""
    draw = random.Random(6)
    words = ["Hello", "naïve", "übergröße", "漢字かな", "don't", "x1,000.5", "<|endoftext|>", "</s>", "\t", "  ", "\n\n", "🙂", "\x00", "tokenization"]
    rows = [" ".join(draw.choices(words, k=draw.randint(1, 30))) for _ in range(60)]
    return [*rows, *rows[:3], None, "", " ", "▁", "a" + " " * 20_000 + "b" + "\n" * 20_000, "word " * 30_000]


def spans(ids, data):
    ends = np.cumsum([len(data[k]) for k in ids]).tolist()
    return list(zip([0, *ends[:-1]], ends, ids)) if ids else []


def test_groups_and_links_match_a_walk_over_all_pairs(spark, files, texts):
    tool = alignment.Aligner(files)
    docs = spark.createDataFrame([(None if k == 1 else k, t, "old") for k, t in enumerate(texts)], "doc_id long, text string, groups string")
    got = {r["doc_id"]: r for r in alignment.rate_links(alignment.align(docs.repartition(3), files)).collect()}
    assert len(got) == len(texts)
    linked, told = {}, {}
    for k, text in enumerate(texts):
        a, b = (spans(ids[0], v.data) for ids, v in zip(tool.encode([text]), (tool.a, tool.b)))
        cuts = {end for _, end, _ in a} & {end for _, end, _ in b}
        groups, links, first = [([], [])], [], 0
        for side, tokens in enumerate((a, b)):
            group = 0
            for _, end, token in tokens:
                if group == len(groups):
                    groups.append(([], []))
                groups[group][side].append(str(token))
                group += end in cuts
        for start, end, token in a:
            while b[first][1] <= start:
                first += 1
            at = first
            while at < len(b) and b[at][0] < end:
                links.append((token, b[at][2]))
                at += 1
        linked[k] = links
        told[k] = (len(a), len(b), len(cuts), len(links), ";".join(f"{','.join(x)}|{','.join(y)}" for x, y in groups) if a else "")
    counts = Counter(pair for links in linked.values() for pair in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for k, links in linked.items():
        row = got[None if k == 1 else k]
        assert (row["n_a"], row["n_b"], row["n_groups"], row["n_links"], row["groups"]) == told[k]
        assert row["count_sum"] == sum(counts[p] for p in links)
        assert row["n_best"] == sum(counts[p] == highest[p[1]] for p in links)
    assert told[texts.index("▁")][0] == 0 and told[0][0] > 0
    assert alignment.rate_links(alignment.align(docs.where("false"), files)).count() == 0


def test_ranks_cut_texts_as_the_published_tokenizer_does(files, texts):
    published = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    published.encode_special_tokens = True
    tool = alignment.Aligner(files)
    for text in texts:
        if text and text != "▁":
            assert tool.encode([text])[0] == [published.encode(f" {text}", add_special_tokens=False).ids]
