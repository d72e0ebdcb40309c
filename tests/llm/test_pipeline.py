"""The corpus pipeline on a small table with odd rows."""

import random

import corpus_pipeline


def test_all_stages_run_on_odd_rows(spark, tmp_dir):
    draw = random.Random(4)
    # Invented texts in two invented languages, with copies, a test passage and rows without text, id or language.
    text = lambda k: " ".join("".join(draw.choices("abcdef" if k % 2 else "uvwxyz", k=5)) for _ in range(40))
    texts = [text(k) for k in range(60)]
    item = " ".join(f"question{k}" for k in range(12))
    rows = [(k, t, "one" if k % 2 else "two", "host", len(t)) for k, t in enumerate(texts)]
    rows += [(100, texts[0], "two", "host", 1), (101, f"{texts[1]} {item}", "one", None, 2), (102, None, None, None, None),
             (103, "", "one", "host", 0), (None, texts[2] + " zzz", None, None, 3), (5, texts[5], "one", "host", 4)]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars int"),
        "labels": ([(k, k % 3 != 0, 0) for k in range(0, 60, 2)], "doc_id long, quality boolean, toxic int"),
        "benchmark": ([("1", item), (None, None)], "item_id string, text string")}
    for name, (values, schema) in tables.items():
        table = spark.createDataFrame(values, schema)
        if name == "labels":
            table = table.selectExpr("doc_id", "cast(quality as int) quality", "toxic")
        table.write.parquet(f"{tmp_dir}/{name}.parquet")
    kept = corpus_pipeline.run(spark, tmp_dir).collect()
    ids = [r["doc_id"] for r in kept]
    assert set(ids) <= {*range(60), 101, None} and len(kept) >= 40
    assert not any("question" in r["text"] for r in kept)
    sizes = [sum(r["shard"] == s for r in kept) for s in range(corpus_pipeline.SHARDS)]
    assert sum(sizes) == len(kept) and max(sizes) - min(sizes) <= 1
