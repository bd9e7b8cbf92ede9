"""The corpus pipeline on small tables with odd rows.  All texts are made up."""

from __future__ import annotations

import numpy as np

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COMMON = "the of and to in is was for on that with as it by at from his an were are".split()


def prose(seed, words=150):
    rng = np.random.default_rng(seed)
    return " ".join(f"{COMMON[rng.integers(0, 20)]} {''.join(rng.choice(list('etaoinshrdlu'), 5))}"
                    for _ in range(words // 2)) + "."


def run(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, folder)


def test_copies_and_junk_go(spark, scratch_dir):
    texts = [prose(i) for i in range(30)]
    rows = [(i, t, "en", f"s{i % 2}", len(t)) for i, t in enumerate(texts)]
    rows += [(100, texts[0], "en", "s0", 1), (101, texts[1] + " more", None, None, None), rows[2],
             (102, None, "en", "s0", 0), (103, "", None, "s1", 0), (None, "x " * 90, "en", "s1", 1)]
    found = run(spark, scratch_dir, rows)
    ids = {r["doc_id"] for r in found.select("doc_id").collect()}
    assert ids and ids <= set(range(30))


def test_no_documents(spark, scratch_dir):
    assert run(spark, scratch_dir, []).collect() == []
