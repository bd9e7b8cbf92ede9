"""Near-duplicate classes against a comparison of all pairs.  All texts are made up."""

from __future__ import annotations

import numpy as np

from tripstar.llm import near_duplicates as nd


def plain_similarity(a, b):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}
    weigh = lambda found: sum(min(255, sum(len(w.encode()) for w in words)) for words in found)
    x, y = shingles(a), shingles(b)
    return weigh(x & y) / max(1, weigh(x | y))


def plain_classes(texts):
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (texts[i] or "") == (texts[j] or "") or plain_similarity(texts[i], texts[j]) >= 0.8:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def made_up_texts():
    rng = np.random.default_rng(8)
    texts = ["", None, "few words", "few words", "again and again and again " * 40]
    for start in range(8):
        words = [f"w{x}" for x in rng.integers(0, 9999, 120)]
        words += words[:40] * (start % 3)                  # some repeat a passage
        for copy in range(6):
            edited = list(words)
            for place in rng.choice(len(words), copy, replace=False):
                edited[place] = f"edit{start}{copy}"
            texts.append(" ".join(edited))
    return texts


def test_classes_equal_comparison_of_all_pairs(spark, monkeypatch):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash", b"") for i, t in enumerate(texts)],
                                 "doc_id long, text string, node string, sketch binary")
    expected = plain_classes(texts)
    for block in (nd.BLOCK, 3):                            # 3: blocks have to meet
        monkeypatch.setattr(nd, "BLOCK", block)
        found = {r["doc_id"]: r["class_id"] for r in nd.near_duplicate_classes(docs).collect()}
        assert [found[i] for i in range(len(texts))] == expected


def test_registers_estimate_the_similarity(monkeypatch):
    texts = nd.pa.array([t or "" for t in made_up_texts()], nd.pa.large_string())
    sets, counts = nd.shingle_sets(texts)
    signs = nd.signatures(sets, counts, 4096)
    filled = np.flatnonzero(counts)
    parts = [part for part in np.split(sets, np.cumsum(counts)[:-1]) if len(part)]
    tables = [nd.ShingleTable(parts)]
    monkeypatch.setattr(nd, "PORTION", 500)                # as for very long texts
    tables.append(nd.ShingleTable(parts))
    for i, j in [(5, 6), (11, 13), (17, 22), (23, 24), (4, 5)]:
        a, b = np.searchsorted(filled, [i, j])
        exact = tables[0].similarity(a)[b]
        assert tables[1].similarity(a)[b] == exact
        assert abs(exact - plain_similarity(texts[i].as_py(), texts[j].as_py())) < 1e-9
        assert abs((signs[i] == signs[j]).mean() - exact) < 0.04


def test_no_documents_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert nd.near_duplicate_classes(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "one two three four five six"), (7, "one two three four five six"), (None, None)]
    found = nd.near_duplicate_classes(spark.createDataFrame(rows, schema)).collect()
    assert sorted((str(r["doc_id"]), str(r["class_id"]), r["kept"]) for r in found) == [
        ("7", "7", True), ("None", "7", False), ("None", "None", True)]
