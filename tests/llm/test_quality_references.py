"""Histograms that the quality rules learn from a corpus."""

from __future__ import annotations

import collections

import numpy as np
import pytest

from tripstar.llm import quality

SCHEMA = "doc_id long, text string, lang string, _words string, n int"


def corpus(spark, rows):
    return spark.createDataFrame([(i, text, lang, "own", i) for i, (text, lang) in enumerate(rows)], SCHEMA)


def test_references_match_counts_in_python(spark):
    rng = np.random.default_rng(8)      # made-up words, a few of them common
    texts = [" ".join(f"w{chr(97 + x)}" if x < 26 else f"Rare{x}" for x in rng.zipf(1.6, 300) % 5000)
             for _ in range(50)]
    junk = ["| 1 | 2 |\n" * 40] * 10
    rows = [(t, "xx") for t in texts + junk] + [("few words", "yy"), (None, "xx"), ("", None), (texts[0], None)]
    docs = corpus(spark, rows)
    found = quality.learn_references(docs)
    assert set(found) == {*quality.GIVEN, "xx"} and found["en"] == quality.GIVEN["en"]
    words = collections.Counter(w for t, lang in rows if t and lang == "xx" for w in t.split())
    total = sum(words.values())
    best = sorted(((-n, w) for w, n in words.items() if any(c.isalpha() for c in w)))[:quality.N_COMMON]
    assert found["xx"].words == [w for _, w in best]
    assert found["xx"].shares == pytest.approx([-n / total for n, _ in best])
    assert sum(found["xx"].characters) == pytest.approx(1) and found["xx"].characters[-1] == 0

    rated = {r["doc_id"]: r for r in quality.rate_documents(docs, references=found).collect()}
    distance = lambda i: (rated[i]["character_distance"] + rated[i]["word_distance"]) / 2
    assert all((r["n"], r["_words"]) == (i, "own") for i, r in rated.items())
    assert max(map(distance, range(50))) < quality.MAX_DISTANCE < min(map(distance, range(50, 60)))
    assert distance(63) == distance(0)      # without a language the nearest counts


def test_a_corpus_without_text_keeps_the_given_references(spark):
    docs = corpus(spark, [(None, "en"), ("", None)])
    assert quality.learn_references(docs) == quality.GIVEN
    assert quality.learn_references(docs.limit(0)) == quality.GIVEN
    assert quality.rate_documents(docs.limit(0)).count() == 0
