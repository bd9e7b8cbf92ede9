"""Scores of the language model against a plain Kneser-Ney model in Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tripstar.llm import language_model


def words_of(text: str | None) -> list[str]:
    return [*(text or "").lower().split(), "</end>"]


class PlainModel:
    """Interpolated modified Kneser-Ney over word pairs, as its formulas state it."""

    def __init__(self, texts):
        self.pairs, self.tokens = Counter(), Counter()
        for text in texts:
            words = words_of(text)
            self.tokens.update(words)
            self.pairs.update(zip(["<begin>", *words], words))
        self.follows = Counter(word for _, word in self.pairs)
        self.after = defaultdict(dict)
        for (before, word), n in self.pairs.items():
            self.after[before][word] = n
        self.pair_cuts, self.word_cuts = self.cuts(self.pairs), self.cuts(self.follows)

    @staticmethod
    def cuts(counts):
        n = [sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)]
        if not all(n):
            return [0, 0.5, 0.5, 0.5]
        y = n[0] / (n[0] + 2 * n[1])
        raw = [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]
        return [0, *(min(max(x, 0.05), k - 0.05) for k, x in enumerate(raw, 1))]

    def share(self, counts, cuts, word, lower):
        total, n = sum(counts.values()), counts.get(word, 0)
        spare = sum(cuts[min(c, 3)] for c in counts.values())
        return (n - cuts[min(n, 3)] + spare * lower) / total

    def score(self, text):
        total, before = 0.0, "<begin>"
        for word in words_of(text):
            p = 1 / (len(self.tokens) + 1)
            if self.follows:
                p = self.share(self.follows, self.word_cuts, word, p)
            if before in self.after:
                p = self.share(self.after[before], self.pair_cuts, word, p)
            total, before = total + math.log10(p), word
        return total

    def base(self, text):
        n, v = sum(self.tokens.values()), len(self.tokens)
        return sum(math.log10((self.tokens[w] + 1) / (n + v + 1)) for w in words_of(text))


@pytest.mark.parametrize("shards", [1, 7])
def test_scores_match_a_plain_model(spark, shards):
    rng = np.random.default_rng(6)
    texts = [" ".join(f"W{x}" for x in rng.zipf(1.5, n) % 400) for n in rng.integers(1, 200, 40)]
    learned = [*texts, texts[0], texts[0], "", None, "  \n "]
    scored = [*learned, "unseen words w1 w1 W2", "x " * 20_000]
    schema = "doc_id long, text string, score string"
    rows = lambda items: spark.createDataFrame([(i, t, "own") for i, t in enumerate(items)], schema)
    plain = PlainModel(learned)
    assert all(x != 0.5 for x in plain.pair_cuts + plain.word_cuts)
    found = language_model.score(rows(scored), language_model.train(rows(learned), shards=shards)).collect()
    assert len(found) == len(scored)
    for row in found:
        text = scored[row["doc_id"]]
        words = words_of(text)
        assert (row["n_tokens"], row["n_known"]) == (len(words), sum(w in plain.tokens for w in words))
        assert row["score"] == pytest.approx(plain.score(text))
        assert row["base_score"] == pytest.approx(plain.base(text))
        assert row["perplexity"] == pytest.approx(10 ** (-plain.score(text) / len(words)))


def test_a_model_of_no_texts_finds_all_words_alike(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    info = language_model.train(docs.limit(0))
    found = {r["doc_id"]: (r["n_tokens"], r["n_known"], r["score"]) for r in language_model.score(docs, info).collect()}
    assert found == {1: (3, 0, 0.0), None: (1, 0, 0.0)}
    assert language_model.score(docs.limit(0), info).count() == 0
