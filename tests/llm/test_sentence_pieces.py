"""Piece ids must equal those of the sentencepiece library, and decode back."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest

from tripstar.llm import sentence_pieces as sp

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Invented texts with odd spacing, scripts, control bytes and marker-like strings.
ODD_TEXTS = ["", " ", "  ", "a", " a", "Hello  world\n\nfoo \t bar ", "a▁b ", "</s> <s>[INST] <0x0A>",
             "日本𓀀é ﬁ Å\x00x", "x" * 3000, "ab" * 2000 + " ", "antidisestablishmentarianism"]


@pytest.fixture(scope="module")
def library():
    import sentencepiece
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_ids_equal_the_library(library, spark, small_dir):
    corpus = [r["text"] or "" for r in
              spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    texts = ODD_TEXTS + corpus
    model = sp.PieceModel(MODEL)
    ids, lengths = model.encode(pa.array(texts, pa.large_string()))
    found = np.split(ids, np.cumsum(lengths)[:-1])
    for text, own in zip(texts, found):
        assert own.tolist() == library.encode(text), text[:80]
    assert model.decode(ids, lengths).to_pylist() == [t.replace("▁", " ") for t in texts]


def test_unigram_scores_are_maximal():
    model = sp.PieceModel(MODEL)
    model.kind = sp.UNIGRAM
    model.score = {p: -float(len(p) % 3 + 1) for p in model.ids}
    model.unknown_score = -20.0

    def best(word):
        scores = [0.0]
        for end in range(1, len(word) + 1):
            scores.append(max(scores[s] + model.score.get(
                word[s:end], -20.0 if s == end - 1 else -np.inf) for s in range(end)))
        return scores[-1]

    names = {i: p for p, i in model.ids.items()}
    words = ["▁the", "▁there", "▁therefore", "▁thesis", "▁a"]
    ids, lengths = model.encode_words(pa.array(words))
    for word, own in zip(words, np.split(ids, np.cumsum(lengths)[:-1])):
        assert sum(model.score[names[i]] for i in own) == best(word)


def test_documents_round_trip(spark):
    rows = [(1, "one two", 5), (1, "one two", 5), (None, None, None), (3, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_pieces long")
    found = sp.decode_documents(sp.encode_documents(docs, MODEL), MODEL).collect()
    assert [r["decoded"] for r in found] == ["one two", "one two", "", ""]
    assert [r["n_pieces"] for r in found][2:] == [0, 0]
    assert sp.encode_documents(docs.limit(0), MODEL).count() == 0
