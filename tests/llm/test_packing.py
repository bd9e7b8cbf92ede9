"""Packing: every id once, sequences without gaps, little padding."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripstar.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokens_of(spark, lengths):
    """Documents of given lengths with the ids 0, 1, 2 and so on."""
    rows = [(i, int(n), np.arange(n, dtype="<u4").tobytes()) for i, n in enumerate(lengths)]
    return spark.createDataFrame(rows, "key long, n_tokens long, ids binary").repartition(5)


def check_layout(rows, lengths, capacity):
    """Pieces cover each document once and each sequence from 0; returns the padding."""
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r["doc_id"]].append((r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        ids = np.arange(r["start"], r["start"] + r["length"], dtype="<u4")
        assert r["ids_crc32"] == zlib.crc32(ids.tobytes()) and r["doc_tokens"] == lengths[r["doc_id"]]
    for pieces, whole in [(p, lengths[d]) for d, p in docs.items()] + [
            (p, None) for p in sequences.values()]:
        at = 0
        for start, length in sorted(pieces):
            assert start == at and length > 0
            at += length
        assert at <= capacity if whole is None else at == whole
    assert set(docs) == {i for i, n in enumerate(lengths) if n}
    return 1 - sum(lengths) / (capacity * len(sequences)) if sequences else 0


@pytest.mark.parametrize("name, limit", [("mixed", 0.02), ("half and more", 0.05), ("equal", 0.05)])
def test_pieces_fill_sequences(spark, name, limit):
    rng = np.random.default_rng(5)
    lengths = {"mixed": np.minimum(rng.lognormal(4, 1, 3000).astype(int), 3000),
               "half and more": rng.integers(130, 150, 2000), "equal": np.full(999, 90)}[name]
    found = packing.pack_documents(tokens_of(spark, lengths), 256).collect()
    assert check_layout(found, lengths.tolist(), 256) <= limit


def test_few_or_no_documents(spark):
    for lengths in ([], [0], [1], [256], [700, 256, 1]):
        found = packing.pack_documents(tokens_of(spark, lengths), 256).collect()
        check_layout(found, lengths, 256)


def test_columns_of_the_program_are_optimal():
    # 44, 30 and 26 fill a sequence of 100 together, other patterns leave gaps.
    sizes, demand = np.array([26, 30, 44]), np.array([50.0, 50.0, 50.0])
    patterns, counts = packing.solve_patterns(sizes, demand, 100)
    assert (patterns @ sizes <= 100).all() and np.allclose(counts @ patterns, demand)
    assert counts.sum() <= 50 * (1 + packing.GAP)


def test_documents_are_encoded_with_their_end(spark):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(TOKENIZER)
    texts = ["one two", None, "", "one two", "x" * 9000, "a <|endoftext|> b"]
    docs = spark.createDataFrame([(None if i == 2 else i, t, "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids string")
    found = packing.tokenize(docs, TOKENIZER, 1).collect()
    expected = [plain.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]
    assert sorted(np.frombuffer(r["ids"], "<u4").tolist() for r in found) == sorted(expected)
    packed = packing.pack_documents(packing.tokenize(docs, TOKENIZER, 1))
    assert packed.agg(F.sum("length")).first()[0] == sum(map(len, expected))
