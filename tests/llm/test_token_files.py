"""Token files: exact ids, block coding and order."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tripstar.llm import token_files as tf

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Invented texts with the white space, marks and scripts that tokenizers stumble over.
ODD_TEXTS = ["", " ", "a", " a  b", "x \n y\n\n  z \t", "tail  ", "nb  sp   em 　 x",
             "it's  we'll 123 45%%%", "日本 語 😀 é", "<|endoftext|> now", "a  <|endoftext|> b", "a\x1c b \x85 c",
             "word " * 3000, "y" * 5000, None]


def plain_ids(text, special_as_text=False):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = special_as_text
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("special_as_text", [False, True])
@pytest.mark.parametrize("extra", [[], ["nul \x00 inside"]])
def test_pieces_give_the_tokenizers_own_ids(extra, special_as_text):
    texts = [t or "" for t in ODD_TEXTS] + extra
    ids, lengths = tf.encode_texts(pa.array(texts, pa.large_string()), TOKENIZER, special_as_text)
    found = np.split(ids, np.cumsum(lengths)[:-1])
    assert [f.tolist() for f in found] == [plain_ids(t, special_as_text) for t in texts]


@pytest.mark.parametrize("high", [1, 2, 300, 50_000, 2 ** 32 - 1])
def test_blocks_round_trip_with_outliers(high):
    rng = np.random.default_rng(high)
    ids = rng.integers(0, high, 3 * tf.BLOCK, dtype=np.uint32)
    ids[::97] = 2 ** 32 - 1
    blocks = tf.encode_blocks(ids)
    starts = np.cumsum([0] + [len(b) for b in blocks[:-1]])
    assert (tf.decode_blocks(b"".join(blocks), starts) == ids).all()


def test_files_hold_all_documents_in_key_order(spark):
    rows = [(None if i == 3 else 100 - i, text, "clash") for i, text in enumerate(ODD_TEXTS)]
    rows += [rows[5], rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, path string")
    files = tf.write_token_files(docs, TOKENIZER, end_id=2)
    found = sorted(tf.read_token_files(files).collect(), key=lambda r: r["start"])
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r["doc_id"] for r in found] == [r[0] for r in order]
    start = 0
    for row, (_, text, _) in zip(found, order):
        ids = np.array(plain_ids(text) + [2], "<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == \
            (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    file = tf.TokenFile(files.first()["path"])
    assert sum(len(file.document(i)) for i in range(len(file.lengths))) == file.n_ids


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert tf.read_token_files(tf.write_token_files(docs, TOKENIZER, 2)).count() == 0
