"""SentencePiece encoding and decoding of whole corpora.

A text is cut into marked words (``▁word``), which no piece of a usual model
crosses.  Each batch's distinct words are sorted and walked as a trie, depth
first: the forward state of every prefix is computed once and shared by all
words that begin with it.

* For a unigram model the state is the best score of the prefix and the piece
  that ends it (Viterbi).
* A byte-pair model has no scores to add up: its result is what merging gives.
  There the state is the last piece of the prefix's own encoding.  A piece may
  follow another exactly if merging the two joined strings gives the two back,
  and for each prefix this holds for one piece only.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.arrow_text import PieceMemo, bounded_chunks, ragged, text_array

MARK = "▁"
NORMAL, UNKNOWN, CONTROL, USER, UNUSED, BYTE = range(1, 7)    # kinds of pieces in a model file
UNIGRAM, BPE = 1, 2
UNKNOWN_PENALTY = 10.0
CHUNK_BYTES = 1 << 20    # text held at once by a task, unless one text is longer


class PieceModel:
    """The pieces of a model file and the walk over marked words."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2 as proto

        model = proto.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules, self.kind = model.normalizer_spec, model.trainer_spec.model_type
        if (self.kind not in (UNIGRAM, BPE) or rules.precompiled_charsmap
                or rules.remove_extra_whitespaces or not rules.escape_whitespaces):
            raise ValueError(f"{path}: only unigram and BPE models without normalization")
        self.prefix = MARK if rules.add_dummy_prefix else ""
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        if any(MARK in piece.lstrip(MARK) for piece in self.ids):
            raise ValueError(f"{path}: pieces that cross words")
        self.score = {p.piece: p.score for p in model.pieces if p.type == NORMAL}
        self.longest = max(map(len, self.ids))
        self.lines_part = not any("\n" in piece for piece in self.ids)
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces)
                      if p.type == BYTE}
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == UNKNOWN)
        self.unknown_score = min(self.score.values()) - UNKNOWN_PENALTY
        self.follows: dict[tuple[str, str], bool] = {}
        surface = {NORMAL: lambda p: p.replace(MARK, " ").encode(), CONTROL: lambda p: b"",
                   BYTE: lambda p: bytes([int(p[3:5], 16)]),
                   UNKNOWN: lambda p: model.trainer_spec.unk_surface.encode()}
        surfaces = [surface.get(p.type, surface[NORMAL])(p.piece) for p in model.pieces]
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.memo = PieceMemo(self.encode_words, limit=150_000)

    def merge(self, text: str) -> list[str]:
        """Plain byte-pair merging: the best-scored pair first, leftmost of equals."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.score.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def may_follow(self, left: str, right: str) -> bool:
        """Whether ``right`` stays a piece of its own after ``left``; remembered."""
        if len(self.follows) > 400_000:
            self.follows.clear()
        fits = self.merge(left + right) == ([left, right] if left else [right])
        self.follows[left, right] = fits
        return fits

    def _extend_merged(self, word: str, shared: int, path: list[str]) -> None:
        """Append the last piece of every longer prefix of ``word``.  Only one
        piece fits, so the search may begin with the short ones."""
        ids, known, longest = self.ids, self.follows, self.longest
        for end in range(shared + 1, len(word) + 1):
            alone = end - 1
            for start in range(alone, max(0, end - longest) - 1, -1):
                piece = word[start:end]
                if piece in ids or start == alone:
                    fits = known.get((path[start], piece))
                    if fits is None:
                        fits = self.may_follow(path[start], piece)
                    if fits:
                        path.append(piece)
                        break

    def _extend_scored(self, word: str, shared: int, path: list[str], best: list[float]) -> None:
        """Append the last piece of the best split of every longer prefix."""
        del best[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            options = [(best[start] + self.score.get(word[start:end], self.unknown_score),
                        word[start:end]) for start in range(max(0, end - self.longest), end)
                       if start == end - 1 or word[start:end] in self.ids]
            score, piece = max(options)
            best.append(score)
            path.append(piece)

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct marked words and the number of ids of each."""
        texts = words.to_pylist()
        found: list[list[int]] = [[]] * len(texts)
        path, best = [""], [0.0]        # forward states of every prefix of `before`
        before = ""
        for k in sorted(range(len(texts)), key=texts.__getitem__):
            word = texts[k]
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del path[shared + 1:]
            if self.kind == BPE:
                self._extend_merged(word, shared, path)
            else:
                self._extend_scored(word, shared, path, best)
            before, ids, end = word, [], len(word)
            while end:
                piece = path[end]
                end -= len(piece)
                number = self.ids.get(piece)
                if number is not None:
                    ids.append(number)
                elif self.bytes:
                    ids.extend(self.bytes[b] for b in reversed(piece.encode()))
                else:
                    ids.append(self.unknown)
            found[k] = ids[::-1]
        lengths = np.array([len(x) for x in found], np.int64)
        return np.array([i for x in found for i in x], np.int32), lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts and the number of ids of each."""
        marked = pc.replace_substring(texts, " ", MARK)
        filled = pc.greater(pc.binary_length(texts), 0)
        marked = pc.if_else(filled, pc.binary_join_element_wise(
            pa.scalar(self.prefix, marked.type), marked, pa.scalar("", marked.type)), marked)
        # No space is left in the texts, so spaces can part the words.
        parted = pc.replace_substring_regex(marked, f"([^{MARK}]){MARK}", rf"\1 {MARK}")
        if self.lines_part:
            parted = pc.replace_substring(parted, "\n", " \n")
        words, counts = ragged(pc.split_pattern(parted, " "))
        ids, lengths = self.memo.tokens(words)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        last = np.cumsum(counts)
        return ids, ends[last] - ends[last - counts]

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """The texts of lists of ids; bytes that are no UTF-8 become U+FFFD."""
        parts = self.surfaces.take(pa.array(ids))
        ends = np.frombuffer(parts.buffers()[1], np.int64)[np.cumsum(lengths)]
        texts = pa.Array.from_buffers(pa.large_binary(), len(lengths), [
            None, pa.py_buffer(np.concatenate([[0], ends]).astype(np.int64)), parts.buffers()[2]])
        try:
            texts = texts.cast(pa.large_string())
        except pa.ArrowInvalid:
            texts = pa.array([t.decode(errors="replace") for t in texts.to_pylist()],
                             pa.large_string())
        return pc.replace_substring_regex(texts, r"\A ", "") if self.prefix else texts


_MODELS: dict[str, PieceModel] = {}


def load_model(path: str) -> PieceModel:
    """The model of a file, read once by each Python worker."""
    if path not in _MODELS:
        _MODELS[path] = PieceModel(path)
    return _MODELS[path]


def encode_documents(docs: DataFrame, model_file: str, text: str = "text",
                     decode: bool = False) -> DataFrame:
    """Add ``piece_ids`` and ``n_pieces`` to every document.  With ``decode``,
    ``decoded`` takes the place of the text column: the text that the ids give back.

    Columns of these names are replaced.  A null or empty text has no pieces.
    Special strings inside a text are ordinary text.
    """
    kept = [c for c in docs.columns if c not in ("piece_ids", "n_pieces", "decoded")]
    docs = docs.select(*(F.col(f"`{c}`") for c in kept))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_file)
        for chunk in bounded_chunks(batches, text, CHUNK_BYTES):
            ids, lengths = model.encode(text_array(chunk, text))
            offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids, pa.int32()))
            chunk = chunk.append_column("piece_ids", lists).append_column(
                "n_pieces", pa.array(lengths))
            if decode:
                decoded = model.decode(ids, lengths).cast(pa.string())
                chunk = chunk.drop_columns([text]).append_column("decoded", decoded)
            yield from chunk.to_batches()

    more = {"piece_ids": F.lit(None).cast("array<int>"), "n_pieces": F.lit(None).cast("long")}
    result = docs.limit(0).withColumns(more)
    if decode:
        result = result.drop(text).withColumn("decoded", F.lit(None).cast("string"))
    return docs.mapInArrow(encode, result.schema)


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text of each row's ``piece_ids`` (null: empty)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_file)
        for chunk in bounded_chunks(batches, "piece_ids", CHUNK_BYTES):
            lists = chunk.column("piece_ids").combine_chunks()
            lengths = np.asarray(pc.fill_null(pc.list_value_length(lists), 0), dtype=np.int64)
            texts = model.decode(np.asarray(lists.flatten()), lengths)
            yield from chunk.append_column("decoded", texts.cast(pa.string())).to_batches()

    schema = encoded.limit(0).withColumn("decoded", F.lit("")).schema
    return encoded.mapInArrow(decode, schema)


def encoded_documents(spark: SparkSession, source_dir: str,
                      tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document and the text that they decode to."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    model_file = os.path.join(folder, "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs, model_file, decode=True)
