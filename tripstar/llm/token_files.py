"""Tokenized corpora as compact binary files of token ids.

``write_token_files`` encodes whole texts with a byte-level BPE tokenizer,
appends an end id to each document and writes the ids in ascending key order,
one file for each range of keys.  ``read_token_files`` reads them back.

A file holds patched frame-of-reference blocks.  Each block stores its
smallest id, the other ids less that minimum packed at a width that fits most
of them, and the few that need more bits in an exception list.  A footer holds
where each block starts and each document's key and length, so any document
can be read by a range read.

Layout (little-endian): blocks; block starts (u64); document keys (i64), key
present (u8), document lengths (u64); then the trailer: number of blocks,
documents and ids (u64 each) and the magic bytes.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.arrow_text import PieceMemo, bounded_chunks, gather_ragged, ragged, text_array
from tripstar.llm.files import new_folder, open_input, open_output

BLOCK = 1024
MAGIC = b"TOKFOR01"
HEAD = struct.Struct("<IHH")    # block minimum, width in bits, number of exceptions
TRAILER = struct.Struct("<QQQ8s")
SHARDS = "shard int, path string, n_docs long, n_ids long"


def pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of ``BLOCK`` values below ``2 ** width`` as rows of packed u32 words.

    Value ``32 * k + i`` of a row occupies bits ``i * width`` onwards of the
    row's k-th group of ``width`` words, so all groups are packed at once.
    """
    lanes = values.reshape(-1, 32).T.astype(np.uint32)
    packed = np.zeros((width, lanes.shape[1]), np.uint32)
    for i in range(32 if width else 0):
        word, shift = divmod(i * width, 32)
        packed[word] |= lanes[i] << np.uint32(shift)
        if shift + width > 32:
            packed[word + 1] |= lanes[i] >> np.uint32(32 - shift)
    return packed.T.reshape(len(values), -1)


def unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    """The inverse of ``pack_bits``."""
    n = len(packed)
    if not width:
        return np.zeros((n, BLOCK), np.uint32)
    groups = packed.reshape(-1, width).T
    lanes = np.empty((32, groups.shape[1]), np.uint32)
    mask = np.uint32((1 << width) - 1)
    for i in range(32):
        word, shift = divmod(i * width, 32)
        lane = groups[word] >> np.uint32(shift)
        if shift + width > 32:
            lane = lane | groups[word + 1] << np.uint32(32 - shift)
        lanes[i] = lane & mask
    return lanes.T.reshape(n, BLOCK)


def encode_blocks(ids: np.ndarray, percentile: float = 95.0) -> list[bytes]:
    """Encode full blocks; ``percentile`` of a block's ids fit its packed width."""
    blocks = ids.astype(np.uint32).reshape(-1, BLOCK)
    lows = blocks.min(axis=1)
    rest = blocks - lows[:, None]
    rank = min(BLOCK - 1, int(np.ceil(BLOCK * percentile / 100)) - 1)
    fits = np.partition(rest, rank, axis=1)[:, rank]
    widths = np.ceil(np.log2(fits.astype(np.float64) + 1)).astype(int)
    encoded: list[bytes] = [b""] * len(blocks)
    for width in np.unique(widths):
        chosen = np.flatnonzero(widths == width)
        part = rest[chosen]
        mask = np.uint32((1 << int(width)) - 1)
        packed = pack_bits(part & mask, int(width))
        row, column = np.nonzero(part > mask)
        cuts = np.searchsorted(row, np.arange(len(chosen) + 1))
        for k, block in enumerate(chosen):
            odd = slice(cuts[k], cuts[k + 1])
            places = column[odd].astype(np.uint16)
            encoded[block] = b"".join((
                HEAD.pack(lows[block], width, len(places)), packed[k].tobytes(),
                places.tobytes(), part[k, column[odd]].tobytes()))
    return encoded


def decode_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """Decode consecutive blocks that begin at ``starts`` in ``data``."""
    heads = [HEAD.unpack_from(data, int(at)) for at in starts]
    out = np.empty((len(starts), BLOCK), np.uint32)
    widths = np.array([h[1] for h in heads], dtype=int)
    for width in np.unique(widths):
        chosen = np.flatnonzero(widths == width)
        words = BLOCK * int(width) // 32
        packed = np.stack([np.frombuffer(data, np.uint32, words, int(starts[k]) + HEAD.size)
                           for k in chosen])
        out[chosen] = unpack_bits(packed, int(width))
    for k, (low, width, odd) in enumerate(heads):
        if odd:
            at = int(starts[k]) + HEAD.size + BLOCK * width // 8
            out[k, np.frombuffer(data, np.uint16, odd, at)] = \
                np.frombuffer(data, np.uint32, odd, at + 2 * odd)
        out[k] += np.uint32(low)
    return out.reshape(-1)


class TokenFileWriter:
    """Writes one file; holds less than a block of ids and the footer in memory."""

    def __init__(self, uri: str):
        self.stream = open_output(uri)
        self.pending = np.zeros(0, np.uint32)
        self.starts: list[int] = []
        self.keys: list[np.ndarray] = []
        self.lengths: list[np.ndarray] = []
        self.at = self.n_ids = 0

    def add(self, keys: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Append documents: their keys, all their ids and each one's number of ids."""
        self.keys.append(keys)
        self.lengths.append(lengths.astype(np.uint64))
        self.n_ids += len(ids)
        ids = np.concatenate([self.pending, ids.astype(np.uint32)])
        full = len(ids) // BLOCK * BLOCK
        self._write(ids[:full])
        self.pending = ids[full:]

    def _write(self, ids: np.ndarray) -> None:
        for block in encode_blocks(ids) if len(ids) else []:
            self.starts.append(self.at)
            self.at += len(block)
            self.stream.write(block)

    def close(self) -> int:
        """Write the last block and the footer; returns the number of documents."""
        if len(self.pending):
            last = np.full(BLOCK, self.pending[-1], np.uint32)
            last[:len(self.pending)] = self.pending
            self._write(last)
        keys = pa.concat_arrays(self.keys) if self.keys else pa.array([], pa.int64())
        lengths = np.concatenate([np.zeros(0, np.uint64), *self.lengths])
        self.stream.write(np.array(self.starts, np.uint64).tobytes())
        self.stream.write(np.asarray(pc.fill_null(keys, 0), dtype=np.int64).tobytes())
        self.stream.write(np.asarray(pc.is_valid(keys)).astype(np.uint8).tobytes())
        self.stream.write(lengths.tobytes())
        self.stream.write(TRAILER.pack(len(self.starts), len(keys), self.n_ids, MAGIC))
        self.stream.close()
        return len(keys)


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, uri: str):
        self.source = open_input(uri)
        size = self.source.size()
        blocks, docs, self.n_ids, magic = TRAILER.unpack(
            self.source.read_at(TRAILER.size, size - TRAILER.size))
        if magic != MAGIC:
            raise ValueError(f"{uri} is not a token file")
        footer = 8 * blocks + 17 * docs
        self.end = size - TRAILER.size - footer
        data = self.source.read_at(footer, self.end)
        self.starts = np.frombuffer(data, np.uint64, blocks).astype(np.int64)
        present = np.frombuffer(data, np.uint8, docs, 8 * blocks + 8 * docs)
        self.keys = pa.array(np.frombuffer(data, np.int64, docs, 8 * blocks), mask=present == 0)
        self.lengths = np.frombuffer(data[8 * blocks + 9 * docs:], np.uint64, docs).astype(np.int64)
        self.ends = np.cumsum(self.lengths)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids at positions ``start`` to ``stop`` of the file, by one range read."""
        if stop <= start:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK, (stop - 1) // BLOCK
        begin = int(self.starts[first])
        end = int(self.starts[last + 1]) if last + 1 < len(self.starts) else self.end
        found = decode_blocks(self.source.read_at(end - begin, begin),
                              self.starts[first:last + 1] - begin)
        return found[start - first * BLOCK:stop - first * BLOCK]

    def document(self, number: int) -> np.ndarray:
        """Ids of one document, by its place in the file."""
        return self.ids(int(self.ends[number] - self.lengths[number]), int(self.ends[number]))


_MEMOS: dict[tuple, tuple] = {}


def _load_tokenizer(path: str, special_as_text: bool):
    """The tokenizer of a file, its memo and its special strings, once for each Python worker."""
    if (path, special_as_text) not in _MEMOS:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = special_as_text
        # Every byte is one character of a byte-level token, so its length is known.
        sizes = np.zeros(tokenizer.get_vocab_size(), np.int64)
        for token, number in tokenizer.get_vocab().items():
            sizes[number] = len(token)
        special = [] if special_as_text else [
            token.content for token in tokenizer.get_added_tokens_decoder().values()]

        def encode(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            """New pieces are encoded joined; ids fall to pieces by their bytes."""
            ends = np.cumsum(np.asarray(pc.binary_length(pieces), dtype=np.int64))
            joined = ["".join(part.to_pylist()) for part in
                      (pieces.slice(at, 4096) for at in range(0, len(pieces), 4096))]
            ids = np.concatenate([np.asarray(found.ids, np.int32) for found in
                                  tokenizer.encode_batch_fast(joined, add_special_tokens=False)])
            last = np.searchsorted(np.cumsum(sizes[ids]), ends, side="right")
            return ids, np.diff(last, prepend=0)

        _MEMOS[path, special_as_text] = tokenizer, PieceMemo(encode), special
    return _MEMOS[path, special_as_text]


def encode_texts(texts: pa.Array, tokenizer_file: str,
                 special_as_text: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of whole texts and the number of ids of each text.

    Strings of special tokens in a text become their ids, as the tokenizer does by
    default, or ordinary text if ``special_as_text``.

    A space before a visible character always begins a new token of a
    byte-level BPE, so texts fall into pieces there and each distinct piece is
    encoded once.  A text's first piece has no space before it; those, and
    texts that hold a special string or the mark used for splitting, are encoded
    on their own.
    """
    tokenizer, memo, special = _load_tokenizer(tokenizer_file, special_as_text)
    mark = "\x00"
    whole = np.zeros(len(texts), bool)
    for found in (mark, *special):
        whole |= np.asarray(pc.match_substring(texts, found), dtype=bool)
    if whole.any():
        ids = [np.asarray(found.ids, np.int32) for found in tokenizer.encode_batch_fast(
            texts.filter(pa.array(whole)).to_pylist(), add_special_tokens=False)]
        rest, rest_lengths = encode_texts(texts.filter(pa.array(~whole)), tokenizer_file,
                                          special_as_text)
        lengths = np.concatenate([rest_lengths, [len(x) for x in ids]]).astype(np.int64)
        place = np.argsort(np.concatenate([np.flatnonzero(~whole), np.flatnonzero(whole)]))
        starts = np.cumsum(lengths) - lengths
        return gather_ragged(np.concatenate([rest, *ids]), starts[place], lengths[place]), lengths[place]
    marked = pc.replace_substring_regex(texts, r" ([^\s\x0B\x{85}\p{Z}])", mark + r" \1")
    pieces, counts = ragged(pc.split_pattern(marked, mark))
    first = np.cumsum(counts) - counts
    heads = pieces.take(pa.array(first)).to_pylist()
    starts = [np.asarray(found.ids, np.int32) for found in
              tokenizer.encode_batch_fast(heads, add_special_tokens=False)]
    later = np.ones(len(pieces), bool)
    later[first] = False
    ids, lengths = memo.tokens(pieces.filter(pa.array(later)))
    by_piece = np.zeros(len(pieces), np.int64)
    by_piece[later] = lengths
    by_piece[first] = [len(x) for x in starts]
    out = np.empty(int(by_piece.sum()), np.int32)
    of_head = np.repeat(~later, by_piece)
    out[~of_head] = ids
    out[of_head] = np.concatenate([np.zeros(0, np.int32), *starts])
    return out, np.add.reduceat(by_piece, first) if len(first) else np.zeros(0, np.int64)


def append_end(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Put ``end_id`` after each document's ids."""
    return np.insert(ids, np.cumsum(lengths), end_id), lengths + 1


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int,
                      key: str = "doc_id", text: str = "text",
                      special_as_text: bool = False) -> DataFrame:
    """Encode all texts and write them in ascending key order.

    ``special_as_text`` is that of ``encode_texts``.

    Null texts count as empty; null keys come first; rows of equal keys are
    ordered by their text, and repeated rows are all kept.  Returns one row
    for each file in order: ``shard, path, n_docs, n_ids`` and ``start``, the
    number of ids in the files before it.  A file that a lost task left behind
    is in no row, so it is never read.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        path = f"{folder}/{shard:06d}-{uuid.uuid4().hex}.tok"
        writer = None
        for chunk in bounded_chunks(batches, "text"):
            writer = writer or TokenFileWriter(path)
            ids, lengths = append_end(*encode_texts(text_array(chunk, "text"), tokenizer_file,
                                                    special_as_text), end_id)
            keys = chunk.column("key").combine_chunks()
            writer.add(keys, ids, lengths)
        if writer:
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "path": [path],
                "n_docs": [writer.close()], "n_ids": [writer.n_ids]})

    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    tie = F.xxhash64("text")
    files = (ordered.repartitionByRange("key", tie).sortWithinPartitions("key", tie)
             .mapInArrow(write, SHARDS).collect())    # one small row for each file
    rows, start = [], 0
    for file in sorted(files, key=lambda row: row["shard"]):
        rows.append((*file, start))
        start += file["n_ids"]
    return spark.createDataFrame(rows, SHARDS + ", start long")


def read_token_files(files: DataFrame) -> DataFrame:
    """Read written files back: one row for each document with ``doc_id``,
    ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``
    (CRC-32 of its ids as little-endian 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(row["path"])
                step = max(1, (1 << 22) // BLOCK) * BLOCK
                sums = np.zeros(len(file.lengths), np.int64)
                begins = file.ends - file.lengths
                for at in range(0, file.n_ids, step):
                    stop = min(at + step, file.n_ids)
                    data = memoryview(file.ids(at, stop).tobytes())
                    first = int(np.searchsorted(file.ends, at, side="right"))
                    last = int(np.searchsorted(begins, stop, side="left"))
                    for doc in range(first, last):
                        part = data[4 * max(0, begins[doc] - at):4 * (file.ends[doc] - at)]
                        sums[doc] = zlib.crc32(part, int(sums[doc]))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": file.keys, "start": begins + row["start"],
                    "n_tokens": file.lengths, "ids_crc32": sums})

    n_files = max(1, files.count())
    return files.repartition(n_files).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, source_dir: str,
                        tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document of the corpus as token ids (end id 2) and report,
    from the files, where each one starts and a checksum of its ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    files = write_token_files(docs, os.path.join(folder, "byte_bpe_50k.json"), end_id=2)
    return read_token_files(files)
