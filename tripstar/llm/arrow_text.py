"""Small Arrow and NumPy helpers for text inside Spark tasks.

Words are maximal runs of characters other than the ASCII white space
characters (space and U+0009 to U+000D).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def bounded_chunks(batches: Iterable[pa.RecordBatch], column: str,
                   max_bytes: int = 16 << 20) -> Iterator[pa.Table]:
    """Regroup a task's batches so that ``column`` holds about ``max_bytes``
    in each chunk (items, for a list column), or a single row that is longer.
    Order is kept."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        values = batch.column(column)
        lengths = pc.fill_null(pc.list_value_length(values) if pa.types.is_list(values.type)
                               else pc.binary_length(values), 0)
        ends = np.cumsum(np.asarray(lengths, dtype=np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = int(np.searchsorted(ends, before + max_bytes - size, side="right"))
            stop = max(stop, start if held else start + 1)
            if stop > start:
                held.append(batch.slice(start, stop - start))
                size += int(ends[stop - 1] - before)
            if stop < batch.num_rows:
                yield pa.Table.from_batches(held)
                held, size = [], 0
            start = stop
    if held:
        yield pa.Table.from_batches(held)


def with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches and, if there were any, None after the last."""
    seen = False
    for batch in batches:
        seen = True
        yield batch
    if seen:
        yield None


def text_array(table: pa.Table, column: str) -> pa.Array:
    """A column as one string array; null becomes the empty text."""
    values = table.column(column).combine_chunks()
    if isinstance(values, pa.ChunkedArray):
        values = pa.concat_arrays(values.chunks) if values.num_chunks else pa.array([], pa.string())
    return pc.fill_null(values.cast(pa.large_string()), "")


def ragged(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The items of a list array without nulls, and each list's length."""
    return lists.flatten(), np.asarray(pc.list_value_length(lists), dtype=np.int64)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in order, and the number of words of each text."""
    pieces, lengths = ragged(pc.ascii_split_whitespace(texts))
    filled = np.asarray(pc.greater(pc.binary_length(pieces), 0))
    if filled.all():
        return pieces, lengths
    row = np.repeat(np.arange(len(lengths)), lengths)
    return pieces.filter(pa.array(filled)), np.bincount(row[filled], minlength=len(lengths))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finalizer of SplitMix64)."""
    with np.errstate(over="ignore"):
        z = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return z ^ (z >> np.uint64(31))


def hash_strings(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string's bytes, equal in every process.

    The bytes are taken eight at a time, so the loop runs once for each eight
    bytes of the longest string, over ever fewer strings.
    """
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], dtype=np.int64)[values.offset:][:len(values) + 1]
    data = values.buffers()[2]
    padded = np.concatenate([np.frombuffer(data, dtype=np.uint8) if data else
                             np.zeros(0, np.uint8), np.zeros(8, np.uint8)])
    starts, lengths = offsets[:-1], np.diff(offsets)
    result = mix64(lengths.astype(np.uint64))
    rest = np.arange(len(values))
    at = 0
    while True:
        rest = rest[lengths[rest] > at]
        if not len(rest):
            return result
        word = np.zeros(len(rest), np.uint64)
        here, left = starts[rest] + at, lengths[rest] - at
        for i in range(8):
            byte = np.where(left > i, padded[np.minimum(here + i, len(padded) - 1)], 0)
            word |= byte.astype(np.uint64) << np.uint64(8 * i)
        result[rest] = mix64(result[rest] ^ word)
        at += 8


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word; every distinct word is hashed once."""
    coded = words.dictionary_encode()
    return hash_strings(coded.dictionary)[np.asarray(coded.indices)] if len(words) else \
        np.zeros(0, np.uint64)


def gather_ragged(items: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``items[start:start + length]`` for every pair given."""
    total = int(lengths.sum())
    shift = starts - (np.cumsum(lengths) - lengths)
    return items[np.repeat(shift, lengths) + np.arange(total)]


class PieceMemo:
    """Token ids of text pieces already seen by this Python worker.

    ``encode`` turns an array of distinct new pieces into (ids, lengths).  At
    most ``limit`` pieces are remembered; beyond that the memo starts anew,
    which costs time but never changes a result.
    """

    def __init__(self, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
                 limit: int = 1_500_000):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.ids = np.zeros(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def tokens(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in order, and the number of ids of each piece."""
        if not len(pieces):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        coded = pieces.cast(pa.large_string()).dictionary_encode()
        if len(self.known) + len(coded.dictionary) > self.limit:
            self._clear()
        place = pc.index_in(coded.dictionary, value_set=self.known)
        missing = np.asarray(pc.is_null(place))
        place = np.array(pc.fill_null(place, 0), dtype=np.int64)
        if missing.any():
            new = coded.dictionary.filter(pa.array(missing))
            ids, lengths = self.encode(new)
            place[missing] = len(self.known) + np.arange(len(new))
            self.known = pa.concat_arrays([self.known, new])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
        at = place[np.asarray(coded.indices)]
        lengths = self.ends[at + 1] - self.ends[at]
        return gather_ragged(self.ids, self.ends[at], lengths), lengths
