"""Packing tokenized documents into training sequences of fixed length.

Documents are cut only where they must be: into whole sequences and a rest.  How
the rests share sequences is a cutting-stock problem over the histogram of their
lengths, which has a bounded size whatever the corpus.  Its linear program is
solved by column generation: a pattern says how many pieces of each length class
share a sequence, and a knapsack over the current prices finds the pattern that
would help most.  The patterns' counts are rounded down, the few pieces left over
are packed largest first, and Spark ranks the pieces of each class and gives them
their places.

Should the lengths not fit together (many rests just over half a sequence),
documents are cut at half, a quarter or an eighth of a sequence as well.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstar.llm.arrow_text import bounded_chunks, text_array
from tripstar.llm.token_files import append_end, encode_texts
from tripstar.sources.store import materialize

CAPACITY = 2048       # ids of a sequence
EXACT_BITS = 6        # lengths are rounded up by less than 1 / 2 ** 6 to form classes
GAP = 0.001           # the program ends this near its optimum
PADDING = 0.02        # more than this share of padding makes documents be cut shorter


def round_up(lengths: np.ndarray) -> np.ndarray:
    """The class of each length: the length itself if short, else slightly more."""
    bits = np.frexp(np.maximum(lengths, 1).astype(float))[1] - 1
    step = 1 << np.maximum(bits - EXACT_BITS, 0)
    return -(-lengths // step) * step


def best_fill(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack: the highest price of pieces that fit into each capacity, and the
    piece to take there (-1: leave one place empty)."""
    value, pick = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right").tolist()
    for room in range(int(sizes[0]), capacity + 1):
        n = fitting[room]
        offers = value[room - sizes[:n]] + prices[:n]
        best = int(offers.argmax())
        value[room] = value[room - 1]
        if offers[best] > value[room] + 1e-12:
            value[room], pick[room] = offers[best], best
    return value, pick


def read_pattern(sizes: np.ndarray, pick: np.ndarray, room: int) -> np.ndarray:
    """Number of pieces of each size in the best filling of ``room``."""
    pattern = np.zeros(len(sizes))
    while room > 0:
        if pick[room] < 0:
            room -= 1
        else:
            pattern[pick[room]] += 1
            room -= int(sizes[pick[room]])
    return pattern


def first_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int):
    """A good start: fill up a sequence with the largest piece left, and repeat that
    pattern until one of its sizes is used up.  Returns patterns and their counts."""
    left, live = demand.copy(), np.ones(len(sizes), bool)
    patterns, counts = np.zeros((len(sizes), len(sizes))), np.zeros(len(sizes))
    pick = None
    while live.any():
        largest = np.flatnonzero(live)[-1]
        room = capacity - int(sizes[largest])
        pattern = None if pick is None else read_pattern(sizes, pick, room)
        if pattern is None or pattern[~live].any():
            # Large pieces are worth slightly more for their size: they are harder to place.
            share = sizes / capacity
            _, pick = best_fill(sizes, np.where(live, share + 1e-3 * share ** 2, -1), capacity)
            pattern = read_pattern(sizes, pick, room)
        pattern[largest] += 1
        times = np.where(pattern > 0, left / np.maximum(pattern, 1), np.inf)
        gone = int(times.argmin())
        patterns[gone], counts[gone] = pattern, times[gone]
        left -= pattern * times[gone]
        live[gone] = False
    return patterns, counts


def solve_patterns(sizes: np.ndarray, demand: np.ndarray,
                   capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns and how often each is used (fractions) so that all pieces are placed
    in as few sequences as possible, by column generation."""
    patterns, counts = first_patterns(sizes, demand, capacity)
    inverse = np.linalg.inv(patterns.T)
    prices = inverse.sum(axis=0)
    bound = (sizes * demand).sum() / capacity
    while counts.sum() > bound * (1 + GAP):
        value, pick = best_fill(sizes, prices, capacity)
        # Prices scaled down to the best pattern's worth bound the optimum from below.
        bound = max(bound, prices @ demand / value[capacity])
        if value[capacity] <= 1 + 1e-9:
            break
        pattern = read_pattern(sizes, pick, capacity)
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, counts / np.maximum(change, 1e-9), np.inf)
        leaves = int(ratio.argmin())
        row = inverse[leaves] / change[leaves]
        counts = np.maximum(counts - ratio[leaves] * change, 0)
        counts[leaves] = ratio[leaves]
        prices = prices + (1 - prices @ pattern) * row
        inverse = inverse - change[:, None] * row
        inverse[leaves] = row
        patterns[leaves] = pattern
    return patterns, counts


def pack_rest(sizes: np.ndarray, left: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Place the given numbers of pieces, always the largest that fits."""
    found, left = [], left.copy()
    while left.any():
        pattern, room = np.zeros(len(sizes), np.int64), capacity
        for i in np.flatnonzero(left)[::-1]:
            pattern[i] = min(left[i], room // sizes[i])
            room -= pattern[i] * sizes[i]
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        left -= times * pattern
        found.append((pattern, times))
    return found


@dataclass
class Plan:
    """Where the pieces of each class go, by their rank in the class.

    Entry ``i`` covers the pieces of class ``size[i]`` from rank ``first[i]``: each
    of the sequences from ``sequence[i]`` takes ``each[i]`` of them.
    """

    limit: int            # length at which documents are cut beyond whole sequences
    n_sequences: int
    padding: float
    size: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    each: np.ndarray


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """Plan the sequences for a histogram of document lengths modulo ``capacity``.

    The longest limit for pieces is taken that keeps the padding small, else the
    one with least.
    """
    best = None
    for shift in range(4):
        limit = capacity >> shift
        if limit << shift != capacity or (best and best.padding <= PADDING):
            break
        pieces: dict[int, int] = {}
        for length, times in histogram.items():
            for part, number in ((limit, length // limit), (length % limit, 1)):
                if part and number:
                    size = int(round_up(np.array([part]))[0])
                    pieces[size] = pieces.get(size, 0) + times * number
        plan = _plan(pieces, capacity, limit, sum(n * times for n, times in histogram.items()))
        if best is None or plan.padding < best.padding:
            best = plan
    return best


def _plan(pieces: dict[int, int], capacity: int, limit: int, tokens: int) -> Plan:
    if not pieces:
        return Plan(limit, 0, 0.0, *np.zeros((4, 0), np.int64))
    sizes = np.array(sorted(pieces), np.int64)
    demand = np.array([pieces[size] for size in sizes.tolist()], np.int64)
    patterns, counts = solve_patterns(sizes, demand.astype(float), capacity)
    patterns, times = patterns.astype(np.int64), np.floor(counts + 1e-6).astype(np.int64)
    while ((over := times @ patterns > demand)).any():     # a count just below a whole number
        times[np.flatnonzero(patterns[:, over].any(axis=1) & (times > 0))[0]] -= 1
    groups = [(p, int(n)) for p, n in zip(patterns, times) if n]
    groups += pack_rest(sizes, demand - times @ patterns, capacity)
    rank, sequence, entries = np.zeros(len(sizes), np.int64), 0, []
    for pattern, number in groups:
        for i in np.flatnonzero(pattern):
            entries.append((sizes[i], rank[i], sequence, pattern[i]))
            rank[i] += number * pattern[i]
        sequence += number
    return Plan(limit, sequence, 1 - tokens / (sequence * capacity),
                *np.array(sorted(entries), np.int64).T)


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int, key: str = "doc_id",
             text: str = "text") -> DataFrame:
    """Token ids of every document: ``key, n_tokens, ids`` (little-endian 32-bit
    integers), each document closed by ``end_id``.  A null text counts as empty."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in bounded_chunks(batches, "text", 8 << 20):
            ids, lengths = append_end(*encode_texts(text_array(chunk, "text"), tokenizer_file), end_id)
            offsets = np.concatenate([[0], 4 * np.cumsum(lengths)]).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "key": chunk.column("key").combine_chunks(), "n_tokens": pa.array(lengths),
                "ids": pa.Array.from_buffers(pa.binary(), len(lengths), [
                    None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])})

    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(
        encode, "key long, n_tokens long, ids binary")


def _cut_pieces(tokens: DataFrame, capacity: int, limit: int) -> DataFrame:
    """The pieces of all documents, numbered within each class of a task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        seen = np.zeros(2 * capacity + 1, np.int64)
        for batch in bounded_chunks(batches, "ids"):
            total = np.asarray(batch.column("n_tokens"))
            whole = total // capacity
            rest = total % capacity
            count = whole + -(-rest // limit)
            doc = np.repeat(np.arange(len(total)), count)
            number = np.arange(len(doc)) - (np.cumsum(count) - count)[doc]
            start = np.where(number <= whole[doc], number * capacity,
                             whole[doc] * capacity + (number - whole[doc]) * limit)
            length = np.minimum(np.where(number < whole[doc], capacity, limit), total[doc] - start)
            ids = [memoryview(x) for x in batch.column("ids").to_pylist()]
            sums = [zlib.crc32(ids[d][4 * a:4 * (a + n)]) for d, a, n in
                    zip(doc.tolist(), start.tolist(), length.tolist())]
            # Whole sequences form a class of their own, after all others.
            size = np.where(number < whole[doc], 2 * capacity, round_up(length))
            order = np.argsort(size, kind="stable")
            kinds, first, times = np.unique(size[order], return_index=True, return_counts=True)
            place = np.empty(len(size), np.int64)
            place[order] = np.arange(len(size)) - np.repeat(first - seen[kinds], times)
            seen[kinds] += times
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("key").combine_chunks().take(pa.array(doc)), "start": start, "length": length,
                "ids_crc32": pa.array(sums, pa.int64()), "doc_tokens": total[doc],
                "size": size, "task": np.full(len(size), task), "place": place})

    return tokens.mapInArrow(cut, "doc_id long, start long, length long, ids_crc32 long, "
                                  "doc_tokens long, size long, task long, place long")


def pack_documents(tokens: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack tokenized documents (``key, n_tokens, ids``) into sequences.

    Returns one row for each piece: ``doc_id, start`` (its document's ids before
    it), ``length, ids_crc32, doc_tokens, sequence_id`` and ``offset`` (its place in
    the sequence; pieces follow each other without gaps).  Each id lies in exactly
    one piece, repeated rows included; a document without ids has none.
    """
    tokens = materialize(tokens, "token-ids")
    histogram = {row[0]: row[1] for row in tokens.groupBy(     # at most ``capacity`` rows
        F.col("n_tokens") % capacity).count().collect() if row[0]}
    plan = plan_sequences(histogram, capacity)
    pieces = materialize(_cut_pieces(tokens, capacity, plan.limit), "pieces")
    # Pieces are ranked by task and place, so no task ever holds a whole class.
    earlier = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = pieces.groupBy("size", "task").agg(F.count("*").alias("n")).select(
        "size", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    span = 1 << 44                                             # more than the pieces of a class
    known = plan.size * span + plan.first

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = np.asarray(batch.column("size")), np.asarray(batch.column("rank"))
            # Whole sequences come after the shared ones.
            sequence, slot = plan.n_sequences + rank, np.zeros(len(rank), np.int64)
            shared = np.flatnonzero(size <= capacity)
            if len(shared):
                entry = np.searchsorted(known, size[shared] * span + rank[shared], side="right") - 1
                past, slot[shared] = np.divmod(rank[shared] - plan.first[entry], plan.each[entry])
                sequence[shared] = plan.sequence[entry] + past
            yield batch.append_column("sequence_id", pa.array(sequence)).append_column(
                "slot", pa.array(slot))

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    ranked = pieces.join(bases, ["size", "task"]).select(
        *columns, "size", (F.col("base") + F.col("place")).alias("rank"))
    placed = ranked.mapInArrow(assign, ", ".join(f"{c} long" for c in (
        *ranked.columns, "sequence_id", "slot")))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "slot").rowsBetween(
        Window.unboundedPreceding, -1)
    return placed.select(*columns, "sequence_id",
                         F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))


def packed_documents(spark: SparkSession, source_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of the corpus lies in sequences of 2,048 ids (end id 1)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return pack_documents(tokenize(docs, os.path.join(folder, "byte_bpe_50k.json"), end_id=1))
