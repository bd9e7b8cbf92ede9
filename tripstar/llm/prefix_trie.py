"""The trie of shared conversation beginnings.

Conversations that start with the same turns share the nodes of those turns, so the
trie shows how much text could be processed once instead of many times.  A node is
named by a rolling hash (128 bits) of all turns up to it.

Turns are sorted across tasks, and a conversation may span several of them: each
task hashes what it holds, and the hashes before it are put in front afterwards.
Sums over subtrees come from parallel tree contraction.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.llm.arrow_text import with_end
from tripstar.llm.tree_contraction import subtree_totals
from tripstar.sources.store import materialize

# Odd multipliers of the two rolling hashes, modulo 2 ** 64.
FACTORS = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
ROOT = bytes(16)


def _powers(factor: int, count: int) -> np.ndarray:
    """``factor ** 0`` to ``factor ** count`` modulo 2 ** 64."""
    steps = np.full(count + 1, factor, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The place and both hashes of every turn in its conversation, as far as this
    task knows it, and the hashes of the turn before."""
    task = TaskContext.get().partitionId()
    last, place, state = None, 0, [np.uint64(0)] * 2
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        conv = np.asarray(batch.column("conv_id"))
        begins = np.concatenate([[0], np.flatnonzero(np.diff(conv)) + 1])
        lengths = np.diff(np.append(begins, n))
        local = np.arange(n) - np.repeat(begins, lengths) + 1
        going_on = lengths[0] if conv[0] == last else 0
        columns = {"conv_id": batch.column("conv_id"), "size": batch.column("size"),
                   "task": np.full(n, task)}
        for i, factor in enumerate(FACTORS):
            power, back = _powers(factor, n), _powers(pow(factor, -1, 1 << 64), n)
            total = np.concatenate([[np.uint64(0)], np.cumsum(
                np.asarray(batch.column(f"h{i}")).view(np.uint64) * back[:n], dtype=np.uint64)])
            found = (total[1:] - np.repeat(total[begins], lengths)) * power[:n]
            found[:going_on] += state[i] * power[1:going_on + 1]
            before = np.concatenate([[state[i]], found[:-1]])
            before[begins[1 if going_on else 0:]] = 0
            columns[f"a{i}"], columns[f"b{i}"] = found.view(np.int64), before.view(np.int64)
            state[i] = found[-1]
        local[:going_on] += place
        last, place = conv[-1], int(local[-1])
        yield pa.RecordBatch.from_pydict({**columns, "place": local})


def _put_in_front(segments: pd.DataFrame) -> pd.DataFrame:
    """What lies before each task's part of one conversation."""
    segments = segments.sort_values("task")
    rows, count, state = [], 0, [0, 0]
    for row in segments.itertuples():
        rows.append((row.conv_id, row.task, count,
                     *(s - (1 << 64) if s >> 63 else s for s in state)))
        state = [(s * pow(f, row.place, 1 << 64) + a) % (1 << 64)
                 for s, f, a in zip(state, FACTORS, (row.a0, row.a1))]
        count += row.place
    return pd.DataFrame(rows, columns=["conv_id", "task", "front", "f0", "f1"])


def _name_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        place, front = (np.asarray(batch.column(c)) for c in ("place", "front"))
        names = {}
        for name, key, back in (("node", "a", 0), ("parent", "b", 1)):
            halves = []
            for i, factor in enumerate(FACTORS):
                own = np.asarray(batch.column(f"{key}{i}")).view(np.uint64).copy()
                for row in np.flatnonzero(front):    # only conversations that span tasks
                    before = int(batch.column(f"f{i}")[row].as_py()) % (1 << 64)
                    own[row] = (int(own[row]) + before * pow(factor, int(place[row]) - back, 1 << 64)) \
                        % (1 << 64)
                halves.append(own)
            data = np.stack(halves, axis=1).tobytes()
            names[name] = pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(16), len(place), [None, pa.py_buffer(data)]).cast(pa.binary())
        yield pa.RecordBatch.from_pydict({
            "conv_id": batch.column("conv_id"), "depth": place + front, "size": batch.column("size"),
            **names})


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's conversation ids, joined by commas, from sorted rows."""
    node, digest = None, None
    for batch in with_end(batches):
        done = []
        if batch is not None and batch.num_rows:
            nodes, ids = batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()
            begins = [i for i in range(len(nodes)) if i == 0 or nodes[i] != nodes[i - 1]]
            for begin, end in zip(begins, [*begins[1:], len(nodes)]):
                text = ",".join(map(str, ids[begin:end])).encode()
                if nodes[begin] == node:
                    digest.update(b"," + text)
                else:
                    done += [(node, digest.hexdigest())] if digest else []
                    node, digest = nodes[begin], hashlib.sha256(text)
        elif batch is None and digest:
            done = [(node, digest.hexdigest())]
        yield pa.RecordBatch.from_pydict({
            "node": pa.array([d[0] for d in done], pa.binary()),
            "ends_sha256": pa.array([d[1] for d in done], pa.string())})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Nodes of the trie of conversations (``conv_id, turn, role, text``).

    Turns are ordered by number, null first; turns of one number are ordered by their
    content.  A null role or text counts as empty, and rows without ``conv_id`` belong
    to no conversation.  ``conversations`` may name more by ``conv_id``, which have no
    turns.  Without any conversation there is no node.

    Returns for each node: ``conv_id`` (the smallest that starts with its turns),
    ``depth`` (0: the root, which all share), ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes in its subtree), ``saved_tokens``
    (bytes of text in its subtree that need not be processed again) and
    ``ends_sha256`` (digest of the ids of conversations that end here, ascending and
    joined by commas).
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("turn"),
        *(F.xxhash64(F.lit(i), role, text).alias(f"h{i}") for i in range(2)),
        F.octet_length(text).cast("long").alias("size"))
    order = [F.col("conv_id").asc(), F.col("turn").asc_nulls_first(), F.col("h0").asc()]
    chained = materialize(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
            _chain, "conv_id long, size long, task long, a0 long, b0 long, a1 long, b1 long, place long"),
        "conversation-hashes")
    parts = chained.groupBy("conv_id", "task").agg(F.max(F.struct("place", "a0", "a1")).alias("last"))
    spanning = parts.groupBy("conv_id").count().where("count > 1").select("conv_id")
    fronts = parts.join(spanning, "conv_id").select("conv_id", "task", "last.*").groupBy(
        "conv_id").applyInPandas(_put_in_front, "conv_id long, task long, front long, f0 long, f1 long")
    named = materialize(
        chained.join(fronts, ["conv_id", "task"], "left").fillna(0, ["front", "f0", "f1"]).mapInArrow(
            _name_nodes, "conv_id long, depth long, size long, node binary, parent binary"),
        "conversation-nodes")
    ends = named.groupBy("conv_id").agg(F.max(F.struct("depth", "node"))["node"].alias("node"))
    if conversations is not None:
        turnless = conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("long").alias("conv_id")).distinct().join(ends, "conv_id", "left_anti")
        ends = ends.union(turnless.select("conv_id", F.lit(ROOT).alias("node")))
    ends = materialize(ends, "conversation-ends")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where(
        "n_convs > 0").select(F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"),
                              F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs",
                              F.lit(0).cast("long").alias("size"))
    nodes = materialize(
        named.groupBy("node", "parent", "depth").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
            F.max("size").alias("size")).union(root), "trie-nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    counted = materialize(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "trie")
    totals = subtree_totals(counted.select(
        "node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    # The ids of one node pass through one task as a stream, since a digest has an order.
    digests = ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(
        _list_digests, "node binary, ends_sha256 string")
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return counted.join(totals, "node").join(digests, "node", "left").join(above, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
