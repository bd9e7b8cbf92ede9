"""Near-duplicate embeddings by iterative quantisation.

A rotation is learned that turns vectors into balanced 64-bit codes.  The code
is cut into four keys, one for each hash table, and each vector is filed under
its keys and all that differ in one bit.  Vectors whose codes differ in at most
two bits of some key therefore meet, and their cosine decides.  Two vectors can
only miss each other if their codes differ in three bits or more of every key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.arrow_text import with_end
from tripstar.operators.graph import connected_components
from tripstar.sources.store import materialize

TABLES, KEY_BITS = 4, 16
SAMPLE = 20_000      # vectors that the rotation is learned from, at most
BLOCK = 2048         # vectors of a bucket that are compared at once


def learn_rotation(sample: np.ndarray, bits: int = TABLES * KEY_BITS,
                   rounds: int = 50) -> np.ndarray:
    """Projection (dimensions by bits) whose signs lose little of the vectors."""
    _, _, axes = np.linalg.svd(sample, full_matrices=False)
    rng = np.random.default_rng(0)
    size = min(bits, len(axes))
    projected = sample @ axes[:size].T
    rotation, _ = np.linalg.qr(rng.normal(size=(size, size)))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(projected @ rotation).T @ projected)
        rotation = (left @ right).T
    found = axes[:size].T @ rotation
    # Fewer dimensions than bits: random directions fill the rest.
    return np.hstack([found, rng.normal(size=(sample.shape[1], bits - size))])


def shared_bucket(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first table and key under which two codes are both filed, so that a
    pair that meets in several buckets counts in one."""
    table = np.full(len(a), TABLES)
    key = np.zeros(len(a), np.int64)
    for t in reversed(range(TABLES)):
        x, y = ((c >> np.uint64(KEY_BITS * t)).astype(np.int64) & 0xFFFF for c in (a, b))
        apart = x ^ y
        rest = apart & (apart - 1)
        near = (rest & (rest - 1)) == 0
        table = np.where(near, t, table)
        # Two bits apart: both are filed under either mixture; else under both keys.
        key = np.where(near, np.where(rest == 0, np.minimum(x, y), np.minimum(x ^ rest, y ^ rest)),
                       key)
    return table, key


def compare_bucket(unit: np.ndarray, similarity: float, cross: np.ndarray | None):
    """Linked pairs (i < j) of a bucket, and each member's smallest place that
    links lead to.  ``cross`` marks the block of each row if two blocks meet."""
    linked = unit @ unit.T >= similarity
    if cross is not None:
        linked &= cross[:, None] != cross[None, :]
    np.fill_diagonal(linked, False)
    left, right = np.nonzero(np.triu(linked))
    label = np.arange(len(unit))
    while len(left):
        lower = label.copy()
        np.minimum.at(lower, left, label[right])
        np.minimum.at(lower, right, label[left])
        if (lower == label).all():
            break
        label = lower
    return left, right, label


def link_vectors(vectors: DataFrame, similarity: float = 0.9, key: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """Links and components of all vectors by cosine.

    Returns for each row ``vec_id, n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable) and ``kept`` (whether it is that
    id).  Equal vectors are compared once and counted as often as they occur.
    Null or zero vectors and those with null or non-finite components link with
    nothing.  Vectors of each length are linked among themselves; a corpus has few
    lengths, and each gets a rotation of its own.
    """
    rows = vectors.select(F.col(key).alias("vec_id"),
                          F.col(vector).cast("array<double>").alias("vector"))
    sound = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: (
        x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))) & F.exists("vector", lambda x: x != 0)
    rows = materialize(rows.withColumn("vector", F.when(sound, F.col("vector"))).withColumn(
        "node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector"))), "vectors")
    nodes = materialize(rows.where("node is not null").groupBy("node", "vector").agg(
        F.count("*").alias("copies")).withColumn("dims", F.size("vector")), "distinct-vectors")
    rotations = {}
    for row in nodes.select("dims").distinct().collect():
        sample = np.stack(nodes.where(F.col("dims") == row["dims"]).orderBy(F.xxhash64("node"))
                          .limit(SAMPLE).select("vector").toPandas()["vector"].to_numpy())
        rotations[row["dims"]] = learn_rotation(sample / np.linalg.norm(sample, axis=1, keepdims=True))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = np.asarray(batch.column("dims"))
            codes = np.zeros(len(dims), np.uint64)
            for length in np.unique(dims):
                here = np.flatnonzero(dims == length)
                matrix = np.asarray(batch.column("vector").take(pa.array(here)).flatten()) \
                    .reshape(len(here), length)
                bits = (matrix @ rotations[length] > 0).astype(np.uint64)
                codes[here] = (bits << np.arange(bits.shape[1], dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
            yield batch.append_column("code", pa.array(codes.view(np.int64)))

    coded = nodes.mapInArrow(encode, "node long, vector array<double>, copies long, dims int, code long")
    flips = F.array(F.lit(0), *(F.lit(1 << i) for i in range(KEY_BITS)))
    filed = coded.withColumn("table", F.explode(F.array(*map(F.lit, range(TABLES))))).withColumn(
        "flip", F.explode(flips)).withColumn("key", F.expr(
            f"(shiftrightunsigned(code, {KEY_BITS} * table) & 65535) ^ flip").cast("int")).drop("flip")
    # A large bucket is cut into blocks, and each two of them meet in a group of their own.
    large = materialize(coded.select("node", "dims", "code"), "codes").withColumn(
        "table", F.explode(F.array(*map(F.lit, range(TABLES))))).withColumn(
        "flip", F.explode(flips)).groupBy("dims", "table", F.expr(
            f"(shiftrightunsigned(code, {KEY_BITS} * table) & 65535) ^ flip").cast("int").alias("key")
        ).count().where(F.col("count") > BLOCK).select(
            "dims", "table", "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod("node", blocks).cast("int")
    met = filed.join(large, ["dims", "table", "key"], "left").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        "dims", "table", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        "own", "node", "copies", "code", "vector")
    group = ["dims", "table", "key", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in with_end(batches):
            table = pa.Table.from_batches([b for b in (rest, batch) if b is not None]) \
                .combine_chunks()
            if not table.num_rows:
                continue
            places = np.stack([np.asarray(table.column(c)) for c in group])
            cuts = np.flatnonzero((np.diff(places) != 0).any(axis=0)) + 1
            cuts = [0, *cuts, *([table.num_rows] if batch is None else [])]
            rest = table.slice(cuts[-1]).to_batches()[0] if batch is not None else None
            node, copies, code, own = (np.asarray(table.column(c))
                                       for c in ("node", "copies", "code", "own"))
            parts = np.asarray(table.column("vector").chunk(0).flatten())
            starts = np.append(0, np.cumsum(places[0]))
            parts = parts / np.repeat(np.sqrt(np.add.reduceat(parts ** 2, starts[:-1])), places[0])
            src, dst, links = [], [], []
            for begin, end in zip(cuts, cuts[1:]):
                if end - begin < 2:
                    continue
                at = slice(begin, end)
                _, its_table, its_key, low, high = places[:, begin]
                two = low != high
                unit = parts[starts[begin]:starts[end]].reshape(end - begin, -1)
                left, right, label = compare_bucket(unit, similarity, own[at] if two else None)
                if not len(left):
                    continue
                codes = code[at].view(np.uint64)
                home, name = shared_bucket(codes[left], codes[right])
                here = (home == its_table) & (name == its_key)
                count = np.zeros(end - begin, np.int64)
                np.add.at(count, left[here], copies[at][right[here]])
                np.add.at(count, right[here], copies[at][left[here]])
                tied = np.union1d(left, right)
                src.append(node[at][tied])
                dst.append(node[at][label[tied]])
                links.append(count[tied])
            if src:
                yield pa.RecordBatch.from_pydict({"src": np.concatenate(src), "dst": np.concatenate(dst),
                                                  "links": np.concatenate(links)})

    found = materialize(met.repartition(*group).sortWithinPartitions(*group)
                        .mapInArrow(compare, "src long, dst long, links long"), "vector-links")
    parts = connected_components(found.select(F.col("src").alias("node")).distinct(),
                                 found.select("src", "dst").distinct())
    counts = found.groupBy(F.col("src").alias("node")).agg(F.sum("links").alias("links"))
    told = materialize(nodes.select("node", "copies").join(counts, "node", "left")
                       .join(parts, "node", "left").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component")), "vector-components")
    placed = rows.select("vec_id", "node").join(told, "node", "left")
    least = placed.where("component is not null").groupBy("component").agg(
        F.min("vec_id").alias("least"))
    return placed.join(least, "component", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("least", "vec_id").alias("component_id"),
        F.coalesce(F.col("least") == F.col("vec_id"), F.lit(True)).alias("kept"))


def linked_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.9 or more."""
    return link_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
