"""Near-duplicate documents by probability MinHash.

A document is the weighted set of its shingles (five words each).  A shingle weighs as
much as the text it stands for, its words' bytes, however often it occurs, so repetition
does not hide a copy.  Each shingle sends points of a Poisson process, as fast as its
weight, to random registers; a register keeps the shingle that arrived first.  Two
documents agree in a register with the probability of their probability Jaccard
similarity.  As a shingle weighs the same in every document, that is the weight of the
shingles they share among the weight of all their shingles.

Documents that agree in all registers of a band meet in one group.  There those that are
likely to be similar to one of another class are verified by that same similarity,
computed from all their shingles.  A group hands on one row for each class that joined
another, never pairs.  The shingles lie in files that tasks read by place.

Large groups are cut into blocks.  First the members of each block are compared; then
blocks meet in pairs, but only where different classes are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.arrow_text import (
    bounded_chunks, hash_words, mix64, split_words, text_array, with_end,
)
from tripstar.llm.files import map_array, new_folder, open_output, remove_folder
from tripstar.operators.graph import connected_components
from tripstar.sources.store import materialize

SHINGLE = 5          # words
SIMILARITY = 0.8
BANDS, ROWS = 32, 4  # at a similarity of 0.8 all bands miss with probability 5e-8
MARGIN = 0.15        # more than four standard deviations of the registers' estimate
HEAVIEST = 255       # weight of a shingle, at most: it is kept in the hash's last byte
BLOCK = 1024         # texts of a group that are compared at once
PORTION = 4 << 20    # shingles that are compared with a text at once


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, ending in their weight, and the text each belongs to.

    A text of fewer than five words is one shingle; one without words has none.
    """
    words, counts = split_words(pc.ascii_lower(texts))
    hashed = np.concatenate([hash_words(words), np.zeros(SHINGLE, np.uint64)])
    sizes = np.concatenate([np.asarray(pc.binary_length(words), np.int64), np.zeros(SHINGLE, np.int64)])
    per_text = np.where(counts >= SHINGLE, counts - SHINGLE + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), per_text)
    first = np.cumsum(per_text) - per_text
    at = np.arange(len(owner)) - first[owner] + (np.cumsum(counts) - counts)[owner]
    mixed, weight = np.zeros(len(owner), np.uint64), np.zeros(len(owner), np.int64)
    for i in range(SHINGLE):
        inside = np.minimum(counts[owner], SHINGLE) > i
        mixed = mix64(mixed ^ np.where(inside, hashed[at + i], np.uint64(i)))
        weight += np.where(inside, sizes[at + i], 0)
    return mixed & ~np.uint64(HEAVIEST) | np.minimum(weight, HEAVIEST).astype(np.uint64), owner


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, and their number for each text."""
    found, owner = shingles(texts)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.bincount(owner[new], minlength=len(texts))


def weights(sets: np.ndarray) -> np.ndarray:
    """Weight of each shingle."""
    return (sets & np.uint64(HEAVIEST)).astype(np.int64)


def signatures(element: np.ndarray, counts: np.ndarray, registers: int = BANDS * ROWS) -> np.ndarray:
    """Probability MinHash signatures of shingle sets, one row for each text (0: none).

    All texts advance together, one arrival of every shingle at a time.  A
    shingle stops once it comes later than every register of its text.
    """
    owner, weight = np.repeat(np.arange(len(counts)), counts), weights(element)
    best = np.full(len(counts) * registers, np.inf)
    chosen = np.zeros(len(counts) * registers, np.uint64)
    clock, state = np.zeros(len(element)), element.copy()
    while len(element):
        state = mix64(state)
        clock = clock - np.log(((state >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / weight
        slot = owner * registers + (mix64(~state) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(best, slot, clock)
        won = best[slot] == clock
        chosen[slot[won]] = element[won]
        live, place = np.unique(owner, return_inverse=True)
        last = best.reshape(-1, registers)[live].max(axis=1)
        stay = clock < last[place]
        element, owner, clock, state, weight = (
            x[stay] for x in (element, owner, clock, state, weight))
    return chosen.reshape(-1, registers)


class ShingleTable:
    """Shingle sets of a group, to compare one of them with all others at once."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        counts = np.array([len(x) for x in sets])
        self.total = np.array([weights(x).sum() for x in sets])
        # The sets are numbered together; those of very long texts in portions.
        portion = np.cumsum(counts) // PORTION
        self.cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), len(sets)]
        self.numbered = None
        if len(self.cuts) == 2:
            every, ids = np.unique(np.concatenate(sets), return_inverse=True)
            self.numbered = ids, np.cumsum(counts) - counts, np.zeros(len(every), np.int64)

    def similarity(self, i: int) -> np.ndarray:
        """Probability Jaccard similarity of set ``i`` with every set."""
        own = self.sets[i]
        if self.numbered:
            ids, starts, mark = self.numbered
            mine = ids[starts[i]:starts[i] + len(own)]
            mark[mine] = weights(own)
            shared = np.add.reduceat(mark[ids], starts)
            mark[mine] = 0
        else:
            shared = np.concatenate([self._shared(own, self.sets[begin:end])
                                     for begin, end in zip(self.cuts, self.cuts[1:])])
        return shared / (self.total + self.total[i] - shared)

    @staticmethod
    def _shared(own: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
        found = np.concatenate(sets)
        at = np.minimum(np.searchsorted(own, found), len(own) - 1)
        counts = np.array([len(x) for x in sets])
        return np.add.reduceat(np.where(own[at] == found, weights(found), 0), np.cumsum(counts) - counts)


def _sign(docs: DataFrame, folder: str) -> DataFrame:
    """Band keys and sketch of every document, and where its shingles were written."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, stream, written = TaskContext.get().taskAttemptId(), None, 0
        for chunk in bounded_chunks(batches, "text", 8 << 20):
            stream = stream or open_output(f"{folder}/{file}")
            sets, counts = shingle_sets(text_array(chunk, "text"))
            stream.write(sets.tobytes())
            found = signatures(sets, counts)
            bands = found.reshape(len(found), BANDS, ROWS)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
            for i in range(ROWS):
                keys = mix64(keys ^ bands[:, :, i])
            # Texts without shingles take part in no band.
            filled = np.where(counts > 0, BANDS, 0)
            offsets = pa.array(np.concatenate([[0], np.cumsum(filled)]).astype(np.int32))
            yield pa.RecordBatch.from_pydict({
                "node": chunk.column("node").combine_chunks(),
                "key": chunk.column("key").combine_chunks(),
                "bands": pa.ListArray.from_arrays(offsets, pa.array(
                    keys[filled > 0].reshape(-1).view(np.int64))),
                "sketch": pa.array([row.tobytes() for row in found.astype(np.uint8)], pa.binary()),
                "file": np.full(len(counts), file), "start": written + np.cumsum(counts) - counts,
                "count": counts})
            written += len(sets)
        if stream:
            stream.close()

    return docs.mapInArrow(sign, "node binary, key long, bands array<long>, sketch binary, "
                                 "file long, start long, count long")


def equal_registers(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number of equal registers of each sketch on the left with each on the right."""
    if len(left) * len(right) <= 1024:
        return (left[:, None] == right[None]).sum(axis=2)
    equal = np.zeros((len(left), len(right)), np.uint8)
    for a, b in zip(left.T.copy(), right.T.copy()):
        equal += a[:, None] == b[None]
    return equal


def join_similar(sketches: np.ndarray, labels: np.ndarray, shingles_of) -> np.ndarray:
    """Labels after all similar members of a group have been joined.

    Every member that is likely to be similar to one of another class is compared with
    all members by their shingles, ``shingles_of(i)``.  Those with most likely copies
    come first, since they join many.  Members of the commonest class need no turn of
    their own: the others are compared with them.
    """
    equal = equal_registers(sketches, sketches)
    likely = equal >= (SIMILARITY - MARGIN) * BANDS * ROWS
    members = np.flatnonzero((likely & (labels[:, None] != labels[None])).any(axis=1))
    if not len(members):
        return labels
    table = ShingleTable([shingles_of(i) for i in members.tolist()])
    labels, here = labels.copy(), labels[members]
    likely = likely[np.ix_(members, members)]
    close = (equal[np.ix_(members, members)] >= SIMILARITY * BANDS * ROWS).sum(axis=1)
    commonest = np.bincount(here).argmax()
    turns = np.flatnonzero(here != commonest)
    for i in turns[np.argsort(-close[turns], kind="stable")].tolist():
        if (likely[i] & (here != here[i])).any():
            joined = np.unique(here[table.similarity(i) >= SIMILARITY])
            if len(joined) > 1:
                here[np.isin(here, joined)] = joined[0]
                labels[np.isin(labels, joined)] = joined[0]
    return labels


def _join_groups(groups: DataFrame, folder: str) -> DataFrame:
    """Links ``src, dst`` between classes that have similar members in a group.

    ``groups`` has ``band, low, high`` (a band and two blocks), ``node, component`` and
    what is known of the text.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in with_end(batches):
            table = pa.Table.from_batches([b for b in (rest, batch) if b is not None]).combine_chunks()
            if not table.num_rows:
                continue
            places = np.stack([np.asarray(table.column(c)) for c in ("band", "low", "high")])
            cuts = np.flatnonzero((np.diff(places) != 0).any(axis=0)) + 1
            cuts = [0, *cuts, *([table.num_rows] if batch is None else [])]
            rest = table.slice(cuts[-1]).combine_chunks().to_batches()[0] if batch is not None else None
            sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(
                -1, BANDS * ROWS)
            component = table.column("component").combine_chunks()
            classes = np.asarray(component.dictionary_encode().indices)
            where = [np.asarray(table.column(c)).tolist() for c in ("file", "start", "count")]
            src, dst = [], []
            for begin, end in zip(cuts, cuts[1:]):
                _, first, labels = np.unique(classes[begin:end], return_index=True, return_inverse=True)
                if len(first) < 2:
                    continue
                file, start, count = (w[begin:end] for w in where)
                joined = join_similar(sketches[begin:end], labels, lambda i: map_array(
                    f"{folder}/{file[i]}", np.uint64, 8 * start[i], count[i]))
                moved = np.flatnonzero(joined[first] != np.arange(len(first)))
                src.append(begin + first[moved])
                dst.append(begin + first[joined[first[moved]]])
            if src:
                yield pa.RecordBatch.from_pydict({
                    "src": component.take(pa.array(np.concatenate(src))),
                    "dst": component.take(pa.array(np.concatenate(dst)))})

    place = ["band", "low", "high"]
    found = groups.repartition(*place).sortWithinPartitions(*place, "component").mapInArrow(
        join, "src binary, dst binary")
    return materialize(found.distinct(), "class-links")


def _merge_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """The classes after linked ones have become one."""
    joined = connected_components(
        links.select(F.explode(F.array("src", "dst")).alias("node")).distinct(), links)
    return materialize(classes.join(joined.select(F.col("node").alias("component"),
                                                  F.col("component").alias("joined")),
                                    "component", "left")
                       .select("node", F.coalesce("joined", "component").alias("component")), "classes")


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The class of near-duplicates of every document.

    Returns one row for each row of ``docs``: ``doc_id``, ``node`` (digest of
    its text), ``class_id`` (smallest id of its class) and ``kept`` (whether it
    is the document that stands for the class; identical rows share that).
    A null text counts as empty.  Empty texts are copies of each other and near
    to nothing else.  Null ids come last.
    """
    folder = new_folder(docs.sparkSession, "shingles")
    body = F.coalesce(F.col(text), F.lit(""))
    docs = docs.select(F.col(key).cast("long").alias("key"), F.unhex(F.md5(body)).alias("node"),
                       body.alias("text"))
    signed = materialize(_sign(docs, folder), "signatures")
    known = ["sketch", "file", "start", "count"]
    nodes = materialize(signed.groupBy("node").agg(
        F.min("key").alias("key"), F.min(F.struct("file", "start", "count", "sketch", "bands"))
        .alias("first")).select("node", "key", "first.*"), "distinct-texts")
    members = nodes.select("node", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select(
        "band", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    members = materialize(members.join(sizes, "band").select(
        "band", "node", "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("own")),
        "shared-bands")
    groups = members.join(nodes.select("node", *known), "node")
    classes = members.select("node", F.col("node").alias("component")).distinct()
    classes = _merge_classes(classes, _join_groups(groups.select(
        "band", F.col("own").alias("low"), F.col("own").alias("high"), "node",
        F.col("node").alias("component"), *known), folder))
    # Blocks of one band meet in pairs where their members are still in different classes.
    large = members.where("blocks > 1").join(classes, "node")
    mixed = large.groupBy("band").agg(F.min("component").alias("a"), F.max("component").alias("b")) \
        .where("a != b").select("band")
    pairs = large.join(mixed, "band").withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("own != other")
    classes = _merge_classes(classes, _join_groups(pairs.join(nodes.select("node", *known), "node").select(
        "band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        "node", "component", *known), folder))
    rated = nodes.select("node", "key").join(classes, "node", "left").select(
        "node", "key", F.coalesce("component", "node").alias("component"))
    # The class takes the id and text of its first document.
    first = rated.groupBy("component").agg(F.min(F.struct(F.col("key").isNull(), "key", "node"))
                                           .alias("first"))
    named = materialize(rated.join(first, "component").select(
        "node", F.col("first.key").alias("class_id"), F.col("first.node").alias("stands")),
        "text-classes")
    remove_folder(folder)            # the classes are written; nothing reads shingles any more
    return signed.select("node", "key").join(named, "node").select(
        F.col("key").alias("doc_id"), "node", "class_id",
        (F.col("key").eqNullSafe(F.col("class_id")) & (F.col("node") == F.col("stands")))
        .alias("kept"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document of the corpus with its class of near-duplicates."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return near_duplicate_classes(docs).drop("node")
