"""Mixing documents of several sources to target weights.

Each source gets a number of words to contribute.  All its documents are taken
equally often on average, between zero and two times.  Dependent rounding makes
that whole: a document with fractional copies is paired with another, or with a
bundle of smaller ones, and they exchange words at random until one has a whole
number.  All move along one line whose direction is drawn such that every
document keeps its expected number of copies.  Words are only moved, never made,
so a source's total stays at its target.

Documents meet in small groups first; the one document that each group leaves
undecided meets those of other groups in a tree, so no source is ever in one
task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstar.sources.store import materialize

GROUP = 500             # documents, or undecided ones, that meet at once
WEIGHTS = (5, 2, 1)     # of the sources in order, repeating
AMOUNT = 1.5            # words to take, as a share of all words
MOST = 2.0              # times that a source may be taken


def count_words(text: str = "text") -> Column:
    """Words (runs without ASCII white space) of a text; none if it is null."""
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return F.size(words).cast("long")


def source_targets(docs: DataFrame, source: str = "source", size: str = "size") -> DataFrame:
    """One row for each source: ``source, source_no, source_size, n_docs, target``.

    Sources by code point, null last, share ``AMOUNT`` of all words by weight.
    A source stops at ``MOST`` times its own words; what it can't take goes to
    the others by weight.  The windows run over one row per source.
    """
    by_source = docs.groupBy(F.col(source).alias("source")).agg(
        F.sum(size).alias("source_size"), F.count("*").alias("n_docs"))
    everything = Window.partitionBy()
    numbered = by_source.withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weighted = numbered.withColumns({
        "weight": F.element_at(F.array(*map(F.lit, WEIGHTS)),
                               ((F.col("source_no") - 1) % len(WEIGHTS) + 1).cast("int")),
        "cap": MOST * F.col("source_size"),
        "amount": AMOUNT * F.sum("source_size").over(everything)})
    # Those that reach their cap first are settled first; the rest shares what is left.
    order = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("amount") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = (F.sum("weight").over(everything)
                   - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    settled = weighted.withColumn("capped", F.col("cap") * weight_left <= F.col("weight") * left)
    free = F.when(~F.col("capped"), F.col("weight"))
    share = ((F.col("amount") - F.coalesce(F.sum(F.when(F.col("capped"), F.col("cap")))
                                           .over(everything), F.lit(0.0)))
             * F.col("weight") / F.sum(free).over(everything))
    return settled.select("source", "source_no", "source_size", "n_docs",
                          F.when(F.col("capped"), F.col("cap")).otherwise(share).alias("target"))


def exchange(i: int, others: list[int], chance: np.ndarray, size: np.ndarray,
             draw: float) -> None:
    """Move words between document ``i`` and its partners until one of them all
    has a chance of 0 or 1.

    Each partner gives or takes a fixed share, so with the direction drawn in
    inverse proportion to how far it leads, no expected value changes.
    """
    reach = np.minimum(chance[others], 1 - chance[others])
    share = reach / (reach @ size[others])
    gain = min((1 - chance[i]) * size[i], (chance[others] / share).min())
    loss = min(chance[i] * size[i], ((1 - chance[others]) / share).min())
    moved = gain if draw * (gain + loss) < loss else -loss
    chance[i] += moved / size[i]
    chance[others] -= moved * share
    for k in (i, *others):
        if abs(chance[k] - round(chance[k])) < 1e-9:
            chance[k] = round(chance[k])


def settle_group(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Give all documents but one a chance of 0 or 1; words stay the same.

    ``size`` is descending.  A document is paired with as many smaller ones
    after it as can take or give all its words, so it is decided at once and
    what is left undecided is small.  Where they are too few, it is paired with
    the next one alone.  Documents without words are decided one by one.
    """
    empty = (size <= 0) & (chance > 0) & (chance < 1)
    chance = np.where(empty, rng.random(len(chance)) < chance, chance).astype(float)
    todo = list(np.flatnonzero((chance > 0) & (chance < 1)))
    while len(todo) > 1:
        i, reach, n = todo[0], 0.0, 0
        need = max(chance[i], 1 - chance[i]) * size[i]
        while n + 1 < len(todo) and reach < need:
            n += 1
            reach += min(chance[todo[n]], 1 - chance[todo[n]]) * size[todo[n]]
        exchange(i, todo[1:n + 1] if reach >= need else todo[1:2], chance, size, rng.random())
        todo = [k for k in todo[:n + 1] if 0 < chance[k] < 1] + todo[n + 1:]
    return chance


def _settle(docs: DataFrame, level: int, seed: int) -> DataFrame:
    """Settle ``chance`` within each (``source_no``, ``group``) of about
    ``GROUP`` documents; at most one document of a group stays undecided."""

    def settle(table: pa.Table) -> pa.Table:
        size, tie = (np.asarray(table.column(c)) for c in ("size", "tie"))
        order = np.lexsort((tie, -size))
        table = table.take(pa.array(order))
        key = [seed, level, table.column("source_no")[0].as_py(), table.column("group")[0].as_py()]
        chance = settle_group(np.asarray(table.column("chance")), size[order],
                              np.random.default_rng(key))
        return table.set_column(table.column_names.index("chance"), "chance", pa.array(chance))

    return docs.groupBy("source_no", "group").applyInArrow(settle, docs.schema)


def mix_sources(docs: DataFrame, source: str = "source", size: str = "size",
                seed: int = 0) -> DataFrame:
    """Decide how many copies (0, 1 or 2) of each document the mix takes.

    ``docs`` has a column with each document's number of words.  Returns its
    columns with ``source_size, target, copies`` and ``taken`` (words taken,
    repeats counted); columns of these names are replaced, any others are safe.
    A null source is a source of its own, documents without words add nothing,
    repeated rows are each decided, and reruns with the same ``seed`` agree.
    """
    added = ["source_size", "target", "copies", "taken"]
    docs = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in added)).alias("row"),
                       F.col(f"`{source}`").alias("source"), F.col(f"`{size}`").cast("double").alias("size"))
    targets = materialize(source_targets(docs), "mix-targets")
    most_groups = targets.agg(F.max(F.ceil(F.col("n_docs") / GROUP))).first()[0]
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    prepared = (docs.join(targets.withColumnRenamed("source", "its_source"),
                          F.col("source").eqNullSafe(F.col("its_source")))
                .withColumns({"tie": F.xxhash64("row"), "whole": F.floor(rate).cast("int"),
                              "chance": rate - F.floor(rate)})
                .withColumn("group", F.pmod("tie", F.ceil(F.col("n_docs") / GROUP)).cast("long"))
                .drop("source", "its_source", "n_docs"))
    state = materialize(_settle(prepared, 0, seed), "mix-documents")
    undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    place = ["source_no", "first"]
    rest = state.where(undecided).select("source_no", "group", F.col("group").alias("first"),
                                         "size", "chance", "tie")
    decided = rest.limit(0).select(*place, F.col("chance").alias("late"))
    for level in range(1, 2 + math.ceil(math.log(max(most_groups or 1, 1), GROUP))):
        met = materialize(_settle(rest.withColumn("group", F.floor(F.col("group") / GROUP)),
                                  level, seed), "mix-undecided")
        decided = decided.union(met.where(~undecided).select(*place, "chance"))
        rest = met.where(undecided)
    # One document of each source may be left; its own chance decides.
    draw = F.pmod(F.xxhash64(F.lit(seed), "source_no", "tie"), F.lit(1 << 30)) / (1 << 30)
    decided = decided.union(rest.select(*place, (draw < F.col("chance")).cast("double")))
    late = decided.select(F.col("source_no").alias("late_no"), "first", "late")
    chance = F.when(undecided, F.col("late")).otherwise(F.col("chance"))
    return (state.join(late, undecided & (F.col("source_no") == F.col("late_no"))
                       & (F.col("group") == F.col("first")), "left")
            .withColumn("copies", F.col("whole") + chance.cast("int"))
            .select("row.*", F.col("source_size").cast("long").alias("source_size"), "target", "copies",
                    (F.col("copies") * F.col("size")).cast("long").alias("taken")))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each document of the corpus enters the mix."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    sized = materialize(docs.select("doc_id", "source", count_words().alias("size")), "mix-sizes")
    return mix_sources(sized)
