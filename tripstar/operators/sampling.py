"""Exact-size stratified sampling without sorting a stratum in one task.

Every row gets a seeded pseudo-random 63-bit rank from a hash of its key, so
the same seed draws the same rows whatever the partitioning, and each seed
orders a stratum uniformly at random.  A stratum of N rows keeps its
``max(1, round(fraction * N))`` lowest-ranked rows.

The cut is found without a per-stratum sort: ranks fall into 2^20 buckets,
a histogram of (stratum, bucket) counts (partially aggregated) gives through
a running sum the bucket where the cut lies, rows in lower buckets are kept
whole, and only the rows of that one bucket are ordered.  Work per task is
bounded by a bucket's share of a stratum, so a stratum holding a third of
all rows is no harder than a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 20


def seeded_rank(seed: int, key: Sequence[str]) -> Column:
    """Non-negative 63-bit pseudo-random rank of a row, fixed by seed and key."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in key]).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def stratified_sample(df: DataFrame, stratum: str, key: Sequence[str], fraction: float,
                      seed: int, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Exactly ``max(1, round(fraction * N))`` rows per stratum, uniformly drawn.

    ``key`` must identify rows.  NULL is a stratum of its own.  Returns the
    input's columns.
    """
    shift = 63 - bucket_bits
    ranked = df.withColumn("__rank", seeded_rank(seed, key)) \
        .withColumn("__bucket", F.shiftright("__rank", shift))
    histogram = ranked.groupBy(stratum, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    per_stratum = Window.partitionBy(stratum)
    running = per_stratum.orderBy("__bucket").rowsBetween(Window.unboundedPreceding,
                                                          Window.currentRow)
    total = F.sum("__n").over(per_stratum)
    wanted = F.greatest(F.lit(1), F.round(F.lit(fraction) * total).cast("long"))
    cumulative = histogram.select(stratum, "__bucket", "__n", wanted.alias("__k"),
                                  F.sum("__n").over(running).alias("__cum"))
    cut = cumulative.where((F.col("__cum") - F.col("__n") < F.col("__k"))
                           & (F.col("__cum") >= F.col("__k"))) \
        .select(F.col(stratum).alias("__s"), F.col("__bucket").alias("__cut"),
                (F.col("__k") - (F.col("__cum") - F.col("__n"))).alias("__need"))
    joined = ranked.join(cut, ranked[stratum].eqNullSafe(cut["__s"]), "inner")
    below = joined.where(F.col("__bucket") < F.col("__cut"))
    edge = joined.where(F.col("__bucket") == F.col("__cut"))
    order = Window.partitionBy(stratum).orderBy("__rank", *key)
    edge = edge.withColumn("__pos", F.row_number().over(order)) \
        .where(F.col("__pos") <= F.col("__need")).drop("__pos")
    return below.unionByName(edge).select(*df.columns)
