"""Hotels recommended to customers, learned from the stays of similar guests.

Stays are implicit feedback: a customer who stayed at a hotel more often likes it more,
and one who never did says nothing about it.  MLlib's alternating least squares learns
factors of guests and hotels from that.  Guests without any stay get the hotels with the
most different guests.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.operators.dedup import distinct_stays
from tripstar.sources.store import materialize


def numbered(ids: DataFrame, key: str, number: str, buckets: int = 1024) -> DataFrame:
    """Distinct ids with numbers from 0 without gaps, as ALS takes 32-bit ids only.

    Ids are ranked within hash buckets; the window over all buckets holds one row each.
    """
    bucketed = ids.select(key).where(F.col(key).isNotNull()).distinct().withColumn(
        "bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = bucketed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).select(
        "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy(key))
    return bucketed.withColumn("place", rank).join(starts, "bucket").select(
        key, (F.col("start") + F.col("place") - 1).cast("int").alias(number))


def learn_tastes(stays: DataFrame, rank: int = 16, seed: int = 7) -> ALSModel:
    """Factors of guests and hotels from ``guest, house, times``."""
    return ALS(userCol="guest", itemCol="house", ratingCol="times", implicitPrefs=True, rank=rank,
               regParam=0.1, alpha=10.0, maxIter=10, seed=seed).fit(stays)


def _matrix(factors: pa.Table) -> np.ndarray:
    features = factors["features"].combine_chunks()
    return features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)


def best_of_block(guests: pa.Table, houses: pa.Table, n: int, step: int = 256, slab: int = 4096) -> pa.Table:
    """The ``n`` best of ``houses`` for each of ``guests`` that are not in their list ``known``.

    Hotels come by falling length of their factors.  Once that length is too small for
    a better score, a guest needs no further hotels, so the result is still exact.
    """
    tastes, traits = _matrix(guests), _matrix(houses)
    length = np.linalg.norm(traits, axis=1)
    order = np.argsort(-length, kind="stable")
    traits, length, house = traits[order], length[order], houses["house"].to_numpy()[order]
    by_id = np.argsort(house)
    found = [[], [], []]
    for start in range(0, len(tastes), step):
        taste = tastes[start:start + step]
        reach = np.linalg.norm(taste, axis=1) * np.float32(1.0001)
        known = guests["known"].slice(start, step).combine_chunks()
        owner = np.repeat(np.arange(len(taste)), known.value_lengths().to_numpy(zero_copy_only=False))
        stayed = known.flatten().to_numpy(zero_copy_only=False)
        at = by_id[np.minimum(np.searchsorted(house, stayed, sorter=by_id), len(house) - 1)]
        here = house[at] == stayed
        owner, at = owner[here], at[here]
        score = np.full((len(taste), n), -np.inf, dtype=np.float32)
        best = np.zeros((len(taste), n), dtype=house.dtype)
        for first in range(0, len(house), slab):
            live = np.flatnonzero(reach * length[first] >= score.min(axis=1))
            if not len(live):
                break
            scores = taste[live] @ traits[first:first + slab].T
            row = np.full(len(taste), -1)
            row[live] = np.arange(len(live))
            hide = (at >= first) & (at < first + slab) & (row[owner] >= 0)
            scores[row[owner[hide]], at[hide] - first] = -np.inf
            better = np.flatnonzero(scores.max(axis=1) > score[live].min(axis=1))
            who = live[better]
            both = np.hstack([score[who], scores[better]])
            top = np.argpartition(-both, n - 1, axis=1)[:, :n]
            ids = np.hstack([best[who], np.broadcast_to(house[first:first + slab], scores[better].shape)])
            score[who], best[who] = np.take_along_axis(both, top, 1), np.take_along_axis(ids, top, 1)
        real = np.isfinite(score)
        found[0].append(np.repeat(guests["guest"].slice(start, step).to_numpy(), real.sum(axis=1)))
        found[1].append(best[real])
        found[2].append(score[real])
    return pa.table([np.concatenate(part) for part in found], names=["guest", "house", "score"])


def best_unknown(model: ALSModel, stays: DataFrame, n: int, guest_block: int = 131_072,
                 house_block: int = 262_144) -> DataFrame:
    """The best hotels of each guest among those not stayed at: ``guest, house, score``.

    Guests and hotels are scored in pairs of blocks, each pair by one task, which returns
    the ``n`` best hotels of its block; the ``n`` best of all are among these.
    """
    known = stays.groupBy("guest").agg(F.collect_list("house").alias("known"))
    guests = model.userFactors.withColumnRenamed("id", "guest").join(known, "guest")
    houses = model.itemFactors.withColumnRenamed("id", "house")
    last = [factors.agg(F.max("id")).first()[0] or 0 for factors in (model.userFactors, model.itemFactors)]

    def paired(rows: DataFrame, key: str, size: int, other: str, end: int) -> DataFrame:
        return rows.withColumn(f"{key}_block", F.floor(F.col(key) / size).cast("int")).withColumn(
            f"{other}_block", F.explode(F.sequence(F.lit(0), F.lit(end))))

    pair = ("guest_block", "house_block")
    return paired(guests, "guest", guest_block, "house", last[1] // house_block).groupBy(*pair).cogroup(
        paired(houses, "house", house_block, "guest", last[0] // guest_block).groupBy(*pair)).applyInArrow(
        lambda some, offered: best_of_block(some, offered, n), "guest int, house int, score float")


def hotel_recommendations(stays: DataFrame, hotels: DataFrame, customers: DataFrame,
                          n: int = 5, seed: int = 7) -> DataFrame:
    """Up to ``n`` hotels for every customer, none of which they have stayed at.

    Returns ``customer_id, place`` (from 1), ``hotel_id, hotel_name, score`` and ``basis``:
    ``similar guests``, or ``popular`` for customers without stays (their score is null).
    Only hotels of the hotel table are recommended.  Customers who know all of them get none.
    """
    known = distinct_stays(stays, ["customer_id", "hotel_id"]).where("customer_id IS NOT NULL").join(
        hotels.select("hotel_id"), "hotel_id", "left_semi")
    times = materialize(known.groupBy("customer_id", "hotel_id").agg(
        F.count(F.lit(1)).cast("float").alias("times")), "stays-by-guest")
    guests = materialize(numbered(times, "customer_id", "guest"), "guests")
    houses = materialize(numbered(times, "hotel_id", "house"), "houses")
    rated = materialize(times.join(guests, "customer_id").join(houses, "hotel_id")
                        .select("guest", "house", "times"), "rated-stays")
    popular = [row["hotel_id"] for row in times.groupBy("hotel_id").count()
               .orderBy(F.desc("count"), "hotel_id").limit(n).collect()]
    if not popular:
        return customers.limit(0).select(
            "customer_id", F.lit(0).alias("place"), F.lit(0).cast("long").alias("hotel_id"),
            F.lit("").alias("hotel_name"), F.lit(0.0).alias("score"), F.lit("").alias("basis"))
    order = Window.partitionBy("guest").orderBy(F.desc("score"), "house")
    learned = best_unknown(learn_tastes(rated, seed=seed), rated, n).withColumn(
        "place", F.row_number().over(order)).where(F.col("place") <= n)
    personal = learned.join(guests, "guest").join(houses, "house").select(
        "customer_id", "place", "hotel_id", F.col("score").cast("double").alias("score"),
        F.lit("similar guests").alias("basis"))
    new = customers.select("customer_id").distinct().join(guests, "customer_id", "left_anti")
    general = new.select("customer_id", F.posexplode(F.array(*map(F.lit, popular))).alias("at", "hotel_id")) \
        .select("customer_id", (F.col("at") + 1).alias("place"), F.col("hotel_id").cast("long").alias("hotel_id"),
                F.lit(None).cast("double").alias("score"), F.lit("popular").alias("basis"))
    return personal.unionByName(general).join(hotels.select("hotel_id", "hotel_name"), "hotel_id").select(
        "customer_id", "place", "hotel_id", "hotel_name", "score", "basis")
