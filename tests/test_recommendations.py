"""Hotel recommendations: planted tastes, held-out stays and customers without stays."""

from __future__ import annotations

import collections
import datetime as dt

import numpy as np
import pyarrow as pa

from tripstar.plans.recommendations import best_of_block, hotel_recommendations, numbered
from tripstar.schemas import SCHEMAS

GROUPS, PER_GROUP, GUESTS = 6, 12, 360


def test_held_out_stays_are_found_more_often_than_by_popularity(spark):
    # Made-up guests who each keep to one of six groups of hotels; guest 0 knows nearly all.
    rng = np.random.default_rng(1)
    stays, held, known = [], {}, collections.defaultdict(set)
    day = dt.date(2024, 1, 1)

    def stay(guest, hotel):
        known[guest].add(hotel)
        stays.append((len(stays), guest, hotel, day, day, 100, True))

    for guest in range(1, GUESTS):
        liked = rng.permutation(PER_GROUP)[:6] + PER_GROUP * (guest % GROUPS)
        held[guest] = int(liked[0])
        for hotel in liked[1:]:
            stay(guest, int(hotel))
    for hotel in range(GROUPS * PER_GROUP - 2):
        stay(0, hotel)
    stays += [stays[0], (10 ** 6, None, 1, day, day, 1, True), (10 ** 6 + 1, 5, None, day, day, 1, True),
              (10 ** 6 + 2, 5, 999, day, day, 1, True)]
    hotels = [(h, f"h{h}", None, None, None, None) for h in range(GROUPS * PER_GROUP)]
    customers = [(c, None, None, None, None, None, None) for c in (*range(GUESTS), 5000)]
    bookings = spark.createDataFrame(stays, SCHEMAS["hotel_bookings"])
    lookup = spark.createDataFrame(hotels, SCHEMAS["hotel"])
    people = spark.createDataFrame(customers, SCHEMAS["customers"])

    found = collections.defaultdict(dict)
    for r in hotel_recommendations(bookings, lookup, people).collect():
        found[r["customer_id"]][r["place"]] = r["hotel_id"]
        assert (r["basis"] == "popular") == (r["customer_id"] == 5000)
    assert set(found) == {*range(GUESTS), 5000}
    assert all(not known[c] & set(places.values()) for c, places in found.items())
    # Hotels that nobody stayed at can't be learned, so guest 0 gets only what others know.
    assert all(sorted(p) == [1, 2, 3, 4, 5] for c, p in found.items() if c != 0)

    hits = sum(held[g] in found[g].values() for g in held)
    guests_of = collections.Counter(h for hotels_ in known.values() for h in hotels_)
    ranked = [h for h, _ in guests_of.most_common()]
    by_popularity = sum(held[g] in [h for h in ranked if h not in known[g]][:5] for g in held)
    assert hits > 2 * by_popularity

    assert hotel_recommendations(bookings.limit(0), lookup, people).count() == 0


def test_numbers_have_no_gaps(spark):
    ids = spark.createDataFrame([(x,) for x in (5, 5, -3, 2 ** 40, None, 7)], "id long")
    rows = numbered(ids, "id", "n", buckets=3).collect()
    assert sorted(r["n"] for r in rows) == [0, 1, 2, 3] and {r["id"] for r in rows} == {5, -3, 2 ** 40, 7}


def test_best_hotels_equal_a_full_ranking():
    rng = np.random.default_rng(3)
    tastes = rng.normal(size=(40, 4)).astype("float32")
    traits = (rng.normal(size=(90, 4)) * rng.exponential(size=(90, 1))).astype("float32")
    known = [sorted(rng.choice(120, size=k, replace=False).tolist()) for k in rng.integers(0, 30, 40)]
    known[7] = list(range(88))
    guests = pa.table({"guest": np.arange(40, dtype="int32"), "features": list(tastes),
                       "known": pa.array(known, pa.list_(pa.int32()))})
    houses = pa.table({"house": np.arange(90, dtype="int32"), "features": list(traits)})
    found = best_of_block(guests, houses, 5, step=16, slab=8).to_pandas().groupby("guest")["house"].agg(set)
    scores = tastes @ traits.T
    for guest in range(40):
        unknown = [h for h in np.argsort(-scores[guest]) if h not in known[guest]]
        assert found[guest] == set(unknown[:5])
