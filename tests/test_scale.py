"""Work that stays in place or bounded however large the tables are."""

from __future__ import annotations

import os
from collections import Counter

from tripstar.functions.keys import surrogate_key
from tripstar.operators.dedup import spread, without_copies
from tripstar.operators.joins import lookup, lookup_surrogate
from tripstar.sources.store import materialize


def _rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_copies_are_found_without_moving_other_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (1, "a"), (None, "c"), (None, "c"), (3, None), (1, "d")],
                               "id int, text string")
    names = []

    def write(frame, name):
        names.append(name)
        return materialize(frame, name)

    for most in (10, 1):
        assert _rows(without_copies(df, ["id"], write, most)) == _rows(df.distinct())
    assert names == ["repeated_keys", "distinct_copies", "repeated_keys", "distinct_rows"]
    once = df.where("id > 1")
    assert without_copies(once, ["id"], write) is once


def test_surrogate_lookup_equals_a_join(spark):
    fact = spark.createDataFrame([(1, 10), (2, 10), (3, 11), (4, 12), (5, None)], "n int, id long")
    dim = spark.createDataFrame([(10,), (12,), (12,), (13,), (None,)], "nk long").withColumn(
        "sk", surrogate_key("nk"))
    expected = lookup(fact, dim, "id", "nk", {"sk_id": "sk"})
    assert _rows(lookup_surrogate(fact, dim, "id", "nk", "sk_id", materialize)) == _rows(expected)
    assert expected.count() == 6


def test_partitions_grow_with_the_rows(spark):
    assert [spread(spark.range(n), "id", rows=10).rdd.getNumPartitions() for n in (5, 95)] == [1, 10]
