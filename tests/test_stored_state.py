"""State that jobs carry from run to run: rejects, histories, merged tables, views."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.golden import  write_tables
from tripstar import jobs
from tripstar.schemas import SCHEMAS
from tripstar.sources.parts import PartStore
from tripstar.sources.store import TableStore
from tripstar.sources.tables import read_table
from tripstar.streaming.upserts import FeedUpsert


def _same(left, right):
    assert sorted(map(tuple, left.collect()), key=repr) == sorted(map(tuple, right.collect()), key=repr)


def test_history_outlives_its_feed(spark, scratch_dir):
    at = lambda month: dt.datetime(2024, month, 1)
    hotel = [(1, "Inn", "Road 1", "Riga", "Latvia", 8.0)]
    feed = [(1, "Inn", "Road 1", "Riga", "Latvia", 9.0, at(2), at(2)),
            (1, "Inn", "Road 1", "Riga", "Latvia", 7.0, at(4), at(4))]

    def deliver(updates):
        for name, rows in (("hotel", hotel), ("hotel_updates", updates)):
            spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(
                f"{scratch_dir}/{name}.parquet")

    deliver(feed[:1])
    first = jobs.dim_hotel_snapshot(spark, scratch_dir, [at(1), at(3)]).collect()
    assert [r["hotel_score"] for r in sorted(first, key=lambda r: r["valid_from"])] == [8.0, 9.0]
    deliver(feed[1:])                        # the first change is gone from the feed
    runs = [at(1), at(3), at(5)]
    second = jobs.dim_hotel_snapshot(spark, scratch_dir, runs)
    found = [(r["hotel_score"], r["valid_from"], r["valid_to"]) for r in second.orderBy("valid_from").collect()]
    assert found == [(8.0, at(1), at(3)), (9.0, at(3), at(5)), (7.0, at(5), None)]
    _same(jobs.dim_hotel_snapshot(spark, scratch_dir, runs), second)


def test_merge_rewrites_only_changed_ranges(spark, scratch_dir):
    at = lambda day: dt.datetime(2024, 1, day)
    base = spark.createDataFrame([(i, f"h{i}", None, None, None, 1.0) for i in range(30)], SCHEMAS["hotel"])
    changes = [(3, "new", None, None, None, 2.0, at(5), at(5)), (3, "old", None, None, None, 3.0, at(4), at(6)),
               (25, "late", None, None, None, None, at(1), at(9)), (31, "more", None, None, None, 4.0, at(2), at(2))]
    batches = [spark.createDataFrame(rows, SCHEMAS["hotel_updates"]) for rows in (changes[:1], changes[1:])]

    def target(name):
        made = FeedUpsert(TableStore(spark, f"{scratch_dir}/{name}"), "hotel", "hotel_id",
                          SCHEMAS["hotel"].fieldNames(), key_range=10)
        made.start_from(base)
        return made

    split, whole = target("split"), target("whole")
    before = split.parts.parts("hotel")
    split.merge(batches[0], 0)
    after = split.parts.parts("hotel")
    assert before["0"] != after["0"] and before["1"] == after["1"] and before["2"] == after["2"]
    split.merge(batches[1], 1)
    split.merge(batches[0], 0)               # replayed
    assert split.parts.parts("hotel")["1"] == before["1"]
    whole.merge(batches[1].union(batches[0]), 0)
    _same(split.current(), whole.current())
    rows = {r["hotel_id"]: r for r in split.current().collect()}
    assert len(rows) == 31 and rows[3]["hotel_name"] == "new" and rows[4]["last_changed_at"] is None


def test_batches_of_a_lost_store_are_refused(spark, scratch_dir):
    parts = PartStore(TableStore(spark, scratch_dir))
    assert parts.is_new(0) and parts.read("any") is None
