"""Removal of old table versions, intermediates and the remains of broken runs."""

from __future__ import annotations

import os

import pytest

from tripstar.sources.parts import PartStore
from tripstar.sources.store import TableStore


def folders(root: str, table: str) -> set[str]:
    return set(os.listdir(os.path.join(root, table)))


def test_cleanup_keeps_what_readers_need(spark, scratch_dir):
    root = os.path.join(scratch_dir, "store")
    earlier = TableStore(spark, root)
    earlier.publish({"t": spark.range(1)})
    first = folders(root, "t")

    store = TableStore(spark, root)
    assert store.intermediate(spark.range(7), "step").count() == 7
    for n in (2, 3, 4):
        store.publish({"t": spark.range(n), "log": spark.range(1)} if n == 2 else {"t": spark.range(n)})
    for _ in range(3):
        store.switch({"log": store.append_version(spark.range(1), "log")})
    parts = PartStore(store)
    months = spark.createDataFrame([(1, "a"), (2, "b")], "x int, part string")
    parts.replace({"m": months})
    for _ in range(3):
        parts.replace({"m": months.where("part = 'a'")})
    store.write_version(spark.range(9), "t")       # of a run that breaks off here

    assert store.clean_up(keep=2) == 4             # the step, an old t, the broken t, an old m
    assert [store.read_version("t", v).count() for v in store.versions(2)["t"]] == [4, 3]
    assert first < folders(root, "t") and len(folders(root, "t")) == 3
    assert store.read("log").count() == 4
    assert sorted(r["x"] for r in parts.read("m").collect()) == [1, 2]
    assert not folders(root, "_step") - {".", ".."}
    before = store.stored_bytes("t")
    assert store.clean_up(keep=2) == 0 and store.stored_bytes("t") == before > 0
    with pytest.raises(ValueError):
        store.clean_up(keep=0)


def test_cleanup_of_an_empty_store(spark, scratch_dir):
    assert TableStore(spark, os.path.join(scratch_dir, "none")).clean_up() == 0
