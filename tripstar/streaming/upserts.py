"""A change feed merged into a stored table by key, batch by batch.

The table is kept in ranges of its key.  A batch reads and rewrites only the ranges in
which something changed.  The newest change of a key wins, so late and repeated rows
never bring back an older state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.sources.parts import PART, PartStore
from tripstar.sources.store import TableStore, materialize

RANGE = 1_000_000      # keys of a range


class FeedUpsert:
    """The stored table ``name`` with ``columns`` and ``last_changed_at`` (null: never)."""

    def __init__(self, store: TableStore, name: str, key: str, columns: Sequence[str],
                 key_range: int = RANGE):
        self.parts = PartStore(store)
        self.name, self.key, self.columns = name, key, list(columns)
        self.part = F.floor(F.col(key) / key_range).cast("string")

    def start_from(self, base: DataFrame) -> None:
        """Fill the table from ``base``, unless it exists already."""
        if not self.parts.parts(self.name):
            self.parts.replace({self.name: base.select(
                *self.columns, F.lit(None).cast("timestamp_ntz").alias("last_changed_at"),
                self.part.alias(PART))}, batch_id=-1)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Apply the feed rows of one micro-batch; a replayed batch changes nothing."""
        if not self.parts.is_new(batch_id):
            return
        changes = materialize(batch.select(
            *self.columns, F.col("changed_at").alias("last_changed_at")), "feed-batch")
        # One row for each range of keys with a change.
        touched = [row[0] for row in changes.select(self.part).distinct().collect()]
        stored = self.parts.read(self.name, touched)
        rows = changes if stored is None else stored.unionByName(changes)
        newest = rows.groupBy(self.key).agg(F.max(F.struct("last_changed_at", *self.columns)).alias("s"))
        self.parts.replace({self.name: newest.select(
            *(F.col("s")[c].alias(c) for c in (*self.columns, "last_changed_at"))).withColumn(
                PART, self.part)}, batch_id)

    def current(self) -> DataFrame:
        """The table after the last batch."""
        return self.parts.read(self.name).select(*self.columns, "last_changed_at")
