"""Tables kept in parts, so that a batch rewrites only the parts it touches.

A part is a range of keys or a month.  Each lies in a version folder of its own, and
the store's manifest names the current version of every part.  New versions of all
touched parts, of several tables if need be, become current together with the number
of the batch that wrote them: a batch that is replayed after a crash is recognised and
changes nothing, and parts that it did not touch keep their files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tripstar.sources.store import TableStore

PART = "part"
_BATCH = "last_batch"


class MissingHistory(RuntimeError):
    """A later batch came, but what earlier ones wrote is gone."""


class PartStore:
    """Named tables in parts; every frame written has its part (text) in ``part``."""

    def __init__(self, store: TableStore):
        self.store = store

    def last_batch(self) -> int | None:
        """Number of the last batch whose results are current."""
        found = self.store.current_versions().get(_BATCH)
        return None if found is None else int(found)

    def is_new(self, batch_id: int) -> bool:
        """Whether a batch has still to be applied."""
        last = self.last_batch()
        if last is None and batch_id > 0:
            raise MissingHistory(f"no results before batch {batch_id} in {self.store.root}")
        return last is None or batch_id > last

    def parts(self, table: str) -> dict[str, str]:
        """Current version of each part of a table."""
        return {name.split("/", 1)[1]: version for name, version in
                self.store.current_versions().items() if name.startswith(f"{table}/")}

    def read(self, table: str, only: Sequence[str] | None = None) -> DataFrame | None:
        """A table without its ``part`` column, or some parts of it; None if there are none."""
        paths = [f"{self.store.root}/{table}/{version}/{PART}={part}"
                 for part, version in self.parts(table).items() if only is None or part in only]
        return self.store.spark.read.parquet(*paths) if paths else None

    def replace(self, tables: Mapping[str, DataFrame], batch_id: int | None = None) -> None:
        """Replace all parts that the given frames hold, in one switch."""
        versions = {}
        for table, df in tables.items():
            version = self.store.write_version(df, table, partition_by=[PART])
            written = self.store.spark.read.option("basePath", f"{self.store.root}/{table}/{version}") \
                .schema(df.schema).parquet(f"{self.store.root}/{table}/{version}")
            versions |= {f"{table}/{row[0]}": version for row in written.select(PART).distinct().collect()}
        if batch_id is not None:
            versions[_BATCH] = str(batch_id)
        self.store.switch(versions)
