"""Versioned Parquet tables with an all-or-nothing publish.

Parquet has no transactions, and overwriting a folder that a running query
still reads destroys it.  Each publish therefore writes every table to a new
version folder, and only then appends one manifest naming the new versions.
Readers resolve a table through the newest manifest that lists it, so:

* a failed run leaves the previous versions readable and current;
* several tables published together switch together (one manifest);
* a reader never sees a half-written table.

``clean_up`` removes old versions and the remains of broken runs.  It touches only what
the same store object wrote, so a process that refreshes every night keeps its store.
Tables that a batch changes only here and there are kept in parts (``sources.parts``).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstar.session import work_dir


# Hashed keys take half the room that they take with Spark's default compression.
PARQUET_OPTIONS = {"compression": "zstd"}


def new_version() -> str:
    """Time-ordered, unique version id."""
    now = dt.datetime.now(dt.timezone.utc)
    return f"v{now:%Y%m%dT%H%M%S%f}{uuid.uuid4().hex[:8]}"


class TableStore:
    """Named tables under one root folder, published through manifests.

    Tables are Parquet unless another format and its reader and writer
    options are given (the CSV landing area uses this).
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 write_options: Mapping[str, str] | None = None,
                 read_options: Mapping[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.write_options = dict(write_options or (PARQUET_OPTIONS if fmt == "parquet" else {}))
        self.read_options = dict(read_options or {})
        self._written: list[tuple[str, str]] = []      # what clean_up may remove

    def _data_path(self, table: str, version: str) -> str:
        return f"{self.root}/{table}/{version}"

    def _manifest_root(self) -> str:
        return f"{self.root}/_manifests"

    def write_version(self, df: DataFrame, table: str,
                      partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` to a fresh version folder of ``table``; not yet current."""
        version = new_version()
        self._written.append((table, version))
        writer = df.write.mode("errorifexists").format(self.fmt).options(**self.write_options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self._data_path(table, version))
        return version

    def write_versions(self, tables: Mapping[str, DataFrame], parallelism: int = 4,
                       partition_by: Mapping[str, Sequence[str]] | None = None) -> dict[str, str]:
        """Write several tables as fresh versions, submitting the Spark jobs
        concurrently so small tables fill task slots a large one leaves idle.
        Nothing becomes current; a failure propagates after all writes end."""
        names = list(tables)
        if parallelism <= 1 or len(names) <= 1:
            return {n: self.write_version(tables[n], n, (partition_by or {}).get(n, ()))
                    for n in names}
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            futures = {n: pool.submit(self.write_version, tables[n], n,
                                      (partition_by or {}).get(n, ())) for n in names}
            return {n: futures[n].result() for n in names}

    def switch(self, versions: Mapping[str, str]) -> None:
        """Make the given table versions current, all in one manifest.

        Each manifest lists every current table, so readers need only the
        newest one.  A store has a single writer at a time.
        """
        current = {**self.current_versions(), **versions}
        rows = sorted(current.items())
        manifest = new_version()
        (self.spark.createDataFrame(rows, "table_name string, version string")
         .coalesce(1)
         .write.mode("errorifexists")
         .json(f"{self._manifest_root()}/m={manifest}"))

    def publish(self, tables: Mapping[str, DataFrame],
                partition_by: Mapping[str, Sequence[str]] | None = None) -> dict[str, str]:
        """Write all tables, then switch them together; returns the versions."""
        versions = self.write_versions(tables, partition_by=partition_by)
        self.switch(versions)
        return versions

    def publish_one(self, df: DataFrame, table: str,
                    partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace one table and return its new contents, read back."""
        version = self.write_version(df, table, partition_by)
        self.switch({table: version})
        return self.read_version(table, version)

    def current_versions(self) -> dict[str, str]:
        """Current version of every published table, from the newest manifest."""
        try:
            listing = (self.spark.read.format("binaryFile").option("pathGlobFilter", "*.json")
                       .load(self._manifest_root()).select("m"))
            newest = listing.agg(F.max("m")).first()[0]
        except AnalysisException:
            return {}
        if newest is None:
            return {}
        manifest = self.spark.read.schema("table_name string, version string") \
            .json(f"{self._manifest_root()}/m={newest}")
        return {row["table_name"]: row["version"] for row in manifest.collect()}

    def current_version(self, table: str) -> str | None:
        return self.current_versions().get(table)

    def read_version(self, table: str, version: str, schema=None) -> DataFrame:
        reader = self.spark.read.format(self.fmt).options(**self.read_options)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self._data_path(table, version))

    def read(self, table: str, schema=None) -> DataFrame:
        """Current contents of ``table``; fails if it was never published."""
        version = self.current_version(table)
        if version is None:
            raise KeyError(f"table {table!r} has not been published in {self.root}")
        return self.read_version(table, version, schema)

    def exists(self, table: str) -> bool:
        return self.current_version(table) is not None

    def append_version(self, df: DataFrame, table: str, most: int = 64) -> str:
        """A version of ``table`` that adds ``df`` to the current rows; not yet current.

        Only ``df`` is written: the version names the folders of all its rows.
        Beyond ``most`` folders they are written anew as one.
        """
        current = self.current_version(table)
        if current is None:
            return self.write_version(df, table)
        folders = current.strip("{}").split(",")
        if len(folders) >= most:
            return self.write_version(self.read(table).unionByName(df), table)
        return "{" + ",".join([*folders, self.write_version(df, table)]) + "}"

    def intermediate(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written once and read back; the next ``clean_up`` removes it."""
        return self.read_version(f"_{name}", self.write_version(df, f"_{name}"))

    def versions(self, keep: int) -> dict[str, list[str]]:
        """The last ``keep`` versions of every published table, newest first."""
        if not self.current_versions():
            return {}
        manifests = self.spark.read.schema("table_name string, version string, m string") \
            .json(self._manifest_root())
        newest = Window.partitionBy("table_name").orderBy(F.desc("last"))
        rows = manifests.groupBy("table_name", "version").agg(F.max("m").alias("last")).withColumn(
            "age", F.row_number().over(newest)).where(F.col("age") <= keep).orderBy("table_name", "age")
        found: dict[str, list[str]] = {}
        for row in rows.collect():
            found.setdefault(row["table_name"], []).append(row["version"])
        return found

    def clean_up(self, keep: int = 2) -> int:
        """Remove what this store object wrote and no reader needs; returns how many folders.

        The last ``keep`` versions of each table stay, with every folder they name, so a
        table that grows by appending loses nothing.  Older versions, intermediates and
        versions that a broken run never published go.  Call it between runs.
        """
        if keep < 1:
            raise ValueError("the current version has to stay")
        needed = {(table.split("/")[0], folder) for table, versions in self.versions(keep).items()
                  for version in versions for folder in version.strip("{}").split(",")}
        gone = [written for written in self._written if written not in needed]
        for table, version in gone:
            path, files = self._hadoop_path(self._data_path(table, version))
            files.delete(path, True)
        self._written = [written for written in self._written if written in needed]
        return len(gone)

    def stored_bytes(self, table: str) -> int:
        """Storage that a table takes, all versions and leftovers together."""
        path, files = self._hadoop_path(f"{self.root}/{table}")
        return files.getContentSummary(path).getLength()

    def _hadoop_path(self, folder: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def publish_views(self, database: str, tables: Mapping[str, Sequence[str]]) -> list[str]:
        """Publish tables to analysts as views of the catalog's ``database``.

        ``tables`` maps the name of each view to the stored tables whose rows it
        holds.  Each view is replaced in one step, so queries never miss it.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{self.root}/_catalog'")
        current = self.current_versions()
        for view, stored in tables.items():
            rows = " UNION ALL ".join(
                f"SELECT * FROM {self.fmt}.`{self._data_path(t, current[t])}`" for t in stored)
            self.spark.sql(f"CREATE OR REPLACE VIEW {database}.{view} AS {rows}")
        return [f"{database}.{view}" for view in tables]

    def register_views(self, prefix: str = "") -> list[str]:
        """Expose every current table as a temporary view for ``spark.sql``."""
        names = []
        for table, version in sorted(self.current_versions().items()):
            self.read_version(table, version).createOrReplaceTempView(prefix + table)
            names.append(prefix + table)
        return names


def warehouse_root(spark: SparkSession, source_dir: str) -> str:
    """The folder of the warehouse that belongs to a source folder, in the shared work
    folder; all jobs over the same sources publish there."""
    source = source_dir.rstrip("/")
    digest = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/warehouses/{digest}"


def materialize(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Write ``df`` once as Parquet in the shared work folder and read it back.

    This cuts lineage like a checkpoint, but computes the input only once and
    keeps it columnar, so later reads prune columns and push filters down.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/materialized/{name}-{new_version()}"
    df.write.mode("errorifexists").options(**PARQUET_OPTIONS).parquet(path)
    return spark.read.parquet(path)
