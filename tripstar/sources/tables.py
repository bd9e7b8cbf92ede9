"""Reading the raw tables of a landing folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstar.schemas import SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    """Location of one raw table: ``<source_dir>/<name>.parquet``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet table with its declared schema (never inferred)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_calendar_seed(spark: SparkSession, path: str) -> DataFrame:
    """A calendar seed CSV (``date_id,date_actual`` with a header), typed."""
    return (spark.read.schema(SCHEMAS["calendar_days"])
            .option("header", "true").option("mode", "FAILFAST").option("dateFormat", "yyyy-MM-dd")
            .csv(path))


def register_views(tables: dict[str, DataFrame], prefix: str = "") -> list[str]:
    """Expose tables unchanged under stable names for ``spark.sql``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(prefix + name)
    return [prefix + name for name in tables]


class Sources:
    """Lazy access to the raw tables of one landing folder by name."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self[name]
        raise AttributeError(name)
