"""Streaming ingest of landed files into deduplicated staging tables.

A landing folder receives files over time, with re-delivered rows inside and
across files.  The stream drops repeats with Spark's stateful
``dropDuplicates`` on the source key (rows equal in their key are copies), so
a copy arriving in a later micro-batch is still dropped.  Progress and the
seen keys live in the checkpoint folder; the Parquet file sink commits each
batch through its own log, so a restart after a stop resumes from saved
progress with nothing lost and nothing written twice.

For very large key sets use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), which keeps state on
local disk of each executor and checkpoints it incrementally.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def single_file_stream_path(path: str) -> str:
    """Stream source path for one file: a glob over its folder matching it."""
    folder, _, name = path.rstrip("/").rpartition("/")
    return f"{folder}/{{{name}}}"


def read_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def ingest_deduplicated(stream: DataFrame, key: Sequence[str], target: str,
                        checkpoint: str, available_now: bool = True,
                        partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Append each distinct row of ``stream`` once to the Parquet folder ``target``."""
    writer = (stream.dropDuplicates(list(key)).writeStream
              .format("parquet")
              .option("path", target)
              .option("checkpointLocation", checkpoint)
              .outputMode("append"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def foreach_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                  checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run ``handler(batch, batch_id)`` per micro-batch with saved progress.

    A batch may be replayed after a failure with the same id and rows, so
    handlers write only batch-id-keyed outputs.
    """
    writer = (stream.writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
