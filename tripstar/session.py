"""Spark session settings and the shared work folder.

The warehouse is a batch job over large tables, so the session is tuned for
adaptive execution: AQE coalesces small shuffle partitions, splits skewed
join partitions (one corporate customer holds a tenth of all bookings) and
turns sort-merge joins into broadcast joins when a side proves small at run
time.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on.  Shuffle partition count and memory are left
# to the cluster; AQE adjusts partition sizes at run time.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming deduplication keeps every seen key; RocksDB keeps that state
    # on executor disks instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "tripstar",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the warehouse settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, published tables and stream progress.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh folder of its own, which is then set as
    the checkpoint folder so ``DataFrame.checkpoint`` works too.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        _ensure_checkpoint_dir(spark, configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="tripstar-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    _ensure_checkpoint_dir(spark, folder)
    return folder


def _ensure_checkpoint_dir(spark: SparkSession, folder: str) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(folder, "rdd-checkpoints"))
