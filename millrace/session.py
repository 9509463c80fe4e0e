"""Spark session setup with defaults tuned for the library's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Read when the session is created.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site per expression slows down the planning of every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A pipeline's streams generate more classes per trigger than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Applied only where neither the cluster nor the caller has set a value.
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Broadcast micro-batch keys up to this size so that merges don't shuffle the target table.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Unlike the legacy INT96 encoding, this one has statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Aggregation state grows with the number of groups, so store it on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The defaults affect only speed and memory use, not results."""
    builder = SparkSession.builder.appName("millrace")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    defaults = dict(_DEFAULT_SETTINGS)
    if is_local(spark):
        # Streams keep one state store per shuffle partition; the default 200 is too many locally.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_table_codec(spark: SparkSession) -> str:
    """Return the configured Parquet codec, or zstd, since Snappy compresses string IDs poorly."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"
