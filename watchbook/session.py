"""Spark session setup for standalone jobs. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression doubles query planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs add no artifacts, and isolation sends every class lookup of generated code over RPC.
    "spark.sql.artifact.isolation.enabled": "false",
    # Keep generated code cached: jobs have many stages, and streams rerun them every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Delete intermediate checkpoints from the workspace once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Use RocksDB because per-client streaming state outgrows the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("watchbook").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
