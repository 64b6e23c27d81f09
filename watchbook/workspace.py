"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import atexit
import hashlib
import logging
import tempfile
import uuid
from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from watchbook.sources import storage

log = logging.getLogger(__name__)


def _get_workspace_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = f"file://{tempfile.mkdtemp(prefix='watchbook-')}"
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def _generate_folder_uri(spark: SparkSession, prefix: str) -> str:
    return storage.join(
        storage.qualify_path(spark, _get_workspace_root(spark)),
        f"{prefix}-{uuid.uuid4().hex}",
    )


def new_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique workspace folder URI for output with no explicit destination."""
    folder = _generate_folder_uri(spark, prefix)
    log.info("writing to %s", folder)
    return folder


def get_cache_folder(spark: SparkSession, prefix: str, cache_key: str) -> str:
    """Return a deterministic folder URI for ``cache_key``, so later runs can reuse the cache."""
    name = f"{prefix}-{hashlib.sha256(cache_key.encode()).hexdigest()[:32]}"
    return storage.join(storage.qualify_path(spark, _get_workspace_root(spark)), name)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint that survives executor loss."""
    _get_workspace_root(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back.

    Prefer this to :func:`materialize` for large results where each reader needs only a subset.
    The table is stored in a dedicated folder, which is deleted when this process exits.
    """
    spark = rows.sparkSession
    scratch_folder = _generate_folder_uri(spark, "scratch")
    rows.write.partitionBy(*partition_by).parquet(scratch_folder)

    @atexit.register
    def delete_scratch_folder() -> None:
        filesystem, path = storage.resolve_uri(scratch_folder)
        with suppress(OSError):
            filesystem.delete_dir(path)

    return spark.read.schema(rows.schema).parquet(scratch_folder).select(*rows.columns)
