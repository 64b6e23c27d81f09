"""Queries that upload the branch lakes to the remote store, and verify the upload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchbook.jobs.publish import RemoteStore
from watchbook.operators import uploads
from watchbook.sources.tables import Tables
from watchbook.workspace import new_temp_folder


def _open_remote_store(tables: Tables, out: str | None) -> RemoteStore:
    path = out or new_temp_folder(tables.spark, "remote")
    return RemoteStore(tables.spark, path, initial=tables["published_files"])


def publish_lake(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Upload every readable lake file and return the updated remote store manifest."""
    tables = Tables(spark, sf_dir)
    return _open_remote_store(tables, out).upload(tables["lake_files"]).manifest


def gated_publish(
    spark: SparkSession, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Audit and validate every lake, and upload only those that pass both."""
    tables = Tables(spark, sf_dir)
    store = _open_remote_store(tables, out)
    return store.upload_sound_lakes(tables["lake_files"], tables["lake_folders"])


def publish_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the paths that are out of sync between the lakes and the remote store."""
    tables = Tables(spark, sf_dir)
    return uploads.drift(tables["lake_files"], tables["published_files"])
