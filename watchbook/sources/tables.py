"""Read the register's Parquet tables with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from watchbook.schema import (
    FEEDS,
    FILE_PATH_COLUMNS,
    ROW_COLUMNS,
    build_schema_ddl,
    table_columns,
)
from watchbook.sources import storage

FILES_SCHEMA = "lake_id bigint, folder string, file_name string, modified_at timestamp_ntz, content binary"

SCHEMAS = {
    **{feed: build_schema_ddl(table_columns(feed)) for feed in FEEDS},
    "reissued_rows": build_schema_ddl(("feed", "file_date", *ROW_COLUMNS)),
    "admissions": (
        "admission_id bigint, cle_bdf string, type_incident string, date_incident date,"
        " received_at timestamp_ntz"
    ),
    "lookup_requests": (
        "request_id bigint, cle_bdf string, date_consultation date, received_at timestamp_ntz"
    ),
    "candidates": "candidate_id bigint, cle_bdf string, date_candidature date",
    "lake_files": FILES_SCHEMA,
    "lake_folders": "lake_id bigint, folder string",
    "published_files": FILES_SCHEMA,
}

# Spark's minimum input split size.
_SPLIT_BYTES = 4 * 2**20


class Tables:
    """Reader for a folder of tables, each stored as a ``<name>.parquet`` file or folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def feeds(self) -> dict[str, DataFrame]:
        """Return the three feed DataFrames, keyed by name."""
        return {feed: self[feed] for feed in FEEDS}

    def to_parse(self, name: str) -> DataFrame:
        """Read a table of raw files for parsing, which costs far more than scanning.

        A table too small to provide one input split per core is repartitioned across all cores.
        """
        cores = self.spark.sparkContext.defaultParallelism
        if (
            storage.get_size_bytes(storage.qualify_path(self.spark, self._path(name)))
            > cores * _SPLIT_BYTES
        ):
            return self[name]
        return self[name].repartition(cores, *FILE_PATH_COLUMNS)

    def stream(self, name: str, bytes_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream, oldest files first.

        Without a limit, a micro-batch reads all available files, so backlog order does not matter.
        """
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
        if storage.is_folder(storage.qualify_path(self.spark, self._path(name))):
            return reader.parquet(self._path(name))
        # File streams require a folder or a glob, so match a single file with a glob.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def require(self, *names: str) -> None:
        """Validate that the tables exist with their declared columns, raising all errors at once.

        Reading with an explicit schema would otherwise silently fill missing columns with nulls.
        """
        errors = []
        for name in names:
            if not storage.exists(storage.qualify_path(self.spark, self._path(name))):
                errors.append(f"{name} is absent")
                continue
            actual_types = {
                f.name: f.dataType
                for f in self.spark.read.parquet(self._path(name)).schema
            }
            errors += [
                f"{name} lacks {field.name} {field.dataType.simpleString()}"
                for field in StructType.fromDDL(SCHEMAS[name])
                if actual_types.get(field.name) != field.dataType
            ]
        if errors:
            raise ValueError(f"unusable tables in {self.folder}: {'; '.join(errors)}")
