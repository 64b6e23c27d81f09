"""Versioned Parquet output tables that support safe retries after a job restart.

Every write creates a *version* (``edition`` on disk): a new folder of Parquet files, committed by a
marker file. Readers never see partial writes, replayed micro-batches are detected by version
number, and a table can be overwritten from its own rows. This module never deletes a version.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from watchbook.sources import storage

_MARKER = re.compile(
    r"_(?P<name>(?P<number>[0-9]{12})-(?P<kind>full|added)-[0-9a-f]+)\.json"
)

# Compact an upserted table once readers would have to merge this many versions.
_EDITIONS_PER_REWRITE = 32


class _TableVersion(NamedTuple):
    number: int
    kind: str
    name: str


class StoredTable:
    """A single-writer output table. Upserts require a ``key`` whose columns are never null.

    The key and partition columns are stored with the table, so a reader needs only its path.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = storage.qualify_path(spark, path)
        versions = self._editions()
        metadata = self._description(versions[-1]) if versions else {}
        self.key = tuple(key or metadata.get("key", ()))
        self.partition_by = tuple(partition_by or metadata.get("partition_by", ()))

    def exists(self) -> bool:
        """Return whether the table has any committed versions."""
        return bool(self._editions())

    def last_number(self) -> int | None:
        """Return the latest version number, or ``None`` if nothing has been written."""
        return max((version.number for version in self._editions()), default=None)

    def folders(self) -> list[str]:
        """Return the version folders in the current snapshot, oldest first."""
        return [self._folder(version) for version in self._live()]

    def replace(self, rows: DataFrame, number: int | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored."""
        return self._write(rows, "full", number)

    def append(self, rows: DataFrame, number: int | None = None) -> DataFrame:
        """Append ``rows`` unless ``number`` was already appended; return that version's rows."""
        return self._write(rows, "added", number)

    def upsert(self, rows: DataFrame, number: int | None = None) -> DataFrame:
        """Like :meth:`append`, but ``rows`` replace existing rows with the same key."""
        if not self.key:
            raise ValueError(f"{self.path} needs a key to be upserted")
        if number != self.last_number():
            self.compact(if_many=True)
        return self.append(rows, number)

    def compact(self, if_many: bool = False) -> None:
        """Rewrite the table as a single version, so readers avoid scanning many small ones."""
        if len(self._live()) >= (_EDITIONS_PER_REWRITE if if_many else 2):
            self.replace(self.read(), self.last_number())

    def superseded(self) -> list[str]:
        """Return the folders no longer needed for reads or for replaying the last write."""
        last_number = self.last_number()
        retained = {*self._live(), *self._live(before=last_number)}
        return [
            self._folder(v)
            for v in self._editions()
            if v.number != last_number and v not in retained
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        snapshot_df = self.read_before(None)
        if snapshot_df is None:
            raise FileNotFoundError(f"nothing was written to {self.path}")
        return snapshot_df

    def read_before(self, number: int | None) -> DataFrame | None:
        """Read the snapshot before version ``number``, or return ``None`` if there is none."""
        versions = self._live(number)
        if not versions:
            return None
        if not self.key or len(versions) == 1:
            return self._load(versions).drop("edition")
        # The base version holds most rows; an anti join avoids shuffling it when updates are small.
        base_df = self._load(versions[:1])
        updates_df = self._load(versions[1:])
        unchanged_df = base_df.join(updates_df, list(self.key), "left_anti")
        if len(versions) > 2:
            row_number = F.row_number().over(
                Window.partitionBy(*self.key).orderBy(desc("edition"))
            )
            updates_df = (
                updates_df.withColumn("_age", row_number)
                .filter("_age = 1")
                .drop("_age")
            )
        return updates_df.unionByName(unchanged_df).drop("edition")

    def _editions(self) -> list[_TableVersion]:
        markers = filter(None, map(_MARKER.fullmatch, storage.list_folder(self.path)))
        return sorted(
            _TableVersion(int(m["number"]), m["kind"], m["name"]) for m in markers
        )

    def _live(self, before: int | None = None) -> list[_TableVersion]:
        versions = [v for v in self._editions() if before is None or v.number < before]
        start = max((i for i, v in enumerate(versions) if v.kind == "full"), default=0)
        return versions[start:]

    def _folder(self, version: _TableVersion) -> str:
        return f"{self.path}/edition={version.name}"

    def _marker(self, version: _TableVersion) -> str:
        return f"{self.path}/_{version.name}.json"

    def _write(self, rows: DataFrame, kind: str, number: int | None) -> DataFrame:
        versions = self._editions()
        if number is None:
            number = versions[-1].number + 1 if versions else 0
        version = next(
            (v for v in versions if (v.number, v.kind) == (number, kind)), None
        )
        if version is None:
            version = _TableVersion(
                number, kind, f"{number:012d}-{kind}-{uuid.uuid4().hex[:12]}"
            )
            rows.write.partitionBy(*self.partition_by).parquet(self._folder(version))
            with storage.create_file(self._marker(version)) as marker:
                layout = {"key": self.key, "partition_by": self.partition_by}
                marker.write(
                    json.dumps({"schema": rows.schema.jsonValue(), **layout}).encode()
                )
        return self._load([version]).drop("edition")

    def _description(self, version: _TableVersion) -> dict:
        with storage.open_file(self._marker(version)) as marker:
            return json.loads(marker.read())

    def _load(self, versions: list[_TableVersion]) -> DataFrame:
        schema = StructType.fromJson(self._description(versions[-1])["schema"])
        schema.add("edition", "string")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, versions)).selectExpr(*schema.names)
