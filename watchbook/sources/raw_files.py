"""Load lake directories as DataFrames of raw files, including hidden and zero-byte files.

Folders are listed on the executors, so a *listing* can be filtered or joined before any file is
read.

Files of any size can be read in record-aligned *chunks*. Each chunk is a row with the original file
name and a zero-based ``piece`` index. Chunks after the first start with a blank line in place of
the header, and ``records_before`` and ``bytes_before`` convert chunk offsets to file offsets. The
last chunk carries ``file_md5``. Operators aggregate a file's chunks before validating it.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from watchbook.operators.frames import from_tuples, union_all
from watchbook.schema import FEEDS, FILE_PATH_COLUMNS, IS_FEED_FILE
from watchbook.sources import file_tasks, storage
from watchbook.workspace import materialize

# Target input size per parsing task. Affects speed and memory usage, but not results.
BYTES_PER_TASK = 64 * 2**20

_LISTING = (
    "lake_id bigint, folder string, file_name string, modified_at timestamp_ntz,"
    " file_size bigint, uri string"
)
_PIECE = "piece int, records_before bigint, bytes_before bigint, file_md5 string, content binary"


class Lakes(NamedTuple):
    """The files and folders of one or more lakes, including empty folders."""

    files: DataFrame
    folders: DataFrame


def list_lakes(
    spark: SparkSession,
    roots: Sequence[str] | Mapping[int, str],
    only: Collection[str] | None = None,
) -> Lakes:
    """List file metadata under each root, limited to the subfolders in ``only`` if given.

    A root's key or index is its ``lake_id``. A missing root is treated as an empty lake.
    """
    indexed_roots = roots.items() if isinstance(roots, Mapping) else enumerate(roots)
    qualified_roots = (
        (lake_id, storage.qualify_path(spark, root)) for lake_id, root in indexed_roots
    )
    lakes = from_tuples(spark, qualified_roots, "lake_id bigint, root string")
    entries = materialize(
        lakes.mapInArrow(partial(file_tasks.list_entries, only=only), _LISTING)
    )
    folders = entries.filter("file_name IS NULL").select("lake_id", "folder")
    return Lakes(entries.filter("file_name IS NOT NULL"), folders)


def _repartition_by_size(listing: DataFrame) -> tuple[DataFrame, int]:
    """Return the listing repartitioned by total size, and a partition count for its large files."""
    cores = listing.sparkSession.sparkContext.defaultParallelism
    n_files, n_tasks, n_chunk_partitions = listing.selectExpr(
        "count(*)",
        f"sum(file_size) DIV {BYTES_PER_TASK}",
        f"sum(file_size DIV {BYTES_PER_TASK})",
    ).first()
    n_tasks = max(min(n_files, max(n_tasks or 0, cores)), 1)
    return listing.repartition(n_tasks, "uri"), n_chunk_partitions or 0


def read_file_chunks(
    listing: DataFrame,
    boundary: file_tasks.BoundaryFinder | None = file_tasks.whole_records,
) -> DataFrame:
    """Read the listed files in chunks, with null ``content`` where a read failed.

    Each file is streamed by a single task so its checksum can be computed. Chunks of large files
    are then repartitioned, since parsing costs far more than reading.
    """
    chunk_bytes = min(BYTES_PER_TASK, file_tasks.CHUNK_BYTES)
    read_chunks = partial(
        file_tasks.read_pieces, piece_bytes=chunk_bytes, boundary=boundary
    )
    partitioned_df, n_chunk_partitions = _repartition_by_size(
        listing.select(*FILE_PATH_COLUMNS, "modified_at", "file_size", "uri")
    )
    small_files, large_files = (
        partitioned_df.filter(f"file_size {op} {BYTES_PER_TASK}").mapInArrow(
            read_chunks, f"{_LISTING}, {_PIECE}"
        )
        for op in ("<", ">=")
    )
    return (
        small_files.union(large_files.repartition(n_chunk_partitions, "uri", "piece"))
        if n_chunk_partitions
        else small_files
    )


def read_whole_files(listing: DataFrame) -> DataFrame:
    """Read the listed files with the ``lake_files`` schema. Fails at about 2 GiB per file."""
    return read_file_chunks(listing, boundary=None).select(
        *FILE_PATH_COLUMNS, "modified_at", "content"
    )


def read_lakes(spark: SparkSession, roots: Sequence[str]) -> Lakes:
    """Read lakes with the schemas of the ``lake_files`` and ``lake_folders`` tables."""
    listing, folders = list_lakes(spark, roots)
    return Lakes(read_whole_files(listing), folders)


def read_feed_files(spark: SparkSession, roots: Sequence[str]) -> Lakes:
    """Read each lake's feed files in chunks and return them with the feed folders."""
    listing, folders = list_lakes(spark, roots, FEEDS)
    return Lakes(read_file_chunks(listing.filter(IS_FEED_FILE)), folders)


def copy_files(listing: DataFrame, destination: str) -> DataFrame:
    """Return a listing that copies its files when evaluated, adding ``md5`` (null if unreadable)."""
    target = storage.qualify_path(listing.sparkSession, destination)
    copy_partition = partial(file_tasks.copy_files, destination=target)
    return _repartition_by_size(listing)[0].mapInArrow(
        copy_partition, f"{listing.schema.toDDL()}, md5 string"
    )


def save_lake(lake: Lakes, root: str) -> None:
    """Write one lake's readable files and its folders under ``root``."""
    save_partition = partial(
        file_tasks.save_files, root=storage.qualify_path(lake.files.sparkSession, root)
    )
    entries = union_all([lake.files.filter("content IS NOT NULL"), lake.folders])
    entries = entries.select("folder", "file_name", "content")
    entries.mapInArrow(save_partition, "folder string, file_name string").count()
