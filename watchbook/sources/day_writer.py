"""Write rows to one named CSV file per folder and day, regardless of daily volume.

A day known to fit in one task is shuffled once, then sorted and written by that task. Other days
are sorted and concatenated into blocks in parallel, and a single task streams the blocks to each
file. Both paths produce identical bytes, and a file gets its final name only once it is complete.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    lit,
    shiftright,
    unix_date,
    xxhash64,
)

from watchbook.functions.csv_text import RECORD_END
from watchbook.functions.feed_records import encode_csv_record
from watchbook.operators.frames import from_tuples, union_all
from watchbook.operators.skew import get_task_count
from watchbook.schema import STATUS_HEADER, csv_headers
from watchbook.sources import file_tasks, storage
from watchbook.workspace import materialize

_FILE = ("file_date", "folder")
_BLOCKS = "folder string, file_date date, slice long, position long, n_rows long, block binary"
_REPORTS = "folder string, file_date date, n_rows long, size_bytes long"

# Below this row count, a separate task is not worth the overhead.
_LEAST_SHARE = 50_000


def _assign_days_to_tasks(
    day_sizes: Mapping[date, int], n_tasks: int
) -> dict[date, int]:
    """Bin-pack days into tasks, skipping any day that is too large for a single task.

    Each task is capped at an even share of the rows or ``_LEAST_SHARE``, whichever is larger.
    """
    max_task_rows = max(sum(day_sizes.values()) // n_tasks, _LEAST_SHARE)
    task_by_day, task_id, task_rows = {}, 0, 0
    for day, n_rows in sorted(day_sizes.items()):
        if n_rows > max_task_rows:
            continue
        if task_rows + n_rows > max_task_rows:
            task_id, task_rows = task_id + 1, 0
        task_by_day[day] = task_id
        task_rows += n_rows
    return task_by_day


def _write_whole_days(
    lines: DataFrame,
    files: DataFrame | None,
    write: Callable,
    task_by_day: Mapping[date, int],
) -> DataFrame:
    # One row per calendar day, so the broadcast does not grow with the data.
    assignments = broadcast(
        from_tuples(lines.sparkSession, task_by_day.items(), "file_date date, task int")
    )
    round_robin_id = unix_date("file_date")
    return (
        union_all([lines, files])
        .join(assignments, "file_date", "left")
        .repartitionById(
            max(task_by_day.values()) + 1, coalesce("task", round_robin_id)
        )
        .drop("task")
        .withColumn("rank", xxhash64("line"))
        .sortWithinPartitions(*_FILE, "rank", "line")
        .select(*_FILE, "line")
        .mapInArrow(partial(file_tasks.write_lines, write=write), _REPORTS)
    )


def _write_sliced_days(
    lines: DataFrame,
    files: DataFrame | None,
    write: Callable,
    n_tasks: int | None = None,
) -> DataFrame:
    line_hash = xxhash64("line")
    hash_range = shiftright(line_hash, 64 - get_task_count(lines).bit_length())
    # Hashes do not compress, so recompute them after the shuffle instead of shuffling them.
    partition_keys = (*_FILE, hash_range)
    partitioned = (
        lines.repartition(n_tasks, *partition_keys)
        if n_tasks
        else lines.repartition(*partition_keys)
    )
    blocks = (
        partitioned.withColumns({"rank": line_hash, "slice": hash_range})
        .sortWithinPartitions(*_FILE, "rank", "line")
        .select("folder", "file_date", "slice", "line")
        .mapInArrow(file_tasks.join_lines, _BLOCKS)
    )
    return (
        union_all([blocks, files])
        .repartition(*_FILE)
        .sortWithinPartitions(*_FILE, "slice", "position")
        .mapInArrow(write, _REPORTS)
    )


def write_csv_days(
    root: str,
    rows: DataFrame,
    required: DataFrame | None = None,
    status_heading: str = STATUS_HEADER,
    folder: str = "feed",
    day_sizes: Mapping[date, int] | None = None,
) -> DataFrame:
    """Overwrite the file for each feed and day in ``rows`` (a union of feeds) or ``required``.

    ``folder`` is a SQL expression for a row's folder under ``root``, ending in its feed name. Lines
    are sorted by hash, so the same rows produce identical bytes on any cluster. ``day_sizes`` holds
    row counts per day and affects only performance. Returns one row per folder and day with its
    ``n_rows`` and ``size_bytes``.
    """
    folder_col = expr(folder).alias("folder")
    line_col = concat(encode_csv_record(), lit(RECORD_END)).alias("line")
    lines = rows.select(folder_col, "file_date", line_col)
    files = required and required.select(folder_col, "file_date")
    root_uri = storage.qualify_path(rows.sparkSession, root)
    headers = csv_headers(status_heading)
    write = partial(file_tasks.write_day_files, root=root_uri, headers=headers)

    if not day_sizes:
        return materialize(_write_sliced_days(lines, files, write))

    # Use a fixed partition count for large days, or Spark would coalesce slices that compress well.
    n_tasks = get_task_count(rows)
    task_by_day = _assign_days_to_tasks(day_sizes, n_tasks)
    large_days = [day for day in day_sizes if day not in task_by_day]
    if not large_days:
        return materialize(_write_whole_days(lines, files, write, task_by_day))
    if not task_by_day:
        return materialize(_write_sliced_days(lines, files, write, n_tasks))
    is_large = col("file_date").isin(large_days)
    small_day_stats = _write_whole_days(
        lines.filter(~is_large), files and files.filter(~is_large), write, task_by_day
    )
    large_day_stats = _write_sliced_days(
        lines.filter(is_large), files and files.filter(is_large), write, n_tasks
    )
    return materialize(small_day_stats.unionByName(large_day_stats))
