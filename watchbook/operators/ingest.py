"""Parsing raw daily files into rows, in strict or lenient mode.

Both modes skip the header without validating it and map fields to columns by position. Each file is
validated and exploded in the task that reads it, so loading needs no shuffle. Large files are
validated in chunks, and :func:`build_load_log` aggregates the results per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    exists,
    expr,
    get,
    posexplode,
    posexplode_outer,
    size,
    transform,
    when,
)

from watchbook.functions import csv_text
from watchbook.functions.dates import parse_iso_date
from watchbook.functions.feed_records import (
    map_fields_to_columns,
    date_positions,
    expected_header,
    expected_width,
    passes_fast_validation,
)
from watchbook.operators.audit import (
    with_chunk_columns,
    select_readable_files,
    select_feed_files,
    is_chunked,
)
from watchbook.operators.feeds import decode_rows
from watchbook.operators.frames import filter_without_pushdown
from watchbook.schema import FEED_FILE_KEY, FEEDS, KEY, ROW_COLUMNS, is_date_column

RECORD_COLUMNS = (*FEED_FILE_KEY, "record_no", "file_date", *ROW_COLUMNS)
REJECTION_COLUMNS = (*FEED_FILE_KEY, "reason", "record_no", "column_name", "bad_value")
_FILE_METADATA_COLUMNS = ("piece", "file_size", "modified_at")

REJECTION_MESSAGE = """
    concat_ws(' ', concat(feed, '/', file_name), 'is rejected:', reason,
              concat('in record ', record_no), concat('(', column_name, ': ', bad_value, ')'))
"""

# File-level errors have a null record_no, so they sort first.
_FIRST_ERROR = """
    min(if(reason IS NULL, NULL, struct(record_no, reason, column_name, bad_value))) AS fault
"""


def _is_bad_date(value: Column) -> Column:
    return (value != "") & parse_iso_date(value).isNull()


def parse_files(files: DataFrame) -> DataFrame:
    """Return one row per feed file, with its data ``records`` and rejection ``reason``, if any.

    The whole file is rejected for an invalid name, unreadable content, or a record with the wrong
    field count or a malformed date. ``record_no``, ``column_name`` and ``bad_value`` describe the
    first invalid record.
    """
    text = col("text")
    width = col("width")
    positions = col("date_positions")

    def is_invalid_record(values: Column) -> Column:
        has_bad_date = exists(positions, lambda pos: _is_bad_date(get(values, pos)))
        return (size(values) != width) | has_bad_date

    error_flags = transform(
        transform("records", csv_text.field_values), is_invalid_record
    )
    first_error = when(passes_fast_validation(text), 0).otherwise(
        array_position(error_flags, True)
    )
    bad_date_positions = F.filter(
        positions, lambda pos: _is_bad_date(get("faulty", pos))
    )
    return (
        select_feed_files(with_chunk_columns(files))
        .withColumns(
            {
                "lines": csv_text.split_records(text),
                "width": expected_width(),
                "date_positions": date_positions(),
                "names": expected_header(),
            }
        )
        .selectExpr("*", "slice(lines, 2, size(lines)) AS records")
        .withColumn("first_fault", first_error)
        .withColumn(
            "faulty", csv_text.field_values(expr("get(records, int(first_fault) - 1)"))
        )
        .withColumn(
            "bad_position", when(size("faulty") == width, get(bad_date_positions, 0))
        )
        .selectExpr(
            *FEED_FILE_KEY,
            "file_date",
            *_FILE_METADATA_COLUMNS,
            "file_md5 AS md5",
            "records_before",
            "content",
            "records",
            """CASE WHEN fault IS NOT NULL THEN fault
                    WHEN bad_position IS NOT NULL THEN 'bad_date'
                    WHEN first_fault > 0 THEN 'wrong_width' END AS reason""",
            "records_before + nullif(first_fault, 0) AS record_no",
            "get(names, bad_position) AS column_name",
            "get(faulty, bad_position) AS bad_value",
        )
    )


def find_rejected_files(files: DataFrame) -> DataFrame:
    """Return files that fail strict validation, with the first error and its location."""
    rejected = filter_without_pushdown(
        parse_files(files), "reason IS NOT NULL", *REJECTION_COLUMNS
    )
    return get_first_rejections(rejected) if is_chunked(files) else rejected


def get_first_rejections(rejected: DataFrame) -> DataFrame:
    """Reduce chunk-level rejections to the first rejection per file."""
    first_errors = rejected.groupBy(*FEED_FILE_KEY).agg(expr(_FIRST_ERROR))
    return first_errors.select(*FEED_FILE_KEY, "fault.*").select(*REJECTION_COLUMNS)


def _with_text_fields(records: DataFrame) -> DataFrame:
    """Split the ``record`` column into ``fields`` and map them to the row columns."""
    fields = csv_text.field_values(col("record"))
    return records.withColumn("fields", fields).withColumns(
        map_fields_to_columns(col("fields"))
    )


def _with_typed_fields(checked: DataFrame) -> DataFrame:
    date_casts = {
        name: expr(f"date({name})") for name in ROW_COLUMNS if is_date_column(name)
    }
    return _with_text_fields(checked).withColumns(date_casts).drop("record", "fields")


def parse_rows_strict(files: DataFrame) -> DataFrame:
    """Parse files into typed records, failing the job if any file is rejected."""
    records_expr = f"if(reason IS NULL, records, raise_error({REJECTION_MESSAGE}))"
    return (
        parse_files(files)
        .selectExpr(
            *FEED_FILE_KEY,
            "file_date",
            "records_before",
            f"posexplode({records_expr}) AS (position, record)",
        )
        .selectExpr("*", "records_before + position + 1 AS record_no")
        .transform(_with_typed_fields)
        .select(*RECORD_COLUMNS)
    )


def parse_valid_rows(files: DataFrame) -> DataFrame:
    """Return typed records that pass row-level validation, even if their file would be rejected."""
    explode_records = posexplode(csv_text.split_records(col("text"))).alias(
        "record_no", "record"
    )
    records = select_readable_files(files).select(
        "lake_id", "feed", "file_date", explode_records
    )
    return filter_without_pushdown(
        decode_rows(_with_text_fields(records), strict=False).withColumn(
            "width", expected_width()
        ),
        "record_no > 0 AND size(fields) = width AND NOT has_bad_date",
        "lake_id",
        "feed",
        "file_date",
        *ROW_COLUMNS,
    )


def parse_rows_with_load_log(files: DataFrame) -> DataFrame:
    """Return typed records from accepted files and a load log entry per file, in a single pass.

    ``section`` is the feed name for records, and ``accepted`` or ``rejected`` for log entries. Log
    entries include the file's ``md5`` and ``n_rows``, plus the reason and raw content if it is
    rejected. Chunked files get one entry per chunk, without content. Rows from an accepted chunk
    are valid only if :func:`build_load_log` accepts the whole file.
    """
    log_and_records = "if(reason IS NULL, array_prepend(records, NULL), array(NULL))"
    log_columns = ("md5", "n_rows", *_FILE_METADATA_COLUMNS)
    return (
        parse_files(files)
        .selectExpr(
            "* EXCEPT (content)",
            "if(reason IS NULL, size(records), 0L) AS n_rows",
            f"if(reason IS NULL OR {is_chunked(files)}, NULL, content) AS content",
        )
        .selectExpr(
            "* EXCEPT (records)", f"posexplode({log_and_records}) AS (position, record)"
        )
        .selectExpr(
            f"* EXCEPT (record_no, records_before, position, {', '.join(log_columns)})",
            "if(position > 0, records_before + position, record_no) AS record_no",
            *[f"if(position > 0, NULL, {name}) AS {name}" for name in log_columns],
            "if(position > 0, feed, if(reason IS NULL, 'accepted', 'rejected')) AS section",
        )
        .transform(_with_typed_fields)
    )


def build_load_log(parsed: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate load log entries by file and ``group_columns``.

    ``n_parsed`` counts the parsed rows even if the file is rejected.
    """
    return (
        parsed.filter(f"section NOT IN {FEEDS}")
        .groupBy(*FEED_FILE_KEY, *group_columns)
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("file_date", "md5", "file_size", "modified_at")
            ],
            expr("bool_or(section = 'removed') AS is_removed"),
            expr("sum(n_rows) AS n_parsed"),
            expr(_FIRST_ERROR),
        )
        .selectExpr(
            "* EXCEPT (fault)", "if(fault IS NULL, n_parsed, 0) AS n_rows", "fault.*"
        )
    )


def compute_load_totals(load_log: DataFrame) -> DataFrame:
    """Compute file counts, row counts and the latest accepted file date per lake and feed."""
    return load_log.groupBy("lake_id", "feed").agg(
        expr("count_if(reason IS NULL) AS n_accepted"),
        expr("count(reason) AS n_rejected"),
        expr("sum(n_rows) AS n_rows"),
        expr("max(if(reason IS NULL, file_date, NULL)) AS last_file_date"),
    )


def _split_raw_lines(feed_files: DataFrame) -> DataFrame:
    """Split each line on commas, ignoring quotes. A file without text yields one row, line 0."""
    return (
        feed_files.select(
            *FEED_FILE_KEY,
            "file_date",
            "fault",
            expected_width().alias("width"),
            posexplode_outer(csv_text.split_lines(col("text"))).alias(
                "position", "line"
            ),
        )
        .selectExpr(
            "*", "coalesce(position + 1L, 0) AS line_no", "split(line, ',') AS fields"
        )
        .withColumns(map_fields_to_columns(col("fields")))
    )


def parse_text_rows_lenient(files: DataFrame) -> DataFrame:
    """Parse readable files into string columns, skipping short lines and ignoring extra fields."""
    return (
        _split_raw_lines(select_readable_files(files))
        .filter("line_no > 1 AND size(fields) >= width")
        .select(*FEED_FILE_KEY, "line_no", "file_date", *ROW_COLUMNS)
    )


def parse_typed_rows_lenient(feed_files: DataFrame) -> DataFrame:
    """Parse feed files into typed rows in lenient mode, flagging skipped files and lines.

    ``skipped`` is null for a valid row, ``file`` for an undated or unreadable file, and ``line``
    for a line with too few fields, a null key or a malformed date.
    """
    skipped_expr = f"""
        CASE WHEN fault IS NOT NULL THEN 'file'
             WHEN size(fields) < width OR {KEY} IS NULL OR has_bad_date THEN 'line' END AS skipped
    """
    lines = _split_raw_lines(feed_files).filter("line_no != 1")
    return decode_rows(lines, strict=False).selectExpr(
        *FEED_FILE_KEY, "file_date", *ROW_COLUMNS, skipped_expr
    )
