"""Data quality audits for lakes of raw daily files.

A *files* DataFrame has one row per stored file: ``lake_id``, ``folder``, ``file_name`` and binary
``content`` (null if the read failed). Metrics are computed in the task that reads each file, so
only the metrics are shuffled. :func:`inspect_files` and :func:`file_stats` also accept chunked
files, as produced by :mod:`watchbook.sources.raw_files`.

A file is *readable* if it is a dated CSV feed file with non-empty UTF-8 content, even if it has a
header mismatch or ragged rows. An unreadable file leaves a gap in its feed's date coverage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    expr,
    row_number,
    size,
    transform,
    when,
)

from watchbook.functions import csv_text
from watchbook.functions.dates import calendar_gaps, file_date
from watchbook.functions.feed_records import (
    expected_header,
    expected_width,
    passes_fast_validation,
)
from watchbook.operators.frames import filter_without_pushdown, union_all
from watchbook.operators.skew import top_n_per_group, salted_join
from watchbook.schema import FEED_FILE_KEY, FEEDS, IS_FEED_FILE, STATUS_HEADER
from watchbook.workspace import materialize

FINDING_COLUMNS = ("lake_id", "feed", "kind", "file_name", "file_date", "n")
# The file-level error of an inspected file, or null if there is none.
FILE_ERROR = "coalesce(fault, if(wrong_header IS NULL, NULL, 'header_mismatch'))"

# Report limits: missing days per feed, findings and duplicate groups per lake.
MAX_PREVIEW_DAYS = 20
MAX_REPORTED_PROBLEMS = 200
MAX_REPORTED_GROUPS = 50


def is_chunked(files: DataFrame) -> bool:
    """Return whether a file may span multiple rows of this DataFrame."""
    return "piece" in files.columns


def with_chunk_columns(files: DataFrame) -> DataFrame:
    """Add chunk metadata columns if missing, treating each whole file as a single chunk."""
    if is_chunked(files):
        return files
    return files.selectExpr(
        "*",
        "0 AS piece",
        "0L AS records_before",
        "0L AS bytes_before",
        "md5(content) AS file_md5",
        "bigint(length(content)) AS file_size",
    )


def select_feed_files(files: DataFrame) -> DataFrame:
    """Select CSV files directly inside a feed folder, adding ``feed``, ``file_date`` and ``fault``.

    ``fault`` gives the reason a file is rejected; ``text`` holds the content of a readable file.
    """
    fault_expr = """
        CASE WHEN file_date IS NULL THEN 'bad_name'
             WHEN (length(content) > 0 AND is_valid_utf8(string(content))) IS NOT TRUE
             THEN 'unreadable' END AS fault
    """
    return (
        files.filter(IS_FEED_FILE)
        .withColumnRenamed("folder", "feed")
        .withColumn("file_date", file_date(col("file_name")))
        .selectExpr("*", fault_expr, "bigint(length(content)) AS size_bytes")
        .selectExpr("*", "if(fault IS NULL, string(content), NULL) AS text")
    )


def select_readable_files(files: DataFrame) -> DataFrame:
    """Select the dated feed files with non-empty, valid UTF-8 content."""
    return (
        select_feed_files(files)
        .filter("fault IS NULL")
        .withColumn("text", expr("string(content)"))
    )


def build_file_manifest(
    files: DataFrame, size_expr: str = "length(content)"
) -> DataFrame:
    """List every feed file, readable or not, with its date and size (from SQL ``size_expr``)."""
    return files.filter(IS_FEED_FILE).select(
        "lake_id",
        expr("folder AS feed"),
        "file_name",
        file_date(col("file_name")).alias("file_date"),
        expr(f"bigint({size_expr}) AS size_bytes"),
    )


def measure(feed_files: DataFrame, status_header: str = STATUS_HEADER) -> DataFrame:
    """Add all metric columns to feed files. Spark prunes those not selected downstream.

    ``widths`` holds each data record's field count, or is empty if the file passes fast validation.
    """
    text = col("text")
    field_counts = transform(csv_text.split_records(text), csv_text.field_count)
    return (
        feed_files.withColumns(
            {
                "records": csv_text.split_records(text),
                "header": csv_text.field_values(csv_text.first_record(text)),
                "expected": expected_header(status_header),
                "width": expected_width(),
                "widths": when(passes_fast_validation(text), array()).otherwise(
                    field_counts
                ),
            }
        )
        .withColumn("widths", expr("slice(widths, 2, size(widths))"))
        .selectExpr(
            "*",
            "md5(content) AS md5",
            "bigint(array_size(records) - 1) AS n_rows",
            "header = expected AS has_header",
            "bigint(array_size(array_remove(widths, width))) AS n_ragged",
        )
    )


def file_stats(files: DataFrame) -> DataFrame:
    """Return the row count, size, checksum and header-only flag of each readable file."""
    if is_chunked(files):
        metrics = inspect_files(files).filter("fault IS NULL")
    else:
        metrics = measure(select_readable_files(files))
    stats = metrics.select(*FEED_FILE_KEY, "file_date", "n_rows", "size_bytes", "md5")
    return stats.selectExpr("*", "n_rows = 0 AS is_empty")


def inspect_files(files: DataFrame, status_header: str = STATUS_HEADER) -> DataFrame:
    """Compute all audit metrics for each feed file in a single pass over its content.

    ``wrong_header`` is the first record if it does not match the feed's header. ``byte_offset`` is
    the position of the first invalid UTF-8 sequence in an unreadable file.
    """
    wrong_header = when(~col("has_header"), csv_text.first_record(col("text")))
    valid_bytes = col("bytes_before") + csv_text.valid_utf8_prefix_length(
        col("content")
    )
    file_columns = (*FEED_FILE_KEY, "file_date", "modified_at")
    metrics = measure(
        select_feed_files(with_chunk_columns(files)), status_header
    ).select(
        *file_columns,
        expr("file_size AS size_bytes"),
        "fault",
        expr("file_md5 AS md5"),
        when(expr("fault = 'unreadable' AND size_bytes > 0"), valid_bytes).alias(
            "byte_offset"
        ),
        "n_rows",
        "n_ragged",
        when(col("piece") == 0, wrong_header).alias("wrong_header"),
    )
    if not is_chunked(files):
        return metrics
    readable_aggs = {"n_rows": "sum", "n_ragged": "sum", "wrong_header": "max"}
    return metrics.groupBy(*file_columns, "size_bytes").agg(
        expr("max(fault) AS fault"),
        expr("max(md5) AS md5"),
        expr("if(count(md5) > 0, min(byte_offset), NULL) AS byte_offset"),
        *[
            expr(f"if(count(fault) = 0, {fn}({c}), NULL) AS {c}")
            for c, fn in readable_aggs.items()
        ],
    )


def find_header_mismatches(files: DataFrame) -> DataFrame:
    """Report how headers differ from their feed's schema. A byte order mark is a mismatch."""
    return filter_without_pushdown(
        measure(select_readable_files(files)),
        "NOT has_header",
        *FEED_FILE_KEY,
        "size(header) AS n_fields",
        "startswith(content, X'EFBBBF') AS has_bom",
        "array_join(array_except(expected, header), ',') AS missing_columns",
    )


def ragged_rows(files: DataFrame) -> DataFrame:
    """Count the blank, short and long records in each malformed file and locate the first one."""
    return filter_without_pushdown(
        measure(select_readable_files(files)),
        "n_ragged > 0",
        *FEED_FILE_KEY,
        "bigint(size(filter(widths, w -> w = 0))) AS n_blank",
        "bigint(size(filter(widths, w -> w > 0 AND w < width))) AS n_short",
        "bigint(size(filter(widths, w -> w > width))) AS n_long",
        "array_position(transform(widths, w -> w != width), true) AS first_record",
    )


def check_feed_folders(files: DataFrame, folders: DataFrame) -> DataFrame:
    """Return one row per lake and feed, with ``is_present`` set if the feed's folder exists."""
    # For chunked input, ``folders`` is already complete, and selecting even the folder names from
    # ``files`` would read the file contents.
    sources = [folders] if is_chunked(files) else [files, folders]
    return (
        union_all(df.select("lake_id", "folder") for df in sources)
        .groupBy("lake_id")
        .agg(*[expr(f"bool_or(folder = '{feed}') AS {feed}") for feed in FEEDS])
        .unpivot("lake_id", list(FEEDS), "feed", "is_present")
    )


def missing_feeds(files: DataFrame, folders: DataFrame) -> DataFrame:
    """Return the feed folders missing from each lake. An empty folder counts as present."""
    return (
        check_feed_folders(files, folders).filter("NOT is_present").drop("is_present")
    )


def _find_feed_gaps(dated_files: DataFrame) -> DataFrame:
    """Return the date range and ``gaps`` of each feed with missing days.

    ``collect_set`` is safe here because its size is bounded by the number of calendar days.
    """
    return (
        dated_files.groupBy("lake_id", "feed")
        .agg(expr("sort_array(collect_set(file_date)) AS days"))
        .selectExpr("*", "days[0] AS first_date", "element_at(days, -1) AS last_date")
        .selectExpr(
            "*", "datediff(last_date, first_date) + 1L - size(days) AS n_missing"
        )
        .filter("n_missing > 0")
        .withColumn("gaps", calendar_gaps("days"))
    )


def missing_days(dated_files: DataFrame) -> DataFrame:
    """Return the dates with no file between each feed's first and last file date."""
    return (
        _find_feed_gaps(dated_files)
        .selectExpr("lake_id", "feed", "inline_outer(gaps)")
        .selectExpr(
            "lake_id", "feed", "explode(sequence(gap_start, gap_end)) AS missing_date"
        )
    )


def preview_missing_days(
    dated_files: DataFrame, limit: int = MAX_PREVIEW_DAYS
) -> DataFrame:
    """Summarize each feed with gaps: date range, missing day count and earliest missing dates."""
    earliest_dates = f"""
        slice(flatten(transform(slice(gaps, 1, {limit}), gap ->
            sequence(gap.gap_start, least(gap.gap_end, gap.gap_start + {limit})))), 1, {limit})
    """
    return _find_feed_gaps(dated_files).selectExpr(
        "lake_id",
        "feed",
        "first_date",
        "last_date",
        "n_missing",
        f"array_join(CAST({earliest_dates} AS array<string>), ', ')"
        f" || if(n_missing > {limit}, ' ...', '') AS preview",
    )


def find_duplicate_dates(files: DataFrame) -> DataFrame:
    """Find dates with multiple files in a feed, with the file names and distinct version count."""
    return (
        select_readable_files(files)
        .selectExpr(*FEED_FILE_KEY, "file_date", "unhex(sha2(content, 256)) AS digest")
        .groupBy("lake_id", "feed", "file_date")
        .agg(
            expr("count(*) AS n_files"),
            expr("bigint(size(collect_set(digest))) AS n_versions"),
            expr("array_join(sort_array(collect_list(file_name)), ', ') AS file_names"),
        )
        .filter("n_files > 1")
    )


def find_duplicate_content(stats: DataFrame) -> DataFrame:
    """Find groups of byte-identical files across all feeds of each lake."""
    return (
        stats.groupBy("lake_id", "md5")
        .agg(
            expr("count(*) AS n_files"),
            expr("max(n_rows) = 0 AS header_only"),
            expr("min(file_date) AS first_date"),
            expr("max(file_date) AS last_date"),
        )
        .filter("n_files > 1")
    )


def build_duplicate_report(
    stats: DataFrame, limit: int = MAX_REPORTED_GROUPS
) -> DataFrame:
    """List each lake's first duplicate groups and their members: non-empty, then header-only.

    Groups are counted and limited first, so member lists are built only for reported groups.
    ``stats`` is read more than once and should be stored or materialized.
    """
    join_keys = ["lake_id", "md5"]
    category = "if(header_only, 'header_only', 'non_empty') AS category"
    duplicates = find_duplicate_content(stats).selectExpr(*join_keys, category)
    entry_no = row_number().over(
        Window.partitionBy("lake_id").orderBy(desc("category"), "md5")
    )
    top_groups = top_n_per_group(
        duplicates, ["lake_id", "category"], ["md5"], limit, "rank"
    )
    entry_columns = ("lake_id", "entry_no", "category", "md5")
    members = stats.selectExpr(*join_keys, "concat(feed, '/', file_date) AS member")
    return (
        salted_join(
            members, top_groups.withColumn("entry_no", entry_no), join_keys, "inner"
        )
        .groupBy(*entry_columns, "member")
        .agg(expr("member || repeat(', ' || member, int(count(*)) - 1) AS mentions"))
        .groupBy(*entry_columns)
        .agg(expr("array_join(sort_array(collect_list(mentions)), ', ') AS members"))
    )


def resaved_duplicates(files: DataFrame) -> DataFrame:
    """Find files in a feed that have the same records, in any order, but different bytes."""
    records = col("records")
    canonical_records = transform(
        F.slice(records, 2, size(records)), csv_text.canonical_record
    )
    fingerprints = materialize(
        filter_without_pushdown(
            select_readable_files(files)
            .withColumn("records", csv_text.split_records(col("text")))
            .withColumn("data", canonical_records),
            "size(data) > 0",
            *FEED_FILE_KEY,
            "sha2(array_join(sort_array(data), char(10)), 256) AS records_digest",
            "sha2(content, 256) AS bytes_digest",
        )
    )
    join_keys = ["lake_id", "feed", "records_digest"]
    groups = (
        fingerprints.groupBy(*join_keys)
        .agg(
            expr("min(file_name) AS group_file"),
            expr("count(*) AS n_files"),
            expr("min(bytes_digest) != max(bytes_digest) AS was_resaved"),
        )
        .filter("was_resaved")
    )
    return salted_join(fingerprints, groups, join_keys, "inner").select(
        *FEED_FILE_KEY, "group_file", "n_files"
    )


def compute_feed_coverage(stats: DataFrame) -> DataFrame:
    """Compute the date range and file, day and row counts of each feed with a readable file."""
    return stats.groupBy("lake_id", "feed").agg(
        expr("count(*) AS n_files"),
        expr("count(DISTINCT file_date) AS n_days"),
        expr("min(file_date) AS first_date"),
        expr("max(file_date) AS last_date"),
        expr("sum(n_rows) AS n_rows"),
    )


def summarize_runs(stats: DataFrame) -> DataFrame:
    """Sum each feed's rows and bytes per lake and day, and flag whether all three were written."""
    return stats.groupBy("lake_id", "file_date").agg(
        *[
            expr(f"sum(if(feed = '{feed}', n_rows, 0)) AS {feed}_rows")
            for feed in FEEDS
        ],
        *[
            expr(f"sum(if(feed = '{feed}', size_bytes, 0)) AS {feed}_bytes")
            for feed in FEEDS
        ],
        expr("sum(size_bytes) AS total_bytes"),
        expr(" AND ".join(f"bool_or(feed = '{feed}')" for feed in FEEDS)).alias(
            "complete"
        ),
    )


def _sum_per_lake(dfs: list[DataFrame], *count_columns: str) -> DataFrame:
    sums = [expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns]
    return union_all(dfs).groupBy("lake_id").agg(*sums)


def compute_lake_totals(stats: DataFrame, lakes: DataFrame) -> DataFrame:
    """Count readable files and rows for each ``lake_id`` in ``lakes``, zero for an empty lake."""
    counts = stats.selectExpr("lake_id", "1 AS n_files", "n_rows")
    return _sum_per_lake([counts, lakes.select("lake_id")], "n_files", "n_rows")


def _count_duplicate_dates(inspected: DataFrame) -> DataFrame:
    by_date = inspected.filter("fault IS NULL").groupBy("lake_id", "feed", "file_date")
    return by_date.agg(expr("count(*) AS n")).filter("n > 1")


def findings(inspected: DataFrame, folder_checks: DataFrame) -> DataFrame:
    """Return one row per audit failure. Duplicate content is not considered a failure.

    Args:
        inspected: The result of :func:`inspect_files`, which is read more than once.
        folder_checks: The result of :func:`check_feed_folders`.
    """
    missing_folders = folder_checks.filter("NOT is_present").selectExpr(
        "lake_id", "feed", "'missing_folder' AS kind"
    )
    file_errors = inspected.selectExpr(
        *FEED_FILE_KEY,
        "file_date",
        f"""stack(2, {FILE_ERROR}, bigint(NULL),
                     if(n_ragged > 0, 'ragged_rows', NULL), n_ragged) AS (kind, n)""",
    ).filter("kind IS NOT NULL")
    duplicate_dates = _count_duplicate_dates(inspected).selectExpr(
        "*", "'duplicate_date' AS kind"
    )
    gaps = _find_feed_gaps(inspected.filter("fault IS NULL")).selectExpr(
        "lake_id",
        "feed",
        "'missing_days' AS kind",
        "gaps[0].gap_start AS file_date",
        "n_missing AS n",
    )
    return union_all([file_errors, missing_folders, duplicate_dates, gaps]).select(
        *FINDING_COLUMNS
    )


def evidence(inspected: DataFrame) -> DataFrame:
    """Return diagnostics for audit findings, with one ``detail`` per file and ``kind``.

    The detail is the raw header for a header mismatch, the reason for an unreadable file, or the
    file's checksum for a duplicate date.
    """
    detail = """
        CASE WHEN fault IS NULL THEN wrong_header WHEN md5 IS NULL THEN 'no_content'
             WHEN byte_offset IS NULL THEN 'zero_bytes' ELSE 'invalid_utf8' END AS detail
    """
    dated_files = inspected.filter("file_date IS NOT NULL")
    file_errors = dated_files.selectExpr("*", f"{FILE_ERROR} AS kind", detail).filter(
        "kind IS NOT NULL"
    )
    readable_files = inspected.filter("fault IS NULL")
    join_keys = ["lake_id", "feed", "file_date"]
    duplicates = salted_join(
        readable_files, _count_duplicate_dates(inspected), join_keys, "left_semi"
    )
    duplicate_details = duplicates.selectExpr(
        "*", "'duplicate_date' AS kind", "md5 AS detail"
    )
    columns = (*FEED_FILE_KEY, "kind", "file_date", "detail", "byte_offset")
    return union_all([file_errors, duplicate_details]).select(*columns)


def verdict(stats: DataFrame, findings_df: DataFrame, lakes: DataFrame) -> DataFrame:
    """Count files, rows, findings and duplicate groups per lake. A lake with no findings passes."""
    counts = [
        stats.selectExpr("lake_id", "1 AS n_files", "n_rows"),
        findings_df.selectExpr("lake_id", "1 AS n_problems"),
        find_duplicate_content(stats).selectExpr("lake_id", "1 AS n_duplicate_groups"),
        lakes.select("lake_id"),
    ]
    totals = _sum_per_lake(
        counts, "n_files", "n_rows", "n_problems", "n_duplicate_groups"
    )
    return totals.selectExpr("*", "n_problems = 0 AS passed")


def build_problem_report(
    findings_df: DataFrame, limit: int = MAX_REPORTED_PROBLEMS
) -> DataFrame:
    """Return each lake's first ``limit`` findings in a stable order, with its total count."""
    totals = findings_df.groupBy("lake_id").agg(expr("count(*) AS n_problems"))
    sort_columns = ["feed", "kind", "file_name", "file_date"]
    return (
        top_n_per_group(findings_df, ["lake_id"], sort_columns, limit, "entry_no")
        .join(totals, "lake_id")
        .select("lake_id", "entry_no", *FINDING_COLUMNS[1:], "n_problems")
    )
