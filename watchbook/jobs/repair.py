"""Repair lakes into a new store or root directory without modifying the originals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from watchbook.jobs.audit import Audit
from watchbook.operators import audit, repair
from watchbook.operators.frames import union_all
from watchbook.operators.skew import salted_join
from watchbook.policy import DEFAULT_POLICY, Policy
from watchbook.schema import (
    FEED_FILE_KEY,
    FILE_PATH_COLUMNS,
    IS_FEED_FILE,
    STATUS_HEADER,
)
from watchbook.sources import raw_files
from watchbook.sources.lake import CsvLake
from watchbook.sources.stored_table import StoredTable
from watchbook.workspace import materialize, scratch_table

_PATH_COLUMNS = ("lake_id", "feed AS folder", "file_name")
_FILE_VERSION_COLUMNS = (*_PATH_COLUMNS, "modified_at")


@dataclass(frozen=True)
class RepairResult:
    """The repaired lakes, the quarantined originals of changed or excluded files, and the action log."""

    files: DataFrame
    folders: DataFrame
    quarantine: DataFrame
    actions: DataFrame


def _with_feed_folders(folders: DataFrame, layout: DataFrame) -> DataFrame:
    return folders.unionByName(
        layout.selectExpr("lake_id", "feed AS folder")
    ).distinct()


def _log(
    decisions: DataFrame, backfilled: DataFrame, layout: DataFrame, final_audit: Audit
) -> DataFrame:
    created = layout.filter("NOT is_present").selectExpr(
        "lake_id", "feed", "'created_folder' AS action", "'missing_folder' AS finding"
    )
    regenerated = backfilled.selectExpr(
        *FEED_FILE_KEY,
        "file_date",
        "'regenerated' AS action",
        "'missing_days' AS finding",
        "n_rows",
    )
    failing_lakes = (
        final_audit.findings().selectExpr("lake_id", "true AS fails").distinct()
    )
    actions = salted_join(
        union_all([decisions, regenerated, created]), failing_lakes, ["lake_id"]
    )
    return actions.selectExpr("* EXCEPT (fails)", "fails IS NULL AS lake_passes")


def repair_lakes(
    files: DataFrame,
    folders: DataFrame,
    out: str,
    policy: Policy = DEFAULT_POLICY,
    status_header: str = STATUS_HEADER,
) -> RepairResult:
    """Remediate every audit finding, write the result under ``out`` and audit it again.

    Valid files are preserved byte for byte. All other feed files are quarantined in their original
    form, so no data is lost. The log has one row per action, with the ``finding`` that triggered it
    and a ``lake_passes`` flag from the post-repair audit.
    """
    spark = files.sparkSession

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return StoredTable(spark, f"{out}/{name}").replace(df)

    repair_results = scratch_table(repair.repair_files(files, status_header))
    decisions = write_table(
        "decisions",
        repair.resolve_file_actions(repair_results).filter("action != 'kept'"),
    )
    action_columns = ("action", "finding")
    annotated = repair_results.join(
        decisions.select(*FEED_FILE_KEY, *action_columns), list(FEED_FILE_KEY), "left"
    )
    quarantine = write_table(
        "quarantine",
        annotated.filter("action IS NOT NULL").selectExpr(
            *_FILE_VERSION_COLUMNS, "content", *action_columns
        ),
    )
    valid_files = annotated.filter("action IS NULL OR action = 'mended'").selectExpr(
        *_FILE_VERSION_COLUMNS, "coalesce(mended, content) AS content"
    )
    backfilled = materialize(
        repair.build_daily_files(
            *repair.reconstruct_missing_rows(valid_files, policy), status_header
        )
    )
    non_feed_files = files.filter(f"NOT {IS_FEED_FILE}")
    new_files = write_table(
        "lake_files",
        union_all(
            [
                valid_files,
                backfilled.selectExpr(*_FILE_VERSION_COLUMNS, "content"),
                non_feed_files,
            ]
        ),
    )

    layout = audit.check_feed_folders(files, folders)
    new_folders = write_table("lake_folders", _with_feed_folders(folders, layout))
    final_audit = Audit(new_files, new_folders, status_header)
    action_log = write_table(
        "actions", _log(decisions, backfilled, layout, final_audit)
    )
    return RepairResult(new_files, new_folders, quarantine, action_log)


def repair_root(
    spark: SparkSession,
    root: str,
    out: str,
    policy: Policy = DEFAULT_POLICY,
    status_header: str = STATUS_HEADER,
) -> DataFrame:
    """Repair a lake on disk into ``<out>/lake`` and ``<out>/quarantine``, and return the action log.

    Files of any size can be checked, copied and regenerated. Only files that need repair are fully
    loaded into memory, which fails at 2 GiB or more. The job also fails if a valid or non-feed file
    cannot be copied. See :func:`repair_lakes` for the repair behavior.
    """
    listing, folders = raw_files.list_lakes(spark, [root])
    repaired_lake = CsvLake(spark, f"{out}/lake", status_header)

    def filter_listing(files: DataFrame, how: str = "left_semi") -> DataFrame:
        return materialize(
            listing.join(files.selectExpr(*_PATH_COLUMNS), list(FILE_PATH_COLUMNS), how)
        )

    chunks = raw_files.read_file_chunks(listing.filter(IS_FEED_FILE))
    inspected = materialize(audit.inspect_files(chunks, status_header)).selectExpr(
        *FEED_FILE_KEY,
        "file_date",
        "modified_at",
        repair.DAMAGE,
        "n_rows",
        "0L AS n_rows_lost",
    )
    needs_repair = "damage != 'bad_name'"
    corrupt_files = raw_files.read_whole_files(
        filter_listing(inspected.filter(needs_repair))
    )
    repair_results = scratch_table(repair.repair_files(corrupt_files, status_header))
    all_files = union_all(
        [repair_results, inspected.filter(f"({needs_repair}) IS NOT TRUE")]
    )
    decisions = materialize(
        repair.resolve_file_actions(all_files).filter("action != 'kept'")
    )

    raw_files.copy_files(filter_listing(decisions), f"{out}/quarantine").count()
    unchanged_files = filter_listing(decisions, "left_anti")
    copy_results = materialize(
        raw_files.copy_files(unchanged_files, repaired_lake.root)
    )
    if failed_copy := copy_results.filter("md5 IS NULL").first():
        raise ValueError(f"{failed_copy.uri} could not be copied")
    repaired_files = repair_results.join(
        decisions.filter("action = 'mended'"), list(FEED_FILE_KEY), "left_semi"
    )
    rewritten = repaired_files.selectExpr(*_PATH_COLUMNS, "mended AS content")
    layout = audit.check_feed_folders(listing, folders)
    new_folders = _with_feed_folders(folders, layout)
    raw_files.save_lake(raw_files.Lakes(rewritten, new_folders), repaired_lake.root)

    valid_files = union_all(
        [raw_files.read_file_chunks(unchanged_files.filter(IS_FEED_FILE)), rewritten]
    )
    backfilled = repaired_lake.write(
        *repair.reconstruct_missing_rows(valid_files, policy)
    ).selectExpr("0L AS lake_id", "concat(file_date, '.csv') AS file_name", "*")
    final_audit = Audit.of_roots(
        spark, repaired_lake.root, status_heading=status_header
    )
    return StoredTable(spark, f"{out}/actions").replace(
        _log(decisions, backfilled, layout, final_audit)
    )
