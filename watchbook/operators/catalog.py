"""Column profiling and dataset discovery for a data catalog."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, regexp_extract

from watchbook.functions.dates import file_date, parse_iso_date
from watchbook.functions.keys import is_well_formed
from watchbook.operators.frames import union_all
from watchbook.operators.recovery import recover_tables
from watchbook.schema import (
    KEY,
    LISTED,
    OVER_INDEBTED,
    PAYMENT,
    UNLISTED,
    WATCHED,
    is_date_column,
)

# The fraction of a column's values that must match to infer a type or a personal data label.
# The label threshold is lower so that it errs on the side of flagging personal data.
_TYPE_MATCH_THRESHOLD = 0.9
_LABEL_MATCH_THRESHOLD = 0.2
_CREDIT_TERMS = (UNLISTED, WATCHED, LISTED, PAYMENT, OVER_INDEBTED)


def profile_columns(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts, value range and max length per feed column."""

    def unpivot_counts(feed: str, counts: DataFrame) -> DataFrame:
        # Aggregate dates in their native type so that only distinct values are cast to strings.
        stack_args = [
            (
                f"'{name}', string(NULL), {name}"
                if is_date_column(name)
                else f"'{name}', {name}, date(NULL)"
            )
            for name in counts.drop("n").columns
        ]
        # Add a zero-count row so that the columns of an empty table still appear in the profile.
        return union_all(
            [counts, counts.sparkSession.sql("SELECT 0L AS n")]
        ).selectExpr(
            f"'{feed}' AS feed",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, text, day)",
            "n",
        )

    def split_and_count(df: DataFrame) -> list[DataFrame]:
        """Split off the key column and pre-aggregate the remaining low-cardinality columns."""
        value_counts = df.groupBy(*df.drop(KEY).columns).agg(expr("count(*) AS n"))
        return [df.selectExpr(KEY, "1L AS n"), value_counts]

    return (
        union_all(
            unpivot_counts(feed, part)
            for feed in feeds
            for part in split_and_count(feeds[feed])
        )
        .groupBy("feed", "column_name", "text", "day")
        .agg(expr("sum(n) AS n"))
        .selectExpr("feed", "column_name", "n", "coalesce(text, string(day)) AS value")
        .groupBy("feed", "column_name")
        .agg(
            expr("sum(n) AS n_rows"),
            expr("sum(if(value IS NULL, n, 0)) AS n_null"),
            expr("count(value) AS n_distinct"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
            expr("max(length(value)) AS max_length"),
        )
    )


def _explode_cells(files: DataFrame) -> DataFrame:
    """Explode each file into one row per cell, with a leading placeholder row for each column."""
    name_pattern = r"""
        CASE WHEN file_date IS NULL THEN '{name}'
             WHEN substr(file_name, 11) = extension THEN '{yyyy-MM-dd}'
             ELSE '{yyyy-MM-dd}{suffix}' END || extension
    """
    column_names = "coalesce(names, transform(get(records, 0), (value, i) -> 'column_' || (i + 1)))"
    return (
        recover_tables(files)
        .withColumns(
            {
                "file_date": file_date(col("file_name")),
                "extension": regexp_extract("file_name", r"\.[A-Za-z]+\z", 0),
            }
        )
        .selectExpr(
            "lake_id",
            "folder AS dataset",
            f"concat_ws('/', '{{lake_id}}', nullif(folder, ''), {name_pattern}) AS path_pattern",
            "file_date",
            f"""inline_outer(transform({column_names}, (name, i) -> named_struct(
                'column_name', name, 'position', i + 1,
                'cells', array_prepend(transform(records, fields -> get(fields, i)), NULL))))""",
        )
        .selectExpr("* EXCEPT (cells)", "posexplode_outer(cells) AS (record_no, value)")
    )


def discover_datasets(files: DataFrame) -> DataFrame:
    """Discover the datasets in a store, returning one row per path pattern and detected column.

    Types and labels are inferred from values rather than column names, so a renamed client key
    column is still detected. All other columns in the same pattern are then labeled at least
    ``linked_to_client``. Files without text are reported with a null ``column_name``. A low
    ``prevalence`` means few of the pattern's files have the column, e.g. due to a truncated header.
    """
    value = col("value")
    count_conditions = {
        "n_files": expr("coalesce(record_no, 0) = 0"),
        "n_values": expr("record_no > 0"),
        "n_filled": value != "",
        "n_dates": parse_iso_date(value).isNotNull(),
        "n_integers": value.rlike(r"\A-?[0-9]{1,18}\z"),
        "n_keys": is_well_formed(value),
        "n_terms": value.isin(*_CREDIT_TERMS),
    }
    group_keys = ("dataset", "path_pattern", "column_name")
    lake_stats = (
        _explode_cells(files)
        .groupBy(*group_keys, "lake_id")
        .agg(
            expr("min(position) AS position"),
            expr("min(file_date) AS first_date"),
            expr("max(file_date) AS last_date"),
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ],
        )
    )
    column_stats = lake_stats.groupBy(*group_keys).agg(
        expr("mode(position, true) AS position"),
        expr("min(first_date) AS first_date"),
        expr("max(last_date) AS last_date"),
        expr("count(*) AS n_lakes"),
        *[F.sum(name).alias(name) for name in count_conditions],
    )
    return _with_types_and_labels(column_stats).selectExpr(
        *group_keys,
        "position",
        "data_type",
        "personal_data",
        "n_lakes",
        "n_files",
        "n_files / max(n_files) OVER (PARTITION BY path_pattern) AS prevalence",
        "n_values",
        "n_values - n_filled AS n_null",
        "first_date",
        "last_date",
    )


def _with_types_and_labels(column_stats: DataFrame) -> DataFrame:
    """Infer each column's type and personal data label across all path patterns of its dataset."""

    def build_ratio_expr(metric: str) -> str:
        over_clause = "OVER (PARTITION BY dataset, column_name)"
        return f"try_divide(sum(n_{metric}) {over_clause}, sum(n_filled) {over_clause}) AS {metric}"

    ratios = column_stats.selectExpr(
        "*", *map(build_ratio_expr, ("dates", "integers", "keys", "terms"))
    )
    return ratios.selectExpr(
        "*",
        f"""CASE WHEN dates IS NULL THEN 'unknown'
                 WHEN dates >= {_TYPE_MATCH_THRESHOLD} THEN 'date'
                 WHEN integers >= {_TYPE_MATCH_THRESHOLD} THEN 'bigint'
                 ELSE 'string' END AS data_type""",
        f"""CASE WHEN column_name IS NULL THEN 'unknown'
                 WHEN keys > {_LABEL_MATCH_THRESHOLD} THEN 'pseudonymous_identifier'
                 WHEN terms > {_LABEL_MATCH_THRESHOLD} THEN 'credit_information'
                 WHEN max(keys) OVER (PARTITION BY path_pattern) > {_LABEL_MATCH_THRESHOLD}
                 THEN 'linked_to_client'
                 WHEN keys IS NULL THEN 'unknown'
                 ELSE 'none' END AS personal_data""",
    )
