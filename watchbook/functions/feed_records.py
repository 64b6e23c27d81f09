"""Expressions that map CSV records to the feed schema selected by each row's ``feed`` column."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, get, lit, nullif, when

from watchbook.functions import csv_text
from watchbook.schema import (
    FEED_COLUMNS,
    ROW_COLUMNS,
    STATUS_HEADER,
    csv_headers,
    is_date_column,
)

_UNQUOTED_FIELD_PATTERN = r'[^,"\r\n]*+'
# Dates valid in every year: days 1-28 of any month, 29-30 outside February, 31 in 31-day months.
_COMMON_DATE_PATTERN = (
    "[1-9][0-9]{3}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])"
    "|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
)


def _case_by_feed(
    build_sql: Callable[[tuple[str, ...]], object],
    columns: Mapping[str, tuple[str, ...]] = FEED_COLUMNS,
) -> Column:
    branches = " ".join(
        f"WHEN '{feed}' THEN {build_sql(names)}" for feed, names in columns.items()
    )
    return expr(f"CASE feed {branches} END")


def expected_width() -> Column:
    """Return the feed's expected number of fields per record."""
    return _case_by_feed(len)


def expected_header(status_heading: str = STATUS_HEADER) -> Column:
    """Return the feed's expected header as an array of column names."""
    return _case_by_feed(lambda columns: f"array{columns}", csv_headers(status_heading))


def date_positions() -> Column:
    """Return the zero-based positions of the feed's date fields as an array."""
    return _case_by_feed(
        lambda columns: f"array{tuple(i for i, name in enumerate(columns) if is_date_column(name))}"
    )


def passes_fast_validation(text: Column) -> Column:
    """Check in a single regex pass that all records in a file match the feed's schema.

    False only means that per-record validation is needed, e.g. for quoted fields or leap days.
    """

    def build_pattern(columns: tuple[str, ...]) -> str:
        record = ",".join(
            (
                f"(?:{_COMMON_DATE_PATTERN})?+"
                if is_date_column(c)
                else _UNQUOTED_FIELD_PATTERN
            )
            for c in columns
        )
        return rf'\A[^"\r\n]*+(?:\r?+\n{record})*+(?:\r?+\n)?+\z'

    feed = col("feed")
    return coalesce(
        *[
            when(feed == name, text.rlike(build_pattern(c)))
            for name, c in FEED_COLUMNS.items()
        ]
    )


def map_fields_to_columns(values: Column) -> dict[str, Column]:
    """Map an array of field values to columns by position. Empty and missing fields become null."""

    def field_index(name: str) -> Column:
        return _case_by_feed(
            lambda columns: columns.index(name) if name in columns else "NULL"
        )

    empty = lit("")
    return {name: nullif(get(values, field_index(name)), empty) for name in ROW_COLUMNS}


def encode_csv_record() -> Column:
    """Serialize a typed row as a CSV record of its feed, without a line terminator."""
    fields = {
        name: (
            col(name).cast("string")
            if is_date_column(name)
            else csv_text.quote(col(name))
        )
        for name in ROW_COLUMNS
    }
    return coalesce(
        *[
            when(
                col("feed") == feed,
                csv_text.join_fields(fields[name] for name in columns),
            )
            for feed, columns in FEED_COLUMNS.items()
        ]
    )
