"""Column names and schemas of the three feeds.

Column names and values are French because the lake's producers and consumers depend on them.
A *watch* is a payment incident under observation, a *listing* an entry in the register,
a *promotion* the listing that follows a watch, and a *delisting* the end of a listing.
"""

from __future__ import annotations

from collections.abc import Iterable

KEY = "cle_bdf"
STATUS_HEADER = "statut"

UNLISTED = "NON_INSCRIT"
WATCHED = "SURVEILLANCE"
LISTED = "INSCRIT"
DELISTED = "RADIE"

PAYMENT = "PAIEMENT"
OVER_INDEBTED = "SURENDETTEMENT"

# The columns of each feed, in file order: lookups, watches and listings, delistings.
FEED_COLUMNS = {
    "consultation": (
        KEY,
        "date_consultation",
        "statut",
        "date_surveillance",
        "date_inscription",
    ),
    "inscription": (
        KEY,
        "statut",
        "type_incident",
        "date_surveillance",
        "date_inscription",
    ),
    "radiation": (KEY, "date_inscription", "date_radiation", "type_incident"),
}
FEEDS = tuple(FEED_COLUMNS)

# Shared schema for a union of feeds. Columns that a feed does not have are null.
ROW_COLUMNS = (
    KEY,
    "statut",
    "type_incident",
    "date_consultation",
    "date_surveillance",
    "date_inscription",
    "date_radiation",
)

# Composite keys for any stored file and for a file in a known feed folder.
FILE_PATH_COLUMNS = ("lake_id", "folder", "file_name")
FEED_FILE_KEY = ("lake_id", "feed", "file_name")

# SQL predicate matching CSV files directly inside a feed folder.
IS_FEED_FILE = f"(folder IN {FEEDS} AND endswith(file_name, '.csv'))"


def is_date_column(column: str) -> bool:
    """Return whether a feed column is a date column. All other columns are strings."""
    return column.startswith("date_") or column == "file_date"


def column_type(column: str) -> str:
    """Return the SQL type of a feed column."""
    return "date" if is_date_column(column) else "string"


def build_schema_ddl(columns: Iterable[str]) -> str:
    """Build a DDL schema string for the given feed columns."""
    return ", ".join(f"{column} {column_type(column)}" for column in columns)


def csv_headers(status_header: str = STATUS_HEADER) -> dict[str, tuple[str, ...]]:
    """Return each feed's CSV header, using ``status_header`` as the status column name."""
    return {
        feed: tuple(
            status_header if name == STATUS_HEADER else name for name in columns
        )
        for feed, columns in FEED_COLUMNS.items()
    }


def table_columns(feed: str) -> tuple[str, ...]:
    """Return a feed's table columns: its file columns followed by ``file_date``."""
    return (*FEED_COLUMNS[feed], "file_date")
