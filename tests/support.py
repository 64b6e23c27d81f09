"""Helpers for building small test tables and comparing results."""

import sys
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from watchbook.plans.index import all_queries
from watchbook.schema import FEED_COLUMNS
from watchbook.sources.tables import SCHEMAS

HEADERS = {
    feed: ",".join(columns).encode() + b"\r\n" for feed, columns in FEED_COLUMNS.items()
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(month_and_day, offset_days=0):
    """Parse an ``MM-DD`` string as a date in 2025 and add ``offset_days``."""
    return date.fromisoformat(f"2025-{month_and_day}") + timedelta(days=offset_days)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples. ``schema`` is a table name or a DDL schema string."""
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, schema, rows=()):
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_table(path, schema, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def to_multiset(result):
    """Return DataFrame or Arrow table rows as a Counter, rounding floats to eight decimals."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return Counter(
        tuple(round(v, 8) if isinstance(v, float) else v for v in row) for row in rows
    )


def sql_of(name):
    """Return the reference SQL for the named query, or None if it has none."""
    sql_module = sys.modules.get(f"{all_queries()[name].__module__}_sql")
    return getattr(sql_module, name.upper(), None)


def run_sql(sql, folder):
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            if path.stem in SCHEMAS:
                conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def write_test_files(root, contents):
    for name, content in contents.items():
        path = Path(root, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(root)


def read_file_tree(root):
    """Return the bytes of every file under ``root``, keyed by relative path."""
    paths = (path for path in Path(root).rglob("*") if path.is_file())
    return {str(path.relative_to(root)): path.read_bytes() for path in paths}


def get_file_stats(root):
    """Return each file's inode and mtime, to detect rewrites even with identical content."""
    stats = {name: Path(root, name).stat() for name in read_file_tree(root)}
    return {name: (stat.st_ino, stat.st_mtime_ns) for name, stat in stats.items()}
