"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, octet_length, when

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DAY_OFFSET = 2**31
_LOW_32_BITS_MASK = 2**32 - 1


def parse_iso_date(text: Column) -> Column:
    """Parse ``text`` as a strict ``yyyy-MM-dd`` date, returning null for anything else."""
    return when(
        (octet_length(text) == 10) & text.rlike(_ISO_DATE_PATTERN),
        text.try_cast("date"),
    )


def file_date(file_name: Column) -> Column:
    """Parse the date prefix of a file name, or return null if it has no valid one."""
    return parse_iso_date(file_name.substr(1, 10))


def pack_dates(first_col: str, second_col: str) -> Column:
    """Pack two date columns into a bigint that sorts like the pair, null ``second_col`` first.

    ``max`` over a number runs as a hash aggregate, whereas ``max`` over a struct needs a sort.
    The result is null when ``first_col`` is null.
    """
    return expr(
        f"shiftleft(bigint(unix_date({first_col})), 32)"
        f" + coalesce(unix_date({second_col}) + {_DAY_OFFSET}L, 0)"
    )


def first_date(packed_col: str) -> Column:
    """Unpack the first date from a column built by :func:`pack_dates`."""
    return expr(f"date_from_unix_date(int(shiftright({packed_col}, 32)))")


def unpack_second_date(packed_col: str) -> Column:
    """Unpack the second date from a column built by :func:`pack_dates`."""
    return expr(
        f"date_from_unix_date(int(nullif({packed_col} & {_LOW_32_BITS_MASK}L, 0) - {_DAY_OFFSET}L))"
    )


def calendar_gaps(sorted_days: str) -> Column:
    """Return the missing ranges in a sorted array of distinct dates as (gap_start, gap_end)."""
    return expr(f"""
        filter(
            transform({sorted_days}, (day, i) -> named_struct(
                'gap_start', day + 1, 'gap_end', get({sorted_days}, i + 1) - 1)),
            gap -> gap.gap_start <= gap.gap_end)
        """)
