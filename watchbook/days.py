"""Helpers for the date parameters of jobs."""

from __future__ import annotations

import re
from datetime import date, timedelta

ONE_DAY = timedelta(days=1)


def parse_day(text: str) -> date:
    """Parse a zero-padded ``yyyy-MM-dd`` date, raising ``ValueError`` for any other format."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"expected a date as yyyy-MM-dd, got {text!r}")
    return date.fromisoformat(text)


def resolve_date(day: date | str | None) -> date:
    """Convert a job's date argument to a date, defaulting to today."""
    if day is None:
        return date.today()
    return parse_day(day) if isinstance(day, str) else day


def parse_file_date(file_name: str) -> date | None:
    """Parse the date prefix of a file name, or return None if it has no valid one."""
    try:
        return parse_day(file_name[:10])
    except ValueError:
        return None


def date_range(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    if end < start:
        raise ValueError(f"the last day {end} precedes the first day {start}")
    return [start + offset * ONE_DAY for offset in range((end - start).days + 1)]
