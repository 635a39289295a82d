"""Parsing of job parameters given as text."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def instant_micros(text: str, tz: str) -> int:
    """Epoch microseconds of ``YYYY-MM-DD HH:MM:SS[±HH:MM]``; without an offset the time is local to ``tz``."""
    dt = datetime.fromisoformat(text.strip())
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=ZoneInfo(tz))
    return (dt - _EPOCH) // timedelta(microseconds=1)


def as_date(d) -> date:
    return d if isinstance(d, date) else date.fromisoformat(str(d))


def utc_day_bounds_micros(first: date, last: date, pad_days: int = 0) -> tuple[int, int]:
    """Instant range [first - pad, last + 1 + pad) in UTC micros, used to push date filters to the scan."""
    lo = datetime(first.year, first.month, first.day, tzinfo=timezone.utc) - timedelta(days=pad_days)
    hi = datetime(last.year, last.month, last.day, tzinfo=timezone.utc) + timedelta(days=1 + pad_days)
    return (lo - _EPOCH) // timedelta(microseconds=1), (hi - _EPOCH) // timedelta(microseconds=1) - 1
