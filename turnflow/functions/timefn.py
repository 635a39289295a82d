"""Time arithmetic that does not depend on the session time zone.

Count timestamps are instants. Local wall time is derived as epoch microseconds
of the wall clock (``from_utc_timestamp`` shifts by the zone offset in force at
that instant), and dates and times of day are integer arithmetic on it. Casting
to ``timestamp_ntz`` would go through the session zone and goes wrong in that
zone's repeated autumn hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000
MINUTE_MICROS = 60_000_000


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def bin_seconds(ts, width: int = 900) -> Column:
    """Epoch seconds of the left edge of the ``width``-second bin holding ``ts``.

    Bins are aligned to the epoch; for zones with whole-hour offsets a 15-minute
    bin is also a local quarter hour.
    """
    return F.floor(F.unix_micros(_c(ts)) / F.lit(width * 1_000_000)) * F.lit(width)


def bin_start(ts, width: int = 900) -> Column:
    """``ts`` floored to a multiple of ``width`` seconds since the epoch, as a timestamp."""
    return F.timestamp_seconds(bin_seconds(ts, width))


def local_micros(ts, tz: str) -> Column:
    """Wall-clock time of instant ``ts`` in zone ``tz``, as microseconds since 1970-01-01 00:00."""
    return F.unix_micros(F.from_utc_timestamp(_c(ts), tz))


def utc_date(ts) -> Column:
    """Calendar date of the instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(DAY_MICROS)).cast("int"))


def local_date(ts, tz: str) -> Column:
    """Calendar date of the instant's wall-clock time in ``tz``."""
    return F.date_from_unix_date(F.floor(local_micros(ts, tz) / F.lit(DAY_MICROS)).cast("int"))


def local_time_micros(ts, tz: str) -> Column:
    """Microseconds since local midnight of the wall-clock time in ``tz``."""
    return F.pmod(local_micros(ts, tz), F.lit(DAY_MICROS))


def local_hour(ts, tz: str) -> Column:
    return F.floor(local_time_micros(ts, tz) / F.lit(HOUR_MICROS)).cast("int")


def fractional_hour(ts, tz: str) -> Column:
    """hour + minute / 60 of the local wall time; seconds are dropped."""
    t = local_time_micros(ts, tz)
    return (F.floor(t / F.lit(HOUR_MICROS))
            + F.floor(F.pmod(t, F.lit(HOUR_MICROS)) / F.lit(MINUTE_MICROS)) / F.lit(60.0)
            ).cast("double")


def _two(x: Column) -> Column:
    return F.lpad(x.cast("string"), 2, "0")


def interval_label(ts, tz: str) -> Column:
    """Local wall time with its UTC offset, e.g. ``2024-01-01 00:00:00-0600``."""
    lm = local_micros(ts, tz)
    t = F.pmod(lm, F.lit(DAY_MICROS))
    secs = F.floor(t / F.lit(1_000_000))
    off_min = F.floor((lm - F.unix_micros(_c(ts))) / F.lit(MINUTE_MICROS))
    sign = F.when(off_min < 0, F.lit("-")).otherwise(F.lit("+"))
    a = F.abs(off_min)
    return F.concat(
        F.date_from_unix_date(F.floor(lm / F.lit(DAY_MICROS)).cast("int")).cast("string"),
        F.lit(" "), _two(F.floor(secs / 3600)), F.lit(":"), _two(F.floor(F.pmod(secs, F.lit(3600)) / 60)),
        F.lit(":"), _two(F.pmod(secs, F.lit(60))),
        sign, _two(F.floor(a / 60)), _two(F.pmod(a, F.lit(60))),
    )
