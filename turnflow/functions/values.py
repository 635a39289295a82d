"""Value parsing, fit statistics, seeded randomness and identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def to_seconds(text) -> Column:
    """Time text to seconds: ``H:M:S`` as h*3600 + m*60 + s, anything else as a decimal.

    Under ANSI mode text that is neither raises, as a malformed input file should.
    """
    t = F.trim(_c(text))
    return (F.when(t.contains(":"),
                   F.aggregate(F.split(t, ":"), F.lit(0.0),
                               lambda acc, x: acc * F.lit(60.0) + x.cast("double")))
            .otherwise(t.cast("double")))


def edge_list(text) -> Column:
    """Space-separated edge names to an array, empty pieces dropped; null stays null."""
    return F.filter(F.split(_c(text), " "), lambda x: x != F.lit(""))


def geh(measured_hourly, assigned_hourly) -> Column:
    """The GEH statistic sqrt(2 (M - A)^2 / (M + A)) on hourly flows; 0 when both are 0."""
    m, a = _c(measured_hourly).cast("double"), _c(assigned_hourly).cast("double")
    return F.when(m + a == 0, F.lit(0.0)).otherwise(
        F.sqrt(F.lit(2.0) * (m - a) * (m - a) / (m + a)))


def overlap_fraction(b, e, ib, ie) -> Column:
    """Share of the record interval [ib, ie) that lies inside the cell [b, e)."""
    shared = F.greatest(F.least(_c(e), _c(ie)) - F.greatest(_c(b), _c(ib)), F.lit(0.0))
    return shared / (_c(ie) - _c(ib))


def uniform_draw(seed, *keys) -> Column:
    """A seeded uniform number in [0, 1) from the md5 of ``seed|key1|key2|...``.

    The first 13 hex digits (52 bits) of the digest, divided by 2^52. It depends
    only on its keys, never on partitioning or task order, and gives the same
    value in any engine or in plain Python.
    """
    parts = [F.lit(str(seed))] + [_c(k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(float(2 ** 52))


def stochastic_round(x, u) -> Column:
    """floor(x), plus 1 with probability frac(x), driven by the uniform number ``u``."""
    fx = F.floor(_c(x))
    return (fx + (_c(u) < (_c(x) - fx)).cast("long")).cast("long")


def demand_id(prefix: str, begin, k, single_cell) -> Column:
    """prefix + int(begin) + '_' + k; the middle part is left out when there is one cell."""
    mid = F.when(_c(single_cell), F.lit("")).otherwise(
        F.concat(_c(begin).cast("long").cast("string"), F.lit("_")))
    return F.concat(F.lit(prefix), mid, _c(k).cast("string"))
