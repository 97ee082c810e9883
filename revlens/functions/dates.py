"""Date helpers.

``boundary_diff`` counts unit boundaries crossed between two instants, the way
warehouse ``DATEDIFF(unit, a, b)`` does: from 10:59:59 to 11:00:01 is one hour
and one minute, and from 31 January to 1 February is one month. Spark's
``timestampdiff`` counts whole elapsed units instead, so it is not used here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000}


def epoch_micros(c: Column) -> Column:
    """Wall-clock microseconds since 1970-01-01, exact and independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            c.cast("timestamp_ntz"))


def floor_div(x: Column, m: int) -> Column:
    """Integer floor division that is also right for negative values."""
    return ((x - F.pmod(x, F.lit(m))) / F.lit(m)).cast("long")


def boundary_diff(unit: str, start: Column, end: Column) -> Column:
    """Number of ``unit`` boundaries crossed from ``start`` to ``end`` (negative when end is earlier).

    ``unit`` is one of second, minute, hour, day, month, quarter, year. Null when either side is null.
    """
    unit = unit.lower()
    if unit in _MICROS:
        m = _MICROS[unit]
        return floor_div(epoch_micros(end), m) - floor_div(epoch_micros(start), m)
    if unit == "day":
        return F.datediff(end.cast("date"), start.cast("date")).cast("long")
    if unit == "month":
        return months_between_starts(start, end)
    if unit == "quarter":
        return ((F.year(end) * 4 + F.quarter(end)) - (F.year(start) * 4 + F.quarter(start))).cast("long")
    if unit == "year":
        return (F.year(end) - F.year(start)).cast("long")
    raise ValueError(f"unsupported unit {unit!r}")


def months_between_starts(start: Column, end: Column) -> Column:
    """Month boundaries crossed: 12*(year(end)-year(start)) + month(end) - month(start)."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("long")


def month_start(c: Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(c.cast("date"), "month")


def quarter_start(c: Column) -> Column:
    """First day of the quarter, as a date."""
    return F.trunc(c.cast("date"), "quarter")
