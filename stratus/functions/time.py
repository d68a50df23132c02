"""Time helpers.  Jobs set the session zone to UTC, so dates and hours here are UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RAIN_CONDITIONS = ("Rain", "Drizzle", "Thunderstorm")  # condition groups that mean rain


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(c: Column | str) -> Column:
    """Calendar date of a timestamp (UTC in a UTC session)."""
    return F.to_date(_col(c))


def epoch_seconds(c: Column | str) -> Column:
    return F.unix_timestamp(_col(c))


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Difference in hours, unrounded."""
    return (epoch_seconds(later) - epoch_seconds(earlier)) / 3600.0


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    return epoch_seconds(later) - epoch_seconds(earlier)


def local_hour(ts: Column | str, offset_seconds: Column | str) -> Column:
    """Hour of day 0-23 at a fixed UTC offset given in seconds."""
    return F.floor(F.pmod(epoch_seconds(ts) + _col(offset_seconds), F.lit(86400)) / 3600).cast("int")


def is_rain(main: Column | str) -> Column:
    """True for the rain-bearing condition groups (exact, case-sensitive); false for null."""
    return F.coalesce(_col(main).isin(*RAIN_CONDITIONS), F.lit(False))
