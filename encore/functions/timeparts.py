"""Calendar fields of epoch-millisecond timestamps, independent of time zone.

Event times are BIGINT epoch milliseconds.  The warehouse turns one into a
wall-clock value as ``1970-01-01 00:00:00`` plus ``ts / 1000`` whole seconds,
the division truncated toward zero, with no time zone.  We build that value as
a ``TIMESTAMP_NTZ`` so the fields never depend on the session time zone, and
keep every step a JVM expression that stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds of an epoch-millisecond value, truncated toward zero.

    ``%`` takes the sign of the dividend, so ``ts - ts % 1000`` is ``ts`` cut
    toward zero to a whole second (-1 gives 0, -1001 gives -1000).
    """
    c = _col(ts)
    return ((c - c % F.lit(1000)) / F.lit(1000)).cast("bigint")


def epoch_ms_to_timestamp(ts: str | Column) -> Column:
    """``1970-01-01 00:00:00`` plus ``ts div 1000`` seconds, as TIMESTAMP_NTZ."""
    return F.timestamp_add("SECOND", epoch_seconds(ts), F.expr(_EPOCH))


def epoch_ms_to_date(ts: str | Column) -> Column:
    """Calendar date of :func:`epoch_ms_to_timestamp` (the UTC day of the event)."""
    return F.to_date(epoch_ms_to_timestamp(ts))


def hour(t: Column) -> Column:
    return F.hour(t).cast("smallint")


def day(t: Column) -> Column:
    return F.dayofmonth(t).cast("smallint")


def iso_week(t: Column) -> Column:
    """ISO week 1-53; 2018-12-31 is week 1 (of calendar year 2018)."""
    return F.weekofyear(t).cast("smallint")


def month(t: Column) -> Column:
    return F.month(t).cast("smallint")


def year(t: Column) -> Column:
    return F.year(t).cast("smallint")


def week_day(t: Column) -> Column:
    """Day of week with Sunday = 0 and Saturday = 6."""
    return (F.dayofweek(t) - 1).cast("smallint")


def week_start(t: Column) -> Column:
    """Monday that starts the ISO week of ``t``, as a DATE."""
    return F.date_trunc("week", t).cast("date")


def calendar_fields(ts: str | Column) -> dict[str, Column]:
    """The six calendar fields of the time dimension, keyed by column name."""
    t = epoch_ms_to_timestamp(ts)
    return {
        "hour": hour(t),
        "day": day(t),
        "week": iso_week(t),
        "month": month(t),
        "year": year(t),
        "week_day": week_day(t),
    }
