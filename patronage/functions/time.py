"""Wall-clock date and time expressions.

All inputs are dates or zone-less timestamps.  These expressions use only
calendar fields (day number, hour, minute), so their results never depend on
the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: str | dt.date) -> dt.date:
    """Accept 'YYYY-MM-DD' text or a date."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def minute_number(ts: ColumnOrName) -> Column:
    """Minutes since 1970-01-01 00:00 of the timestamp's wall-clock minute."""
    t = _col(ts)
    return (
        F.unix_date(F.to_date(t)).cast("bigint") * F.lit(1440)
        + F.hour(t).cast("bigint") * F.lit(60)
        + F.minute(t).cast("bigint")
    )


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole minutes from ``start`` to ``end``, counting minute boundaries crossed.

    Both ends are truncated to the minute first, so 10:00:50 to 10:02:10 is 2.
    Negative when ``end`` is earlier.
    """
    return minute_number(end) - minute_number(start)


def month_start(d: ColumnOrName) -> Column:
    """First day of the date's month."""
    return F.trunc(F.to_date(_col(d)), "month")


def weekday_name(d: ColumnOrName) -> Column:
    """Three-letter English weekday name: 'Mon' .. 'Sun'."""
    return F.dayname(F.to_date(_col(d)))


def week_friday_label(d: ColumnOrName) -> Column:
    """Monday-to-Sunday week, labelled by its Friday (Monday plus 4 days)."""
    return F.date_add(F.trunc(F.to_date(_col(d)), "week"), 4)


def anchored_week_start(d: ColumnOrName, anchor: str | dt.date) -> Column:
    """First day of the seven-day week aligned to ``anchor``, before or after it."""
    day = F.to_date(_col(d))
    offset = F.pmod(F.datediff(day, F.lit(as_date(anchor))), F.lit(7))
    return F.date_sub(day, offset)


def year_range(year: int) -> tuple[dt.date, dt.date]:
    """Half-open [1 January of year, 1 January of year + 1), for pushdown-friendly filters."""
    return dt.date(year, 1, 1), dt.date(year + 1, 1, 1)


def month_range(month: str | dt.date) -> tuple[dt.date, dt.date]:
    """Half-open [first day, first day of the next month) of the month holding ``month``."""
    d = as_date(month).replace(day=1)
    nxt = dt.date(d.year + (d.month // 12), d.month % 12 + 1, 1)
    return d, nxt


def time_bucket(t: ColumnOrName, unit: str, anchor: str | dt.date | None = None) -> Column:
    """Grouping key of a date or timestamp for a unit of time.

    ``'hour'`` (0-23), ``'weekday'`` ('Mon'..'Sun'), ``'week'`` (Monday the
    week starts on, or with ``anchor`` the first day of the seven-day week
    aligned to it), ``'week_friday'`` (the Monday-to-Sunday week labelled by
    its Friday), ``'month'`` and ``'day'``.
    """
    if unit == "hour":
        return F.hour(_col(t))
    if unit == "weekday":
        return weekday_name(t)
    if unit == "week":
        if anchor is not None:
            return anchored_week_start(t, anchor)
        return F.trunc(F.to_date(_col(t)), "week")
    if unit == "week_friday":
        return week_friday_label(t)
    if unit == "month":
        return month_start(t)
    if unit == "day":
        return F.to_date(_col(t))
    raise ValueError(f"unknown time unit {unit!r}")
