"""Calendar helpers for invoice timestamps (zone-free, minute precision)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: dt.date | str) -> dt.date:
    """Accept a date or an ISO 'yyyy-MM-dd' string."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def month_start(ts: Column) -> Column:
    """First day of the timestamp's month, as a date (NULL stays NULL)."""
    return F.trunc(F.to_date(ts), "month")


def days_until(ts: Column, as_of: dt.date) -> Column:
    """Calendar days from the timestamp's date to as_of, as bigint (negative if later)."""
    return F.datediff(F.lit(as_of), F.to_date(ts)).cast("bigint")


def months_between_starts(start_month: Column, end_month: Column) -> Column:
    """Month boundaries crossed from start_month to end_month: 12 x Δyear + Δmonth."""
    return (
        (F.year(end_month) - F.year(start_month)) * 12 + (F.month(end_month) - F.month(start_month))
    ).cast("bigint")


def month_label(month: Column) -> Column:
    """English 'Mon yyyy' label, e.g. 'Dec 2023'."""
    return F.date_format(month, "MMM yyyy")


def midnight(day: dt.date) -> Column:
    """00:00 of `day` as a zone-free timestamp literal.

    A typed TIMESTAMP_NTZ literal, not `lit(datetime)`: the latter is a zoned
    instant built in the Python process's zone and would shift against
    zone-free columns whenever that zone differs from the session's.
    """
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'")


def midnight_after(day: dt.date, days: int = 1) -> Column:
    """00:00 of the day `days` after `day`: the exclusive end of 'on or before day'."""
    return midnight(day + dt.timedelta(days=days))


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Last day of every month whose end lies in [first, last]."""
    out = []
    y, m = first.year, first.month
    while True:
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        end = nxt - dt.timedelta(days=1)
        if end > last:
            break
        if end >= first:
            out.append(end)
        y, m = nxt.year, nxt.month
    return out
