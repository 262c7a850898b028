"""Column expressions that turn a timestamp into a time-step index ``t``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of_month_step(ts: Column) -> Column:
    """Day of month minus one (0..30).

    Months are not told apart: 1 February gives 0 and 31 December gives 30,
    so a month of trips with a few stragglers folds onto one 31-day axis.
    """
    return (F.dayofmonth(ts) - F.lit(1)).cast("long")


def hour_of_month_step(ts: Column) -> Column:
    """``(day of month - 1) * 24 + hour``: one-hour steps, 0..743."""
    return ((F.dayofmonth(ts) - F.lit(1)) * F.lit(24) + F.hour(ts)).cast("long")


def days_from_start(ts: Column, start: dt.date | str) -> Column:
    """Whole calendar days from ``start`` to the date of ``ts``.

    Unlike :func:`day_of_month_step` this does not fold other months in;
    callers drop the steps that fall outside their grid.
    """
    start = dt.date.fromisoformat(start) if isinstance(start, str) else start
    return F.datediff(F.to_date(ts), F.lit(start)).cast("long")


def time_step(ts: Column, step: str = "day", start: dt.date | str | None = None) -> Column:
    """Dispatch on the kind of step: ``day``, ``hour`` or ``start`` (needs ``start``)."""
    if step == "day":
        return day_of_month_step(ts)
    if step == "hour":
        return hour_of_month_step(ts)
    if step == "start":
        if start is None:
            raise ValueError("time step 'start' needs a start date")
        return days_from_start(ts, start)
    raise ValueError(f"unknown time step {step!r}")
