"""Bucket labels: days and weeks relative to an anchor, and cumulative windows.

Every bucketing can list its labels in advance, so wide tables get a fixed
schema that depends on the parameters alone, never on the data.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cumulative look-back windows of the snapshot features, in weeks.
SNAPSHOT_WINDOWS = (1, 4, 8, 26, 52)


def as_date(value) -> _dt.date:
    """Accept a ``date`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def as_dates(values) -> list[_dt.date]:
    if isinstance(values, (str, _dt.date)):
        values = [values]
    out = sorted({as_date(v) for v in values})
    if not out:
        raise ValueError("at least one anchor date is needed")
    return out


def date_range(start, end) -> list[_dt.date]:
    """Every day from ``start`` to ``end`` inclusive."""
    a, b = as_date(start), as_date(end)
    return [a + _dt.timedelta(days=i) for i in range((b - a).days + 1)]


def day_label(offset: Column) -> Column:
    return F.concat(F.lit("day"), offset.cast("string"))


def week_label(offset: Column) -> Column:
    return F.concat(F.lit("week"), (F.floor(offset / F.lit(7)) + F.lit(1)).cast("string"))


def day_labels(horizon_days: int) -> list[str]:
    return [f"day{i}" for i in range(horizon_days + 1)]


def week_labels(horizon_days: int) -> list[str]:
    return [f"week{k}" for k in range(1, horizon_days // 7 + 2)]


def window_label(weeks: int) -> str:
    return f"last_{weeks}w"


def window_labels(windows, horizon_weeks: int) -> list[str]:
    return [window_label(w) for w in active_windows(windows, horizon_weeks)]


def active_windows(windows, horizon_weeks: int) -> list[int]:
    """Listed windows that fit in the horizon, in ascending order."""
    return sorted({int(w) for w in windows if 0 < int(w) <= horizon_weeks})


def horizon_label(horizon_days: int) -> str:
    return f"last{horizon_days}d"
