"""Windowed feature families: trailing, first-N, last-N and cumulative snapshot.

All of them follow one shape: align each log row to an anchor date, turn the
day offset into a bucket label, and aggregate a measure set per user, anchor
and bucket. Output is long (one row per present bucket); ``plans.tables``
pivots it into fixed-schema wide tables.

Every function takes the log as a DataFrame, adds a literal range on the bare
date column (so the scan prunes files and row groups), and returns a lazy
DataFrame.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightjar.functions import measures as M
from nightjar.functions.buckets import (
    SNAPSHOT_WINDOWS,
    active_windows,
    as_date,
    as_dates,
    day_label,
    horizon_label,
    week_label,
    window_label,
)
from nightjar.functions.ids import known_users
from nightjar.operators.cohorts import DATE_COLS, SIGNUP_ANCHOR, paid_end_cohort, signup_cohort
from nightjar.operators.joins import join_small_side
from nightjar.operators.windows import cumulative_features

DAY = "day"
WEEK = "week"


def _days(n: int) -> _dt.timedelta:
    return _dt.timedelta(days=int(n))


# Trailing window: [D - h, D - 1].


def trailing_rows(log: DataFrame, snapshot_date, horizon_days: int, day_col: str = "dt") -> DataFrame:
    """Rows of known users dated in the ``horizon_days`` days before the snapshot."""
    d = as_date(snapshot_date)
    rows = known_users(log).where(F.col(day_col).between(d - _days(horizon_days), d - _days(1)))
    return rows.withColumn("snapshot_date", F.lit(d))


def trailing_features(
    log: DataFrame,
    measures: list[M.Measure],
    snapshot_date,
    horizon_days: int,
    day_col: str = "dt",
    prefix: bool = True,
) -> DataFrame:
    """One row per user with a row in the window; columns ``last{h}d_{measure}``."""
    ms = M.prefixed(measures, horizon_label(horizon_days) + "_") if prefix else measures
    rows = trailing_rows(log, snapshot_date, horizon_days, day_col)
    return rows.groupBy("user_id", "snapshot_date").agg(*M.aggregates(ms))


def trailing_engagement(plays: DataFrame, snapshot_date, horizon_days: int = 28) -> DataFrame:
    return trailing_features(plays, M.engagement_measures(), snapshot_date, horizon_days)


def approx_trailing_engagement(plays: DataFrame, snapshot_date, horizon_days: int = 28, rsd: float = 0.01) -> DataFrame:
    """Trailing engagement with HyperLogLog distinct counts, merged from sketches per user and day."""
    ms = M.prefixed([m.approximate(rsd) for m in M.engagement_measures()], horizon_label(horizon_days) + "_")
    return trailing_multi_horizon(plays, ms, snapshot_date, [horizon_days]).drop("horizon")


def trailing_events(app_events: DataFrame, snapshot_date, horizon_days: int = 28) -> DataFrame:
    return trailing_features(app_events, M.app_event_measures(), snapshot_date, horizon_days, day_col="client_dt")


def trailing_multi_horizon(
    log: DataFrame,
    measures: list[M.Measure],
    snapshot_date,
    horizons=(7, 14, 28),
    day_col: str = "dt",
) -> DataFrame:
    """Long form of several trailing horizons in one scan: one row per user and horizon.

    A row dated ``k`` days before the snapshot belongs to every horizon >= k;
    ``horizon`` holds the label ``last{h}d``.
    """
    hs = sorted({int(h) for h in horizons})
    d = as_date(snapshot_date)
    if all(m.kind != M.CUSTOM for m in measures):
        return cumulative_features(log, measures, [d], hs, [horizon_label(h) for h in hs], "horizon", day_col)
    rows = known_users(log).where(F.col(day_col).between(d - _days(hs[-1]), d - _days(1)))
    offset = F.datediff(F.lit(d), F.col(day_col))
    fitting = F.filter(F.array(*[F.lit(h) for h in hs]), lambda h: offset <= h)
    rows = rows.withColumn("snapshot_date", F.lit(d)).withColumn("_h", F.explode(fitting))
    rows = rows.withColumn("horizon", F.concat(F.lit("last"), F.col("_h").cast("string"), F.lit("d")))
    return rows.groupBy("user_id", "snapshot_date", "horizon").agg(*M.aggregates(measures))


# Cohort windows: first N days after signup, last N days before a paid end.


def _aggregate_buckets(rows: DataFrame, keys: list[str], label: Column, label_name: str, measures) -> DataFrame:
    return rows.withColumn(label_name, label).groupBy(*keys, label_name).agg(*M.aggregates(measures))


def first_n_rows(
    log: DataFrame,
    subscriptions: DataFrame,
    signup_dates,
    horizon_days: int,
    day_col: str = "dt",
    label_day_col: str | None = None,
) -> DataFrame:
    """Log rows of signup-cohort users inside their first-N window.

    A row counts when ``day_col`` lies in [signup, min(signup + h, activity end)]
    and, when a separate ``label_day_col`` labels the bucket, that day is at
    most ``h`` days after signup. Adds the cohort columns and ``_offset``.
    """
    dates = as_dates(signup_dates)
    label_day_col = label_day_col or day_col
    cohort = signup_cohort(subscriptions, dates)
    logs = known_users(log).where(F.col(day_col).between(dates[0], dates[-1] + _days(horizon_days)))
    if label_day_col != day_col:
        logs = logs.where(F.col(label_day_col) <= F.lit(dates[-1] + _days(horizon_days)))
    logs = logs.withColumnRenamed("user_id", "_uid")
    day = F.col(day_col)
    on = (
        (F.col("_uid") == F.col("user_id"))
        & (day >= F.col(SIGNUP_ANCHOR))
        & (day <= F.col("window_end"))
        & (F.datediff(day, F.col(SIGNUP_ANCHOR)) <= horizon_days)
    )
    if label_day_col != day_col:
        on = on & (F.datediff(F.col(label_day_col), F.col(SIGNUP_ANCHOR)) <= horizon_days)
    joined = join_small_side(logs, cohort, on).drop("_uid", "window_end")
    joined = joined.withColumn("_offset", F.datediff(F.col(label_day_col), F.col(SIGNUP_ANCHOR)))
    return joined.withColumn("_reach", F.greatest(F.datediff(day, F.col(SIGNUP_ANCHOR)), F.col("_offset")))


def first_n_features(
    log: DataFrame,
    subscriptions: DataFrame,
    measures: list[M.Measure],
    signup_dates,
    horizon_days: int,
    bucket: str = DAY,
    day_col: str = "dt",
    label_day_col: str | None = None,
) -> DataFrame:
    """Measures per user, signup day and bucket (``days_from_signup`` or ``weeks_from_signup``)."""
    rows = first_n_rows(log, subscriptions, signup_dates, horizon_days, day_col, label_day_col)
    keys = ["user_id", SIGNUP_ANCHOR, *DATE_COLS]
    if bucket == DAY:
        return _aggregate_buckets(rows, keys, day_label(F.col("_offset")), "days_from_signup", measures)
    return _aggregate_buckets(rows, keys, week_label(F.col("_offset")), "weeks_from_signup", measures)


def last_n_rows(log: DataFrame, subscriptions: DataFrame, end_dates, horizon_days: int, day_col: str = "dt") -> DataFrame:
    """Log rows of users whose paid period ends on an end date, in [end - h, end]."""
    dates = as_dates(end_dates)
    cohort = paid_end_cohort(subscriptions, dates)
    logs = known_users(log).where(F.col(day_col).between(dates[0] - _days(horizon_days), dates[-1]))
    logs = logs.withColumnRenamed("user_id", "_uid")
    day = F.col(day_col)
    end = F.col("paid_subscription_end_date")
    on = (F.col("_uid") == F.col("user_id")) & (day <= end) & (F.datediff(end, day) <= horizon_days)
    joined = join_small_side(logs, cohort, on).drop("_uid")
    joined = joined.withColumn("_offset", F.datediff(end, day))
    return joined.withColumn("_reach", F.col("_offset"))


def last_n_features(
    log: DataFrame,
    subscriptions: DataFrame,
    measures: list[M.Measure],
    end_dates,
    horizon_days: int,
    bucket: str = DAY,
    day_col: str = "dt",
) -> DataFrame:
    """Measures per user, paid end and bucket (``days_until_cancel`` or ``weeks_until_cancel``)."""
    rows = last_n_rows(log, subscriptions, end_dates, horizon_days, day_col)
    keys = ["user_id", *DATE_COLS]
    if bucket == DAY:
        return _aggregate_buckets(rows, keys, day_label(F.col("_offset")), "days_until_cancel", measures)
    return _aggregate_buckets(rows, keys, week_label(F.col("_offset")), "weeks_until_cancel", measures)


def first_n_daily_engagement(plays, subscriptions, signup_dates, horizon_days: int = 28) -> DataFrame:
    return first_n_features(plays, subscriptions, M.engagement_measures("daily"), signup_dates, horizon_days, DAY)


def first_n_weekly_engagement(plays, subscriptions, signup_dates, horizon_days: int = 27) -> DataFrame:
    return first_n_features(plays, subscriptions, M.distinct_playback_measures("weekly"), signup_dates, horizon_days, WEEK)


def first_n_daily_events(app_events, subscriptions, signup_dates, horizon_days: int = 28) -> DataFrame:
    """Filtered by device day ``client_dt``, labelled by arrival day ``dt``."""
    return first_n_features(
        app_events, subscriptions, M.app_event_measures(), signup_dates, horizon_days, DAY, "client_dt", "dt"
    )


def first_n_weekly_events(app_events, subscriptions, signup_dates, horizon_days: int = 27) -> DataFrame:
    return first_n_features(
        app_events, subscriptions, M.screen_measures(), signup_dates, horizon_days, WEEK, "client_dt", "dt"
    )


def last_n_daily_engagement(plays, subscriptions, end_dates, horizon_days: int = 56) -> DataFrame:
    return last_n_features(plays, subscriptions, M.engagement_measures("daily"), end_dates, horizon_days, DAY)


def last_n_weekly_engagement(plays, subscriptions, end_dates, horizon_days: int = 55) -> DataFrame:
    return last_n_features(plays, subscriptions, M.distinct_playback_measures("weekly"), end_dates, horizon_days, WEEK)


def last_n_daily_events(app_events, subscriptions, end_dates, horizon_days: int = 56) -> DataFrame:
    return last_n_features(app_events, subscriptions, M.app_event_measures(), end_dates, horizon_days, DAY, "client_dt")


def last_n_weekly_events(app_events, subscriptions, end_dates, horizon_days: int = 55) -> DataFrame:
    return last_n_features(app_events, subscriptions, M.screen_measures(), end_dates, horizon_days, WEEK, "client_dt")


# Cumulative snapshot windows: last_{w}w covers [D - 7w, D - 1].


def snapshot_rows(
    log: DataFrame,
    snapshot_dates,
    horizon_weeks: int = 52,
    windows=SNAPSHOT_WINDOWS,
    day_col: str = "dt",
    id_prefix: str | None = None,
) -> DataFrame:
    """Log rows repeated once per (snapshot date, window) that holds them.

    Adds ``snapshot_date`` and ``weeks_before_snapshot``. Only windows of at
    most ``horizon_weeks`` weeks appear.
    """
    dates = as_dates(snapshot_dates)
    ws = active_windows(windows, horizon_weeks)
    if not ws:
        return None
    span = 7 * ws[-1]
    day = F.col(day_col)
    rows = known_users(log, id_prefix).where(day.between(dates[0] - _days(span), dates[-1] - _days(1)))
    if len(dates) == 1:
        rows = rows.withColumn("snapshot_date", F.lit(dates[0]))
    else:
        fitting = F.filter(
            F.array(*[F.lit(d) for d in dates]),
            lambda d: (day < d) & (F.datediff(d, day) <= span),
        )
        rows = rows.withColumn("snapshot_date", F.explode(fitting))
    offset = F.datediff(F.col("snapshot_date"), day)
    holding = F.filter(F.array(*[F.lit(w) for w in ws]), lambda w: offset <= w * 7)
    rows = rows.withColumn("_w", F.explode(holding))
    return rows.withColumn("weeks_before_snapshot", F.concat(F.lit("last_"), F.col("_w").cast("string"), F.lit("w")))


def snapshot_features(
    log: DataFrame,
    measures: list[M.Measure],
    snapshot_dates,
    horizon_weeks: int = 52,
    windows=SNAPSHOT_WINDOWS,
    day_col: str = "dt",
    id_prefix: str | None = None,
) -> DataFrame:
    """Measures per user, snapshot date and cumulative window ``last_{w}w``.

    Built-in measure kinds go through the compact cumulative plan of
    ``windows.cumulative_features``; custom aggregates, which cannot be
    merged, are computed over rows repeated per window.
    """
    keys = ["user_id", "snapshot_date", "weeks_before_snapshot"]
    ws = active_windows(windows, horizon_weeks)
    if not ws:
        return _empty_like(log, keys, measures, day_col)
    if all(m.kind != M.CUSTOM for m in measures):
        return cumulative_features(
            log, measures, snapshot_dates, [7 * w for w in ws], [window_label(w) for w in ws],
            "weeks_before_snapshot", day_col, id_prefix,
        )
    rows = snapshot_rows(log, snapshot_dates, horizon_weeks, windows, day_col, id_prefix)
    return rows.groupBy(*keys).agg(*M.aggregates(measures))


def _empty_like(log: DataFrame, keys, measures, day_col) -> DataFrame:
    base = log.where(F.lit(False)).withColumn("snapshot_date", F.col(day_col))
    base = base.withColumn("weeks_before_snapshot", F.lit(window_label(0)))
    return base.groupBy(*keys).agg(*M.aggregates(measures))


def snapshot_engagement(plays, snapshot_dates, horizon_weeks=52, windows=SNAPSHOT_WINDOWS, id_prefix="USER"):
    return snapshot_features(
        plays, M.engagement_measures("daily", with_ratio=False), snapshot_dates, horizon_weeks, windows, "dt", id_prefix
    )


def approx_snapshot_engagement(
    plays, snapshot_dates, horizon_weeks=52, windows=SNAPSHOT_WINDOWS, id_prefix="USER", rsd: float = 0.01
):
    ms = [m.approximate(rsd) for m in M.engagement_measures("daily", with_ratio=False)]
    return snapshot_features(plays, ms, snapshot_dates, horizon_weeks, windows, "dt", id_prefix)


def snapshot_distinct_engagement(plays, snapshot_dates, horizon_weeks=52, windows=(52,), id_prefix="USER"):
    return snapshot_features(
        plays, M.distinct_playback_measures("weekly"), snapshot_dates, horizon_weeks, windows, "dt", id_prefix
    )


def snapshot_app_events(app_events, snapshot_dates, horizon_weeks=52, windows=SNAPSHOT_WINDOWS, id_prefix="USER"):
    return snapshot_features(
        app_events, M.app_event_measures(with_email=False), snapshot_dates, horizon_weeks, windows, "client_dt", id_prefix
    )


def snapshot_distinct_app_events(app_events, snapshot_dates, horizon_weeks=52, windows=(52,), id_prefix="USER"):
    return snapshot_features(
        app_events, M.screen_measures(), snapshot_dates, horizon_weeks, windows, "client_dt", id_prefix
    )


def snapshot_message_events(messages, snapshot_dates, horizon_weeks=52, windows=SNAPSHOT_WINDOWS, id_prefix="USER"):
    return snapshot_features(
        messages, M.message_measures(), snapshot_dates, horizon_weeks, windows, "dt", id_prefix
    )
