"""Wide, fixed-schema feature tables built from the long feature families.

The long output (one row per user, anchor and bucket) is pivoted with an
explicit label list, so no job runs to discover labels and the schema depends
on the parameters alone: labels absent from the data still get columns, and
labels outside the list (such as ``day-1``) are dropped. Columns are named
``{label}_{measure}`` in numeric label order.

Every table takes a list of anchor dates: one date is a daily run, many dates
are a backfill in a single job whose result equals the union of single runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.functions import measures as M
from nightjar.functions.buckets import (
    SNAPSHOT_WINDOWS,
    active_windows,
    as_date,
    day_label,
    day_labels,
    horizon_label,
    week_label,
    week_labels,
    window_labels,
)
from nightjar.operators import features as FX
from nightjar.operators.habits import longest_run
from nightjar.operators.windows import ACTIVE_DAYS, cumulative_features

FIRST_N_KEYS = ["user_id", "signup_date"]
LAST_N_KEYS = ["user_id", "paid_subscription_end_date"]
SNAPSHOT_KEYS = ["user_id", "snapshot_date"]


def pivot_fixed(long: DataFrame, keys: list[str], label_col: str, labels: list[str], measures: list[str]) -> DataFrame:
    """Pivot ``long`` into one row per ``keys`` with ``{label}_{measure}`` columns.

    ``long`` must hold at most one row per keys and label, so the aggregate
    (``first``) only moves values. Column names are set explicitly, since
    Spark names single-measure pivots differently.
    """
    aggs = [F.first(m).alias(m) for m in measures]
    wide = long.groupBy(*keys).pivot(label_col, labels).agg(*aggs)
    if len(measures) > 1:
        # Spark already names multi-measure pivot columns {label}_{measure}.
        return wide
    return wide.toDF(*keys, *[f"{lab}_{measures[0]}" for lab in labels])


def pivot_windows(long: DataFrame, keys: list[str], label_col: str, labels: list[str], measures: list[str]) -> DataFrame:
    """``pivot_fixed`` for the few windows of a snapshot.

    Spark's own pivot groups the long rows by keys and label once more before it
    widens them. They are grouped so already, and a second copy of every user,
    date and window needs much memory in a backfill of many dates.
    """
    cells = [F.max(F.when(F.col(label_col) == lab, F.col(m))).alias(f"{lab}_{m}") for lab in labels for m in measures]
    return long.groupBy(*keys).agg(*cells) if cells else long.select(*keys).distinct()


def _fill_zero(df: DataFrame, keys: list[str]) -> DataFrame:
    """NULL numeric cells become 0; keys are never numeric here, so one fill covers all."""
    return df.na.fill(0)


def _bucketed_table(rows, keys, horizon_days, daily_measures, weekly_measures):
    """Daily block over ``horizon_days`` and weekly block over ``horizon_days - 1``, from one frame.

    ``rows`` are aligned log rows with ``_offset`` (the bucket day offset) and
    ``_reach`` (the largest day offset the row's filters use). Each row goes to
    its day bucket and, when it lies within ``horizon_days - 1``, to its week
    bucket; one aggregation computes both blocks and one pivot widens them, so
    the log is scanned and joined to the cohort once. Absent values are 0.
    """
    week = F.when(F.col("_reach") <= horizon_days - 1, week_label(F.col("_offset")))
    buckets = F.array_compact(F.array(day_label(F.col("_offset")), week))
    rows = rows.withColumn("_bucket", F.explode(buckets))
    daily_names = M.names(daily_measures)
    weekly_names = M.names(weekly_measures)
    measures = daily_measures + [m for m in weekly_measures if m.name not in daily_names]
    long = rows.groupBy(*keys, "_bucket").agg(*M.aggregates(measures))
    days, weeks = day_labels(horizon_days), week_labels(horizon_days - 1)
    wide = pivot_fixed(long, keys, "_bucket", days + weeks, M.names(measures))
    # Drop the cells of measures computed for the other block (one call, not one per column).
    unwanted = [f"{lab}_{m}" for lab in days for m in M.names(measures) if m not in daily_names]
    unwanted += [f"{lab}_{m}" for lab in weeks for m in M.names(measures) if m not in weekly_names]
    return wide.drop(*unwanted).na.fill(0)


# First N days after signup.


def first_n_table(log, subscriptions, signup_dates, horizon_days, daily_measures, weekly_measures,
                  day_col="dt", label_day_col=None) -> DataFrame:
    """One row per cohort user with activity in the first ``horizon_days`` days."""
    rows = FX.first_n_rows(log, subscriptions, signup_dates, horizon_days, day_col, label_day_col)
    return _bucketed_table(rows, FIRST_N_KEYS, horizon_days, daily_measures, weekly_measures)


def first_n_engagement_table(plays, subscriptions, signup_dates, horizon_days=28) -> DataFrame:
    return first_n_table(plays, subscriptions, signup_dates, horizon_days,
                         M.engagement_measures("daily"), M.distinct_playback_measures("weekly"))


def first_n_events_table(app_events, subscriptions, signup_dates, horizon_days=28) -> DataFrame:
    return first_n_table(app_events, subscriptions, signup_dates, horizon_days,
                         M.app_event_measures(), M.screen_measures(), "client_dt", "dt")


def first_n_combined_table(plays, app_events, subscriptions, signup_dates, horizon_days=28) -> DataFrame:
    """Engagement and app-event blocks side by side for every cohort user in either."""
    e = first_n_engagement_table(plays, subscriptions, signup_dates, horizon_days)
    a = first_n_events_table(app_events, subscriptions, signup_dates, horizon_days)
    return _fill_zero(e.join(a, FIRST_N_KEYS, "full"), FIRST_N_KEYS)


# Last N days before a paid end.


def last_n_table(log, subscriptions, end_dates, horizon_days, daily_measures, weekly_measures,
                 day_col="dt") -> DataFrame:
    """One row per ending subscriber with activity in the last ``horizon_days`` days."""
    rows = FX.last_n_rows(log, subscriptions, end_dates, horizon_days, day_col)
    return _bucketed_table(rows, LAST_N_KEYS, horizon_days, daily_measures, weekly_measures)


def last_n_engagement_table(plays, subscriptions, end_dates, horizon_days=56) -> DataFrame:
    return last_n_table(plays, subscriptions, end_dates, horizon_days,
                        M.engagement_measures("daily"), M.distinct_playback_measures("weekly"))


def last_n_events_table(app_events, subscriptions, end_dates, horizon_days=56) -> DataFrame:
    return last_n_table(app_events, subscriptions, end_dates, horizon_days,
                        M.app_event_measures(), M.screen_measures(), "client_dt")


def last_n_combined_table(plays, app_events, subscriptions, end_dates, horizon_days=56) -> DataFrame:
    e = last_n_engagement_table(plays, subscriptions, end_dates, horizon_days)
    a = last_n_events_table(app_events, subscriptions, end_dates, horizon_days)
    return _fill_zero(e.join(a, LAST_N_KEYS, "full"), LAST_N_KEYS)


# Cumulative snapshot windows.


def snapshot_engagement_table(plays, snapshot_dates, horizon_weeks=52, windows=SNAPSHOT_WINDOWS,
                              id_prefix="USER", habit_weeks=52) -> DataFrame:
    """Pivoted window engagement, then the longest streak and days since last play.

    Streak and recency always look back ``habit_weeks`` (one year by default)
    and one day more. They come from a window of their own, so that the log is
    read once. NULLs are kept: a user without a play in a window has NULLs there.
    """
    ms = M.engagement_measures("daily", with_ratio=False)
    weeks = active_windows(windows, horizon_weeks)
    labels = window_labels(windows, horizon_weeks)
    long = cumulative_features(plays, ms, snapshot_dates, [7 * w for w in weeks], labels, "weeks_before_snapshot", "dt", id_prefix,
                               active_days=7 * int(habit_weeks) + 1)
    long = long.withColumn("streak", longest_run(F.col(ACTIVE_DAYS))).withColumn("recency", F.locate("1", F.col(ACTIVE_DAYS)))
    wide = pivot_windows(long, SNAPSHOT_KEYS, "weeks_before_snapshot", [*labels, ACTIVE_DAYS], [*M.names(ms), "streak", "recency"])
    # Plays on the additional day alone give no row.
    in_windows = F.col(f"{ACTIVE_DAYS}_recency").isNull() | (F.col(f"{ACTIVE_DAYS}_recency") <= 7 * max(weeks, default=0))
    return wide.where(in_windows).select(
        *SNAPSHOT_KEYS, *[f"{label}_{m}" for label in labels for m in M.names(ms)],
        F.col(f"{ACTIVE_DAYS}_streak").alias(f"longest_streak_last{int(habit_weeks)}weeks"),
        F.col(f"{ACTIVE_DAYS}_recency").alias("days_since_last_playback"),
    )


def snapshot_events_table(app_events, messages, snapshot_dates, horizon_weeks=52, windows=SNAPSHOT_WINDOWS,
                          id_prefix="USER") -> DataFrame:
    """Pivoted app-event windows, left-joined to pivoted message windows.

    Users with messages but no app events in the windows have no row.
    """
    labels = window_labels(windows, horizon_weeks)
    am = M.app_event_measures(with_email=False)
    mm = M.message_measures()
    a = FX.snapshot_features(app_events, am, snapshot_dates, horizon_weeks, windows, "client_dt", id_prefix)
    m = FX.snapshot_features(messages, mm, snapshot_dates, horizon_weeks, windows, "dt", id_prefix)
    aw = pivot_windows(a, SNAPSHOT_KEYS, "weeks_before_snapshot", labels, M.names(am))
    mw = pivot_windows(m, SNAPSHOT_KEYS, "weeks_before_snapshot", labels, M.names(mm))
    return aw.join(mw, SNAPSHOT_KEYS, "left")


def snapshot_combined_table(plays, app_events, messages, snapshot_dates, horizon_weeks=52,
                            windows=SNAPSHOT_WINDOWS, id_prefix="USER") -> DataFrame:
    """Engagement and event tables side by side for every user in either; NULLs kept."""
    e = snapshot_engagement_table(plays, snapshot_dates, horizon_weeks, windows, id_prefix)
    a = snapshot_events_table(app_events, messages, snapshot_dates, horizon_weeks, windows, id_prefix)
    return e.join(a, SNAPSHOT_KEYS, "full")


# Trailing windows in wide form.


def trailing_multi_horizon_engagement(plays, snapshot_date, horizons=(7, 14, 28)) -> DataFrame:
    """Trailing engagement for several horizons in one row per user: ``last{h}d_*``.

    A user active only earlier than the shortest horizon has NULLs there.
    """
    ms = M.engagement_measures()
    long = FX.trailing_multi_horizon(plays, ms, snapshot_date, horizons)
    labels = [horizon_label(h) for h in sorted({int(h) for h in horizons})]
    return pivot_fixed(long, SNAPSHOT_KEYS, "horizon", labels, M.names(ms))


def trailing_user_profile(plays, app_events, snapshot_date, horizon_days=28, col="content_type") -> DataFrame:
    """Trailing engagement, app events and the three category picks, one row per user.

    Engagement and picks come from one pass over plays; users present in either
    log get a row, and the parts a user is absent from are NULL.
    """
    from nightjar.operators.profile import trailing_engagement_with_picks

    d = as_date(snapshot_date)
    plays_part = trailing_engagement_with_picks(plays, d, horizon_days, col)
    events = FX.trailing_events(app_events, d, horizon_days)
    joined = plays_part.join(events, SNAPSHOT_KEYS, "full")
    picks = [f"most_recent_{col}", f"most_playback_{col}", f"most_freq_{col}"]
    rest = [c for c in plays_part.columns if c not in SNAPSHOT_KEYS and c not in picks]
    return joined.select(*SNAPSHOT_KEYS, *rest, *[c for c in events.columns if c not in SNAPSHOT_KEYS], *picks)
