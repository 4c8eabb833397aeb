"""Late app events brought into stored churn features.

Features are stored the morning after each paid end, from the events that had
arrived by then. Events that arrive later belong to windows already stored.
``late_rows`` of a stored row says how many such events it holds. Comparing
these with the log shows which subscribers have new ones; only they are
computed again, and only their dates are written. So a repair can run at any
time and in any order, and one without new events writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.functions import measures as M
from nightjar.functions.buckets import as_dates, day_label
from nightjar.operators.cohorts import DATE_COLS, PAID_END_ANCHOR
from nightjar.operators.features import last_n_rows
from nightjar.sources.store import read_features, staged, write_features

SUBSCRIBER = ["user_id", PAID_END_ANCHOR]


def features_with_late_rows(app_events: DataFrame, subscriptions: DataFrame, end_dates, horizon_days: int, at_once: bool = False) -> DataFrame:
    """``last_n_daily_events`` plus ``late_rows``, the row's events that arrived after the paid end.

    With ``at_once``, only from events that had arrived by the paid end.
    """
    rows = last_n_rows(app_events, subscriptions, end_dates, horizon_days, "client_dt")
    late = F.col("dt") > F.col(PAID_END_ANCHOR)
    if at_once:
        rows = rows.where(~late)
    measures = [*M.app_event_measures(), M.count_of("late_rows", late)]
    return rows.groupBy("user_id", *DATE_COLS, day_label(F.col("_offset")).alias("days_until_cancel")).agg(*M.aggregates(measures))


def store_at_once(app_events: DataFrame, subscriptions: DataFrame, end_dates, horizon_days: int, path: str) -> None:
    """Write the history at ``path`` as it was known the morning after each of ``end_dates``."""
    write_features(features_with_late_rows(app_events, subscriptions, end_dates, horizon_days, at_once=True), path, PAID_END_ANCHOR)


def with_late_events(app_events: DataFrame, subscriptions: DataFrame, end_dates, horizon_days: int, stored: DataFrame) -> DataFrame:
    """Subscribers for whom the log holds another number of late events than ``stored`` does."""
    # An event in the window that came after its end came after its own day too.
    late = last_n_rows(app_events.where("dt > client_dt"), subscriptions, end_dates, horizon_days, "client_dt").where(F.col("dt") > F.col(PAID_END_ANCHOR))
    found = late.groupBy(*SUBSCRIBER).agg(F.count(F.lit(1)).alias("found"))
    known = stored.where("late_rows > 0").groupBy(*SUBSCRIBER).agg(F.sum("late_rows").alias("known"))
    return found.join(known, SUBSCRIBER, "left").where(F.col("found") != F.coalesce("known", F.lit(0))).select(*SUBSCRIBER)


def repair_late_events(spark: SparkSession, app_events: DataFrame, subscriptions: DataFrame, end_dates, horizon_days: int, path: str) -> list:
    """Bring late events into the history at ``path``; return the paid ends that were written."""
    schema = features_with_late_rows(app_events, subscriptions, end_dates, horizon_days).schema
    stored = read_features(spark, path, schema=schema).where(F.col(PAID_END_ANCHOR).isin(as_dates(end_dates)))
    touched = staged(with_late_events(app_events, subscriptions, end_dates, horizon_days, stored), "late-subscribers")
    dates = sorted(row[0] for row in touched.select(PAID_END_ANCHOR).distinct().collect())  # days of the period, at most
    if dates:
        again = features_with_late_rows(app_events, subscriptions.join(touched, SUBSCRIBER, "left_semi"), dates, horizon_days)
        kept = stored.where(F.col(PAID_END_ANCHOR).isin(dates)).join(touched, SUBSCRIBER, "left_anti")
        write_features(staged(kept.unionByName(again), "repaired-features"), path, PAID_END_ANCHOR)
    return dates


def stored_history(spark: SparkSession, path: str, schema) -> DataFrame:
    """The history at ``path`` with its columns in order."""
    return read_features(spark, path, schema=schema).select(*schema.names)
