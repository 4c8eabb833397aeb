"""Visits to the app, from app events and plays together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightjar.functions.ids import known_users
from nightjar.operators.joins import over_all_tasks

GAP_MINUTES = 30
DAY_MICROS = 86_400_000_000


def _numbered(spans: DataFrame, keys: list[str], order: list[str], gap: int) -> DataFrame:
    """Number spans of time so that those at most ``gap`` apart, directly or through others, share a number."""
    along = Window.partitionBy(*keys).orderBy(*order)
    latest = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("start") - latest > gap, F.lit(True)).cast("int")
    return spans.withColumn("_starts", starts).withColumn("_session", F.sum("_starts").over(along.rowsBetween(Window.unboundedPreceding, 0)))


def app_sessions(plays: DataFrame, app_events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per visit: a new one begins more than ``gap_minutes`` after everything before it has ended.

    Visits are first put together within (user, day), so that an account with a
    large share of all rows is spread over its days. What is left of a day is
    at most one visit per gap; these are joined across midnight.
    """
    at = lambda c: F.unix_micros(F.col(c))
    length = F.greatest(F.coalesce("playback_ms", F.lit(0)), F.lit(0)) * 1000
    kind = lambda is_play: [F.lit(int(not is_play)).cast("long").alias("app_events"), F.lit(int(is_play)).cast("long").alias("plays")]
    activities = (
        known_users(app_events).select("user_id", at("event_time").alias("start"), at("event_time").alias("end"), F.col("event_id").alias("id"), *kind(False))
        .unionByName(known_users(plays).select("user_id", at("content_start_time").alias("start"), (at("content_start_time") + length).alias("end"), F.col("play_id").alias("id"), *kind(True)))
        .where("start is not null").withColumn("day", F.floor(F.col("start") / DAY_MICROS))
    )
    gap = gap_minutes * 60_000_000
    same = Window.partitionBy("user_id", "day").orderBy("start", "plays", "id")  # repeated rows are neighbours
    repeated = (F.lag("id").over(same) == F.col("id")) & (F.lag("plays").over(same) == F.col("plays"))
    once = over_all_tasks(activities, "user_id", "day").withColumn("_repeated", F.coalesce(repeated, F.lit(False))).where("not _repeated")
    totals = [F.min("start").alias("start"), F.max("end").alias("end"), F.sum("app_events").alias("app_events"), F.sum("plays").alias("plays")]
    within_days = _numbered(once, ["user_id", "day"], ["start", "plays", "id"], gap).groupBy("user_id", "day", "_session").agg(*totals).drop("_session")
    visits = _numbered(over_all_tasks(within_days, "user_id"), ["user_id"], ["start"], gap).groupBy("user_id", "_session").agg(*totals)
    return visits.select("user_id", F.timestamp_micros("start").alias("session_start"), F.timestamp_micros("end").alias("session_end"), "app_events", "plays")
