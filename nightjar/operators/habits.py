"""Per-user habits: top category picks, streaks of active days and recency.

None of these sorts a user's raw rows. Each first collapses rows to a small
grain with map-side partial aggregation (one row per user and value, or per
user and day), so an account holding a large share of all rows costs no more
than any other at the final step.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightjar.functions.buckets import as_dates
from nightjar.functions.ids import known_users
from nightjar.functions.measures import QUALIFIED_PLAY_MS
from nightjar.operators.features import trailing_rows

RECENT = "most_recent"
PLAYED = "most_playback"
FREQUENT = "most_freq"
PICKS = (RECENT, PLAYED, FREQUENT)


def category_picks(
    plays: DataFrame,
    cols,
    snapshot_date,
    horizon_days: int = 28,
    min_playback_ms: int = QUALIFIED_PLAY_MS,
) -> DataFrame:
    """Most recent, most played and most frequent value of each column per user.

    One row per user with any play in [D - h, D - 1], with
    ``most_recent_{col}``, ``most_playback_{col}`` and ``most_freq_{col}`` for
    every column, plus ``_qualified`` (the user has a play over
    ``min_playback_ms``).

    * recent: among qualified plays, the latest day; of that day's values the
      smallest, NULL only if all are NULL. Time of day is ignored.
    * playback: the value with the largest sum of known playback (all plays;
      a value with no known playback ranks last).
    * frequent: the value with the most qualified plays.

    NULL is a value of its own. Ties go to the smallest value in binary order,
    NULL last.
    """
    cols = [cols] if isinstance(cols, str) else list(cols)
    rows = trailing_rows(plays, snapshot_date, horizon_days)
    qualified = F.col("playback_ms") > F.lit(min_playback_ms)
    stacked = rows.select(
        "user_id",
        "snapshot_date",
        "dt",
        "playback_ms",
        qualified.alias("_q"),
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("k"), F.col(c).cast("string").alias("v")) for i, c in enumerate(cols)])
        ).alias("_kv"),
    )
    per_value = stacked.groupBy("user_id", "snapshot_date", F.col("_kv.k").alias("k"), F.col("_kv.v").alias("v")).agg(
        F.sum("playback_ms").alias("playback"),
        F.count_if(F.col("_q")).alias("qualified_plays"),
        F.max(F.when(F.col("_q"), F.col("dt"))).alias("last_qualified_day"),
    )
    value_last = [F.col("v").isNull(), F.col("v")]
    has_q = F.col("qualified_plays") > 0
    recent_key = F.when(has_q, F.struct(F.negative(F.unix_date(F.col("last_qualified_day"))), *value_last))
    played_key = F.struct(F.col("playback").isNull(), F.negative(F.col("playback")), *value_last)
    frequent_key = F.when(has_q, F.struct(F.negative(F.col("qualified_plays")), *value_last))
    aggs = [F.max(has_q).alias("_qualified")]
    for i, c in enumerate(cols):
        mine = F.col("k") == i
        aggs.append(F.min_by(F.when(mine, F.col("v")), F.when(mine, recent_key)).alias(f"{RECENT}_{c}"))
        aggs.append(F.min_by(F.when(mine, F.col("v")), F.when(mine, played_key)).alias(f"{PLAYED}_{c}"))
        aggs.append(F.min_by(F.when(mine, F.col("v")), F.when(mine, frequent_key)).alias(f"{FREQUENT}_{c}"))
    return per_value.groupBy("user_id", "snapshot_date").agg(*aggs)


def _single_pick(plays, col, snapshot_date, horizon_days, pick, min_playback_ms, qualified_only):
    picks = category_picks(plays, [col], snapshot_date, horizon_days, min_playback_ms)
    if qualified_only:
        picks = picks.where(F.col("_qualified"))
    return picks.select("user_id", "snapshot_date", f"{pick}_{col}")


def most_recent_category(plays, col="content_type", snapshot_date=None, horizon_days=28, min_playback_ms=QUALIFIED_PLAY_MS):
    return _single_pick(plays, col, snapshot_date, horizon_days, RECENT, min_playback_ms, True)


def most_played_category(plays, col="content_type", snapshot_date=None, horizon_days=28):
    return _single_pick(plays, col, snapshot_date, horizon_days, PLAYED, QUALIFIED_PLAY_MS, False)


def most_frequent_category(plays, col="content_type", snapshot_date=None, horizon_days=28, min_playback_ms=QUALIFIED_PLAY_MS):
    return _single_pick(plays, col, snapshot_date, horizon_days, FREQUENT, min_playback_ms, True)


def category_preferences(plays, snapshot_date, horizon_days=28, cols=("content_type", "content_id", "playlist_id")):
    """All three picks for several columns in one row per user with any play."""
    picks = category_picks(plays, list(cols), snapshot_date, horizon_days)
    out = ["user_id", "snapshot_date"]
    for c in cols:
        out += [f"{RECENT}_{c}", f"{PLAYED}_{c}", f"{FREQUENT}_{c}"]
    return picks.select(*out)


# Streaks of consecutive active days.


def _runs(days: DataFrame, keys: list[str]) -> DataFrame:
    """Group distinct (keys, dt) rows into maximal runs of consecutive days.

    Consecutive days minus their rank within the keys give one constant per
    run. The window sorts at most one row per user and day.
    """
    w = Window.partitionBy(*keys).orderBy("dt")
    return days.withColumn("_run", F.date_sub(F.col("dt"), F.row_number().over(w)))


def longest_run(days: Column) -> Column:
    """Length of the longest run of ones in a text of zeros and ones."""
    return F.array_max(F.transform(F.split(days, "0+"), F.length)).cast("bigint")


def activity_streaks(plays: DataFrame) -> DataFrame:
    """Every maximal run of consecutive play days per user over the whole log."""
    days = known_users(plays).groupBy("user_id", "dt").agg(F.count(F.lit(1)).alias("_rows"))
    runs = _runs(days, ["user_id"]).groupBy("user_id", "_run").agg(
        F.min("dt").alias("streak_start"),
        F.max("dt").alias("streak_end"),
        F.sum("_rows").alias("play_rows"),
    )
    return runs.select(
        "user_id",
        "streak_start",
        "streak_end",
        (F.datediff("streak_end", "streak_start") + 1).cast("int").alias("streak_days"),
        "play_rows",
    )


def streak_and_recency(plays: DataFrame, snapshot_dates, horizon_weeks: int = 52, id_prefix: str | None = "USER") -> DataFrame:
    """Longest play streak and days since the last play, per user and snapshot.

    Both look at distinct play days in [D - 7W - 1, D - 1], one day more than
    the W-week window. Columns: ``longest_streak_last{W}weeks`` and
    ``days_since_last_playback``.
    """
    dates = as_dates(snapshot_dates)
    span = 7 * int(horizon_weeks) + 1
    day = F.col("dt")
    rows = known_users(plays, id_prefix).where(
        day.between(dates[0] - _dt.timedelta(days=span), dates[-1] - _dt.timedelta(days=1))
    )
    days = rows.select("user_id", "dt").distinct()
    if len(dates) == 1:
        days = days.withColumn("snapshot_date", F.lit(dates[0]))
    else:
        fitting = F.filter(F.array(*[F.lit(d) for d in dates]), lambda d: (day < d) & (F.datediff(d, day) <= span))
        days = days.withColumn("snapshot_date", F.explode(fitting))
    runs = _runs(days, ["user_id", "snapshot_date"]).groupBy("user_id", "snapshot_date", "_run").agg(
        F.count(F.lit(1)).alias("_len"), F.max("dt").alias("_last")
    )
    return runs.groupBy("user_id", "snapshot_date").agg(
        F.max("_len").alias(f"longest_streak_last{int(horizon_weeks)}weeks"),
        F.datediff(F.col("snapshot_date"), F.max("_last")).alias("days_since_last_playback"),
    )


def longest_streak(plays, snapshot_dates, horizon_weeks=52, id_prefix="USER") -> DataFrame:
    out = streak_and_recency(plays, snapshot_dates, horizon_weeks, id_prefix)
    return out.select("user_id", "snapshot_date", f"longest_streak_last{int(horizon_weeks)}weeks")


def days_since_last_playback(plays, snapshot_dates, horizon_weeks=52, id_prefix="USER") -> DataFrame:
    """Days from the latest play day in [D - 7W - 1, D - 1] to D; one aggregate."""
    dates = as_dates(snapshot_dates)
    span = 7 * int(horizon_weeks) + 1
    day = F.col("dt")
    rows = known_users(plays, id_prefix).where(
        day.between(dates[0] - _dt.timedelta(days=span), dates[-1] - _dt.timedelta(days=1))
    )
    if len(dates) == 1:
        rows = rows.withColumn("snapshot_date", F.lit(dates[0]))
    else:
        fitting = F.filter(F.array(*[F.lit(d) for d in dates]), lambda d: (day < d) & (F.datediff(d, day) <= span))
        rows = rows.withColumn("snapshot_date", F.explode(fitting))
    return rows.groupBy("user_id", "snapshot_date").agg(
        F.datediff(F.col("snapshot_date"), F.max("dt")).alias("days_since_last_playback")
    )
