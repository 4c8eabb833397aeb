"""Whole-log rollups and catalogues: daily grain, calendars, id and event audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.functions import measures as M
from nightjar.functions.ids import known_users, normalized_id
from nightjar.operators.cohorts import signup_cohort
from nightjar.operators.features import trailing_rows
from nightjar.operators.windows import daily_features


def daily_engagement_rollup(plays: DataFrame) -> DataFrame:
    """Engagement per user and calendar day over the whole log (the daily grain)."""
    return daily_features(plays, M.engagement_measures("daily"))


def daily_app_event_counts(app_events: DataFrame, day_col: str = "client_dt") -> DataFrame:
    """App-event measures per user and ``day_col`` day over the whole log."""
    return daily_features(app_events, M.app_event_measures(), day_col)


def daily_message_counts(messages: DataFrame) -> DataFrame:
    """The six message counts per user and day over the whole log."""
    return known_users(messages).groupBy("user_id", "dt").agg(*M.aggregates(M.message_measures()))


def activity_calendar(plays: DataFrame, app_events: DataFrame, messages: DataFrame) -> DataFrame:
    """Rows of each log per user and day, 0 where a log has none.

    The three logs are stacked and aggregated once, so the calendar costs a
    single shuffle whatever the number of logs.
    """
    def tagged(df, day_col, i):
        flags = [F.lit(1 if j == i else 0).alias(f"_n{j}") for j in range(3)]
        return known_users(df).select("user_id", F.col(day_col).alias("day"), *flags)

    stacked = tagged(plays, "dt", 0).unionByName(tagged(app_events, "client_dt", 1)).unionByName(tagged(messages, "dt", 2))
    return stacked.groupBy("user_id", "day").agg(
        F.sum("_n0").cast("bigint").alias("plays"),
        F.sum("_n1").cast("bigint").alias("app_events"),
        F.sum("_n2").cast("bigint").alias("messages"),
    )


def trailing_playback_by_category(plays: DataFrame, snapshot_date, horizon_days: int = 28) -> DataFrame:
    """Plays and playback minutes per user and raw content type, with the type's share.

    The share divides by the user's total over all types, NULL when that total
    is 0 or unknown.
    """
    from pyspark.sql import Window

    rows = trailing_rows(plays, snapshot_date, horizon_days)
    per_type = rows.groupBy("user_id", "snapshot_date", "content_type").agg(
        F.count(F.lit(1)).alias("plays"), F.sum("playback_ms").alias("_ms")
    )
    # At most one row per user and raw type here, so the window is small.
    total = F.sum("_ms").over(Window.partitionBy("user_id", "snapshot_date"))
    return per_type.select(
        "user_id",
        "snapshot_date",
        "content_type",
        "plays",
        (F.col("_ms") / F.lit(M.MS_PER_MINUTE)).alias("playback_minutes"),
        F.try_divide(F.col("_ms"), F.when(total != 0, total)).alias("playback_share"),
    )


def event_type_catalog(app_events: DataFrame) -> DataFrame:
    """Every raw event name with its rows, users and the feature it feeds."""
    out = app_events.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("user_id").alias("users")
    )
    lower = F.lower(F.col("event_type"))
    feature = F.lit(None).cast("string")
    feature = F.when(lower.like(M.SCREEN_PATTERN), F.lit("screen")).otherwise(feature)
    feature = F.when(lower.like(M.TAB_PATTERN), F.lit("tab_screen")).otherwise(feature)
    for name, event in reversed(M.APP_EVENT_COUNTS):
        feature = F.when(lower == event, F.lit(name)).otherwise(feature)
    return out.select("event_type", lower.alias("lower_event_type"), "row_count", "users", feature.alias("feature"))


def user_id_spelling_variants(*logs: DataFrame) -> DataFrame:
    """Ids that occur in several spellings differing only in case or edge spaces.

    Raw ids are counted per log with partial aggregation first, so only one row
    per distinct raw id reaches the grouping by normalized id.
    """
    ids = None
    for log in logs:
        part = known_users(log).groupBy("user_id").agg(F.count(F.lit(1)).alias("_rows"))
        ids = part if ids is None else ids.unionByName(part)
    per_raw = ids.groupBy("user_id").agg(F.sum("_rows").alias("_rows"))
    grouped = per_raw.groupBy(normalized_id(F.col("user_id")).alias("normalized_id")).agg(
        F.sort_array(F.collect_list("user_id")).alias("spellings"),
        F.sum("_rows").cast("bigint").alias("row_count"),
    )
    return grouped.where(F.size("spellings") >= 2)


def late_event_impact(app_events: DataFrame, subscriptions: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Per signup day, cohort app events inside the first-N window that arrived after it.

    Uses every signup day present. An event counts when its device day lies in
    [S, min(S + h, end)] but it arrived more than ``h`` days after signup.
    """
    cohort = signup_cohort(subscriptions).select("user_id", "signup_date", "window_end")
    # Only events that arrived after their device day can be late; drop the rest early.
    late = known_users(app_events).where(F.col("dt") > F.col("client_dt")).withColumnRenamed("user_id", "_uid")
    day = F.col("client_dt")
    on = (
        (F.col("_uid") == F.col("user_id"))
        & (day >= F.col("signup_date"))
        & (day <= F.col("window_end"))
        & (F.datediff(day, F.col("signup_date")) <= horizon_days)
        & (F.datediff(F.col("dt"), F.col("signup_date")) > horizon_days)
    )
    return late.join(cohort, on).groupBy("signup_date").agg(
        F.count(F.lit(1)).alias("late_rows"), F.count_distinct("user_id").alias("late_users")
    )
