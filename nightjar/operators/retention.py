"""What becomes of signups: weekly retention and first-week activation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.functions import measures as M
from nightjar.functions.buckets import as_date
from nightjar.functions.ids import known_users
from nightjar.operators.cohorts import SIGNUP_ANCHOR, dedupe_subscriptions, signup_cohort
from nightjar.operators.joins import join_small_side
from nightjar.sources.store import staged

KEYS = ["user_id", SIGNUP_ANCHOR]


def signup_retention(plays: DataFrame, subscriptions: DataFrame, as_of) -> DataFrame:
    """Share of each month's signups who play in week 1, 2, ... after their signup day.

    A signup counts in the weeks that ended by ``as_of``. Members due are
    counted from signups per day, without the log. The log is reduced to one row
    per user and day before it meets the signups.
    """
    as_of = as_date(as_of)
    members = dedupe_subscriptions(subscriptions).select("user_id", F.col("dt").alias(SIGNUP_ANCHOR))
    month = F.trunc(SIGNUP_ANCHOR, "month").alias("signup_month")
    full_weeks = F.floor((F.datediff(F.lit(as_of), SIGNUP_ANCHOR) + 1) / 7).cast("int")
    by_day = members.groupBy(SIGNUP_ANCHOR).agg(F.count(F.lit(1)).alias("n")).where(full_weeks >= 1)
    due = by_day.select(month, "n", F.explode(F.sequence(F.lit(1), full_weeks)).alias("week"))
    due = due.groupBy("signup_month", "week").agg(F.sum("n").alias("due_members"))

    days = known_users(plays).where(F.col("dt") <= F.lit(as_of)).select("user_id", F.col("dt").alias("day")).distinct()
    week = (F.floor(F.datediff("day", SIGNUP_ANCHOR) / 7) + 1).cast("int")
    active = members.join(days, "user_id").where(F.col("day") >= F.col(SIGNUP_ANCHOR)).withColumn("week", week)
    active = active.where(F.col("week") <= full_weeks).select(*KEYS, "week").distinct()
    retained = active.groupBy(month, "week").agg(F.count(F.lit(1)).alias("retained_members"))
    kept = F.coalesce("retained_members", F.lit(0))
    return due.join(retained, ["signup_month", "week"], "left").select(
        "signup_month", "week", "due_members", kept.alias("retained_members"), (kept / F.col("due_members")).alias("retention")
    )


def activation_features(subscriptions: DataFrame, logs: Iterable[tuple[DataFrame, str, list[M.Measure]]],
                        horizon_days: int = 7) -> DataFrame:
    """The caller's measures over the first days of every signup, one row per user and signup day.

    ``logs`` holds (log, day column, measures) for each log. Rows count from the
    signup day to ``horizon_days`` later or the end of the subscription; where
    the log also has an arrival day ``dt``, it is held to the same horizon.
    Measures may use ``signup_date``. Users without any row are left out;
    counts of a log without rows are 0, other measures NULL.

    Logs are read from the first signup day to the end of the last window. A
    window touches at most two stretches of its own length, so rows meet
    signups under (user, stretch), which spreads an account with a large share of all rows.
    """
    stretch = lambda day: F.floor(F.unix_date(day) / (horizon_days + 1))
    signups, result, counts = staged(signup_cohort(subscriptions).select(*KEYS, "window_end"), "signups"), None, []
    first, last = signups.agg(F.min(SIGNUP_ANCHOR), F.date_add(F.max(SIGNUP_ANCHOR), horizon_days)).first()
    touched = F.array_distinct(F.array(stretch(F.col(SIGNUP_ANCHOR)), stretch(F.date_add(SIGNUP_ANCHOR, horizon_days))))
    cohort = signups.withColumn("_stretch", F.explode(touched))
    for log, day_col, measures in logs:
        rows = known_users(log).where(F.col(day_col).between(F.lit(first), F.lit(last))).withColumnRenamed("user_id", "_uid")
        rows = join_small_side(rows, cohort, (F.col("_uid") == F.col("user_id")) & (stretch(F.col(day_col)) == F.col("_stretch"))).drop("_uid", "_stretch")
        rows = rows.where(F.col(day_col).between(F.col(SIGNUP_ANCHOR), F.least("window_end", F.date_add(SIGNUP_ANCHOR, horizon_days))))
        rows = rows.where(F.datediff("dt", SIGNUP_ANCHOR) <= horizon_days)
        part = rows.groupBy(*KEYS).agg(*M.aggregates(measures))
        result = part if result is None else result.join(part, KEYS, "full")
        counts += [m.name for m in measures if m.kind in (M.COUNT, M.DISTINCT, M.APPROX_DISTINCT)]
    if result is None:
        raise ValueError("at least one log is needed")
    return result.na.fill(0, counts)


def first_week_measures() -> tuple[list[M.Measure], list[M.Measure], list[M.Measure]]:
    """Activation measures over plays, app events and messages."""
    event = F.lower("event_type")
    return (
        [M.count_of("qualified_plays", F.col("playback_ms") > 10_000),
         M.aggregate_of("first_play_day", F.min(F.datediff("dt", SIGNUP_ANCHOR)))],
        [M.count_of("searches", event == "search performed"), M.count_of("content_completes", event == "content complete"),
         M.distinct_of("sessions", F.nullif("session_id", F.lit(-1)))],
        [M.distinct_of("campaigns", F.col("campaign_name")),
         M.count_of("inapp_impressions", F.col("event_name") == "users_messages_inappmessage_impression")],
    )
