"""Playback credited to the message a user opened last before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightjar.functions.ids import known_users

OPEN_EVENTS = ("users_messages_email_open", "users_messages_pushnotification_open")
DAY_SECONDS = 86_400


def campaign_playback_attribution(messages: DataFrame, plays: DataFrame) -> DataFrame:
    """Opens, openers and credited playback per campaign.

    A play belongs to its user's latest open at most 24 hours before the start.
    Such an open lies in the same or the previous stretch of 24 hours, so each
    open is placed in its own stretch and the next one, and the latest open is
    found within (user, stretch). An account with a large share of all rows is
    thereby spread over as many groups as it has days.
    """
    opens = known_users(messages).where(F.col("event_name").isin(*OPEN_EVENTS))
    totals = opens.groupBy("campaign_name").agg(F.count_distinct("event_id").alias("opens"), F.count_distinct("user_id").alias("openers"))

    day = lambda at: F.floor(F.unix_seconds(at) / DAY_SECONDS)
    opened = opens.where("event_time is not null").select(
        "user_id", F.explode(F.array(day(F.col("event_time")), day(F.col("event_time")) + 1)).alias("day"),
        F.col("event_time").alias("at"), F.col("event_id").alias("order"), F.struct("event_time", "campaign_name").alias("open"),
        F.lit(None).cast("bigint").alias("playback_ms"),
    )
    played = known_users(plays).where("content_start_time is not null").select(
        "user_id", day(F.col("content_start_time")).alias("day"), F.col("content_start_time").alias("at"),
        F.lit(None).cast("bigint").alias("order"), F.lit(None).cast(opened.schema["open"].dataType).alias("open"), "playback_ms",
    )
    so_far = Window.partitionBy("user_id", "day").orderBy("at", F.col("order").asc_nulls_last())
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    credited = (
        opened.unionByName(played).withColumn("last_open", F.last("open", ignorenulls=True).over(so_far))
        .where("open is null and last_open is not null")
        .where(F.unix_micros("at") - F.unix_micros("last_open.event_time") <= DAY_SECONDS * 1_000_000)
        .groupBy(F.col("last_open.campaign_name").alias("_campaign"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("playback_ms").alias("ms"))
    )
    return totals.join(credited, F.col("campaign_name").eqNullSafe(F.col("_campaign")), "left").select(
        "campaign_name", "opens", "openers", F.coalesce("n", F.lit(0)).alias("credited_plays"),
        (F.coalesce("ms", F.lit(0)) / 60000).alias("credited_minutes"),
    )
