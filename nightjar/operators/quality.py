"""Input quality report: for each fixed check on the four logs, how many rows break it.

Each table is scanned once: every check is a conditional count in a single
aggregate, and the result is unpivoted into one row per (table, check), so
checks that find nothing still report 0. The schema of every table is
validated against its declaration before anything is counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightjar.functions.ids import ACCOUNT_PREFIX
from nightjar.functions.measures import CONTENT_TYPES, MESSAGE_EVENT_COUNTS
from nightjar.sources.logs import APP_EVENTS, MESSAGES, PLAYS, SUBSCRIPTIONS, validate

# Columns whose equal values mark copies of one row, per log; a table without
# one is deduplicated on all its columns.
ROW_IDENTITY = {PLAYS: "play_id", APP_EVENTS: "event_id", MESSAGES: "event_id", SUBSCRIPTIONS: None}

# App events whose arrival and device days are further apart than this have a broken clock.
CLOCK_TOLERANCE_DAYS = 30


def _user():
    return F.col("user_id")


def play_checks() -> list[tuple[str, Column]]:
    user = _user()
    pb, dur, pct, ct = F.col("playback_ms"), F.col("duration_ms"), F.col("content_percentage_consumed"), F.col("content_type")
    return [
        ("null_user", user.isNull()),
        ("no_prefix", user.isNotNull() & ~F.upper(user).startswith(ACCOUNT_PREFIX)),
        ("unknown_content_type", ct.isNotNull() & ~ct.isin(*CONTENT_TYPES)),
        ("bad_playback", pb.isNull() | (pb < 0)),
        ("bad_duration", dur.isNull() | (dur == 0)),
        ("bad_percentage", pct.isNull() | (pct < 0) | (pct > 100)),
    ]


def subscription_checks() -> list[tuple[str, Column]]:
    return [
        ("null_user", _user().isNull()),
        ("no_end", F.col("paid_subscription_end_date").isNull() & F.col("free_trial_end_date").isNull()),
    ]


def app_event_checks() -> list[tuple[str, Column]]:
    gap = F.datediff(F.col("dt"), F.col("client_dt"))
    return [
        ("null_user", _user().isNull()),
        ("late", F.col("dt") > F.col("client_dt")),
        ("early", F.col("dt") < F.col("client_dt")),
        ("bad_clock", F.abs(gap) > CLOCK_TOLERANCE_DAYS),
    ]


def message_checks() -> list[tuple[str, Column]]:
    names = [e for _, e in MESSAGE_EVENT_COUNTS]
    return [
        ("null_user", _user().isNull()),
        ("unknown_event_name", F.col("event_name").isNull() | ~F.col("event_name").isin(*names)),
    ]


def _long(row: DataFrame, table: str, names: list[str]) -> DataFrame:
    long = row.unpivot(["total_rows"], names, "check_name", "bad_rows")
    return long.select(
        F.lit(table).alias("table_name"),
        "check_name",
        F.col("bad_rows").cast("bigint").alias("bad_rows"),
        F.col("total_rows").cast("bigint").alias("total_rows"),
    )


def _table_report(df: DataFrame, table: str, checks) -> DataFrame:
    validate(df, table, required_only=False)
    identity = ROW_IDENTITY[table]
    distinct_rows = F.count_distinct(F.col(identity)) if identity else F.count_distinct(F.struct(*df.columns))
    row = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(cond).alias(name) for name, cond in checks],
        (F.count(F.lit(1)) - distinct_rows).alias("repeated"),
    )
    return _long(row, table, [n for n, _ in checks] + ["repeated"])


def _subscription_report(subscriptions: DataFrame) -> DataFrame:
    """Subscription checks, plus rows of a known user sharing their signup day with another row."""
    validate(subscriptions, SUBSCRIPTIONS, required_only=False)
    cols = subscriptions.columns
    signups = subscriptions.where("user_id is not null").groupBy("user_id", "dt").agg(F.count(F.lit(1)).alias("n"))
    shared = signups.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("shared_signup"))
    checks = subscription_checks()
    row = subscriptions.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(c).alias(n) for n, c in checks],
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*cols))).alias("repeated"),
    ).withColumn("shared_signup", shared.scalar())
    return _long(row, SUBSCRIPTIONS, [n for n, _ in checks] + ["repeated", "shared_signup"])


def input_quality_report(plays: DataFrame, subscriptions: DataFrame, app_events: DataFrame, messages: DataFrame):
    """One row per (table_name, check_name) with bad_rows and total_rows."""
    parts = [
        _table_report(plays, PLAYS, play_checks()),
        _subscription_report(subscriptions),
        _table_report(app_events, APP_EVENTS, app_event_checks()),
        _table_report(messages, MESSAGES, message_checks()),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
