"""Declared schemas of the four activity logs and readers that enforce them.

Every feature job reads its inputs through ``read_log`` so that a missing
column or a changed type fails at once, with the table named, instead of
surfacing as a wrong feature value later.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PLAYS = "plays"
SUBSCRIPTIONS = "subscriptions"
APP_EVENTS = "app_events"
MESSAGES = "messages"

SCHEMAS: dict[str, T.StructType] = {
    PLAYS: T.StructType(
        [
            T.StructField("play_id", T.LongType()),
            T.StructField("user_id", T.StringType()),
            T.StructField("dt", T.DateType()),
            T.StructField("content_type", T.StringType()),
            T.StructField("content_id", T.StringType()),
            T.StructField("playlist_id", T.StringType()),
            T.StructField("device_id", T.StringType()),
            T.StructField("content_start_time", T.TimestampType()),
            T.StructField("playback_ms", T.LongType()),
            T.StructField("duration_ms", T.LongType()),
            T.StructField("content_percentage_consumed", T.DoubleType()),
        ]
    ),
    SUBSCRIPTIONS: T.StructType(
        [
            T.StructField("user_id", T.StringType()),
            T.StructField("dt", T.DateType()),
            T.StructField("free_trial_start_date", T.DateType()),
            T.StructField("free_trial_end_date", T.DateType()),
            T.StructField("paid_subscription_start_date", T.DateType()),
            T.StructField("paid_subscription_end_date", T.DateType()),
        ]
    ),
    APP_EVENTS: T.StructType(
        [
            T.StructField("event_id", T.LongType()),
            T.StructField("user_id", T.StringType()),
            T.StructField("event_type", T.StringType()),
            T.StructField("client_dt", T.DateType()),
            T.StructField("dt", T.DateType()),
            T.StructField("event_time", T.TimestampType()),
            T.StructField("session_id", T.LongType()),
            T.StructField("event_properties", T.StringType()),
        ]
    ),
    MESSAGES: T.StructType(
        [
            T.StructField("event_id", T.LongType()),
            T.StructField("user_id", T.StringType()),
            T.StructField("event_name", T.StringType()),
            T.StructField("dt", T.DateType()),
            T.StructField("event_time", T.TimestampType()),
            T.StructField("campaign_name", T.StringType()),
        ]
    ),
}

# Columns each log must carry for the feature jobs; the rest are optional.
REQUIRED: dict[str, tuple[str, ...]] = {
    PLAYS: (
        "user_id",
        "dt",
        "content_type",
        "content_id",
        "playlist_id",
        "device_id",
        "content_start_time",
        "playback_ms",
        "duration_ms",
        "content_percentage_consumed",
    ),
    SUBSCRIPTIONS: (
        "user_id",
        "dt",
        "free_trial_start_date",
        "free_trial_end_date",
        "paid_subscription_start_date",
        "paid_subscription_end_date",
    ),
    APP_EVENTS: ("user_id", "event_type", "client_dt", "dt"),
    MESSAGES: ("user_id", "event_name", "dt"),
}


class SchemaError(ValueError):
    """A log does not have the columns or types the feature jobs expect."""


def schema_problems(df: DataFrame, table: str, required_only: bool = True) -> list[str]:
    """Human-readable differences between ``df`` and the declared schema."""
    declared = SCHEMAS[table]
    wanted = REQUIRED[table] if required_only else tuple(f.name for f in declared.fields)
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name in wanted:
        expected = declared[name].dataType
        if name not in actual:
            problems.append(f"{table}.{name}: missing (expected {expected.simpleString()})")
        elif actual[name] != expected:
            problems.append(f"{table}.{name}: {actual[name].simpleString()}, expected {expected.simpleString()}")
    return problems


def validate(df: DataFrame, table: str, required_only: bool = True) -> DataFrame:
    """Return ``df`` unchanged, or raise ``SchemaError`` listing every mismatch."""
    problems = schema_problems(df, table, required_only)
    if problems:
        raise SchemaError("; ".join(problems))
    return df


def table_path(tables_dir: str, table: str) -> str:
    """Location of one log inside a folder of logs: ``{dir}/{table}.parquet``."""
    return os.path.join(tables_dir, f"{table}.parquet")


def read_log(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one log from Parquet (a file or a partitioned folder) and validate it."""
    return validate(spark.read.parquet(path), table)


def read_logs(spark: SparkSession, tables_dir: str, *tables: str) -> list[DataFrame]:
    return [read_log(spark, table_path(tables_dir, t), t) for t in tables]
