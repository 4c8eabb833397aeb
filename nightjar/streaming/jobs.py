"""Streaming daily feature jobs over the playback, app-event and messaging feeds.

Each job keeps a daily table equal to the batch rollup of everything read so
far (see ``incremental`` for how late rows and restarts are handled).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.operators import rollups as R
from nightjar.sources.logs import APP_EVENTS, MESSAGES, PLAYS, SCHEMAS
from nightjar.streaming.incremental import StreamPaths, read_late_rows, read_output, run_daily_upsert, stream_log

# App events that arrive more than this many days after their device day are late.
ON_TIME_DAYS = 3


def _output_schema(spark: SparkSession, rollup, table: str):
    empty = spark.createDataFrame([], SCHEMAS[table])
    return rollup(empty).schema


def streaming_daily_engagement(spark: SparkSession, plays_path: str, root: str, max_files_per_trigger=None,
                               available_now: bool = True):
    """Keep per-user daily engagement current as plays arrive; late plays included."""
    paths = StreamPaths(root)
    source = stream_log(spark, plays_path, PLAYS, max_files_per_trigger)
    return run_daily_upsert(source, paths, "dt", R.daily_engagement_rollup, available_now=available_now)


def daily_engagement_output(spark: SparkSession, root: str) -> DataFrame:
    return read_output(spark, StreamPaths(root), "dt", _output_schema(spark, R.daily_engagement_rollup, PLAYS))


def _on_time(df: DataFrame) -> DataFrame:
    return df.where(F.datediff(F.col("dt"), F.col("client_dt")) <= ON_TIME_DAYS)


def _late(df: DataFrame) -> DataFrame:
    return df.where(~(F.datediff(F.col("dt"), F.col("client_dt")) <= ON_TIME_DAYS))


def streaming_app_event_counts(spark: SparkSession, app_events_path: str, root: str, max_files_per_trigger=None,
                               available_now: bool = True):
    """Count app events per user and device day, setting aside events over three days late."""
    paths = StreamPaths(root)
    source = stream_log(spark, app_events_path, APP_EVENTS, max_files_per_trigger)
    return run_daily_upsert(source, paths, "client_dt", R.daily_app_event_counts, keep=_on_time, late=_late,
                            available_now=available_now)


def app_event_counts_output(spark: SparkSession, root: str) -> DataFrame:
    return read_output(spark, StreamPaths(root), "client_dt", _output_schema(spark, R.daily_app_event_counts, APP_EVENTS))


def app_event_late_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_late_rows(spark, StreamPaths(root), SCHEMAS[APP_EVENTS])


def streaming_message_counts(spark: SparkSession, messages_path: str, root: str, max_files_per_trigger=None,
                             available_now: bool = True):
    """Count email and push events per user and day from the messaging feed."""
    paths = StreamPaths(root)
    source = stream_log(spark, messages_path, MESSAGES, max_files_per_trigger)
    return run_daily_upsert(source, paths, "dt", R.daily_message_counts, available_now=available_now)


def message_counts_output(spark: SparkSession, root: str) -> DataFrame:
    return read_output(spark, StreamPaths(root), "dt", _output_schema(spark, R.daily_message_counts, MESSAGES))
