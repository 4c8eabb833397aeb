"""Streaks and recency of every user, kept up to date as plays arrive.

Each user's active days are held in streaming state as runs of consecutive days,
at most one run for every two days of the calendar. A late day may extend a run
or join two. Repeated rows change nothing, and neither does the order of arrival.

Rows are reduced to distinct days before they are shuffled. Each micro-batch
writes the users it changed under its own id, so a batch that is replayed after
a restart replaces what it wrote.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from nightjar.sources.logs import PLAYS
from nightjar.sources.store import read_features
from nightjar.streaming.incremental import StreamPaths, stream_log

RUNS = "starts array<int>, ends array<int>"
STREAKS = "user_id string, last_day int, current_streak_days long, longest_streak_days long, active_days long"


def merged_runs(runs: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs of days, given as first and last day, with those that touch or overlap joined."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if merged and start <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def distinct_days(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.Table.from_batches([batch]).group_by(["user_id", "day"]).aggregate([]).to_batches()


def add_days(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take new days of one user into the state and give the user's current figures."""
    days = {int(day) for frame in frames for day in frame["day"]}
    runs = merged_runs([*(zip(*state.get) if state.exists else ()), *((day, day) for day in days)])
    state.update(([start for start, _ in runs], [end for _, end in runs]))
    lengths = [end - start + 1 for start, end in runs]
    yield pd.DataFrame({"user_id": [key[0]], "last_day": [runs[-1][1]], "current_streak_days": [lengths[-1]],
                        "longest_streak_days": [max(lengths)], "active_days": [sum(lengths)]})


def streaming_streaks(spark: SparkSession, plays_path: str, root: str, max_files_per_trigger=None, available_now: bool = True) -> StreamingQuery:
    """Start keeping streaks under ``root``; with ``available_now`` it stops when it has caught up."""
    paths = StreamPaths(root)
    days = stream_log(spark, plays_path, PLAYS, max_files_per_trigger).where("dt is not null").select("user_id", F.unix_date("dt").alias("day"))
    streaks = days.mapInArrow(distinct_days, "user_id string, day int").groupBy("user_id").applyInPandasWithState(add_days, STREAKS, RUNS, "update", GroupStateTimeout.NoTimeout)

    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(os.path.join(paths.output, f"batch={batch_id}"))

    writer = streaks.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", paths.checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def streaks_output(spark: SparkSession, root: str) -> DataFrame:
    """The latest figures of every user; days since the last play count to the day after the latest row of any user."""
    written = read_features(spark, StreamPaths(root).output, schema=f"{STREAKS}, batch long")
    latest = written.groupBy("user_id").agg(F.max_by(F.struct("last_day", "current_streak_days", "longest_streak_days", "active_days"), "batch").alias("s")).select("user_id", "s.*")
    newest = written.agg(F.max("last_day").alias("newest"))
    return latest.where("user_id is not null").select(
        "user_id", F.date_from_unix_date("last_day").alias("last_play_date"), "current_streak_days", "longest_streak_days", "active_days",
        (newest.scalar() + 1 - F.col("last_day")).alias("days_since_last_playback"))
