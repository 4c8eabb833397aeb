"""Incremental daily rollups over an append-only log read as a stream.

Rows of any day can arrive late, and the daily measures include exact
distinct counts, which cannot be updated from a previous count. Each
micro-batch therefore:

1. writes its rows to a staging table under ``batch=<id>/``, overwriting that
   batch's folder, so a replayed batch never doubles rows;
2. lists the days the batch touched (bounded by the calendar, not the data);
3. recomputes those days from all staged rows, pruned to those day
   partitions, with the same DataFrame function the batch jobs use, and
   replaces exactly those days in the output table.

The stream's checkpoint records which files each batch read, so a restart
replays an unfinished batch with the same rows and batch id: nothing is lost
and, because every write replaces what that batch wrote, nothing is counted
twice. Work per batch grows with the days it touches, not with the history.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from nightjar.sources.logs import SCHEMAS
from nightjar.sources.store import read_features


@dataclass(frozen=True)
class StreamPaths:
    """Where one incremental job keeps its state and results."""

    root: str

    @property
    def staging(self) -> str:
        return os.path.join(self.root, "staging")

    @property
    def output(self) -> str:
        return os.path.join(self.root, "output")

    @property
    def late(self) -> str:
        return os.path.join(self.root, "late_rows")

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")


def stream_log(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a log folder (or a single Parquet file) as a stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    files = spark.read.schema(SCHEMAS[table]).parquet(path).inputFiles()
    if len(files) == 1 and os.path.basename(files[0]) == os.path.basename(path.rstrip("/")):
        # The file source lists folders; a one-character class turns a file into a glob.
        path = path[:-1] + f"[{path[-1]}]"
    return reader.parquet(path)


def _days_of(df: DataFrame, day_col: str) -> list:
    return [r[0] for r in df.select(day_col).distinct().collect() if r[0] is not None]


def _dealt_by_day(df: DataFrame, day_col: str, days: list, *spread: str) -> DataFrame:
    """``df`` with each day in few tasks, and so in few files; with fewer days than tasks, ``spread`` divides each day."""
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = -(-tasks // max(len(days), 1))
    return df.repartition(tasks, F.col(day_col), F.pmod(F.xxhash64(*spread), F.lit(parts)))


def daily_upsert_batch(
    batch: DataFrame,
    batch_id: int,
    paths: StreamPaths,
    day_col: str,
    rollup: Callable[[DataFrame], DataFrame],
    keep: Callable[[DataFrame], DataFrame] | None = None,
    late: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Process one micro-batch: stage it, then recompute the days it touched."""
    spark = batch.sparkSession
    if late is not None:
        late(batch).write.mode("overwrite").parquet(os.path.join(paths.late, f"batch={batch_id}"))
    rows = keep(batch) if keep is not None else batch
    rows = rows.where(F.col(day_col).isNotNull())
    days = _days_of(rows, day_col)
    _dealt_by_day(rows, day_col, days, *rows.columns).write.mode("overwrite").partitionBy(day_col).parquet(
        os.path.join(paths.staging, f"batch={batch_id}")
    )
    if not days:
        return
    staged_schema = T.StructType([*rows.schema.fields, T.StructField("batch", T.LongType())])
    # List only the touched days' folders of every batch, not the whole history.
    day_paths = [os.path.join(paths.staging, "batch=*", f"{day_col}={d.isoformat()}") for d in days]
    staged = spark.read.schema(staged_schema).option("basePath", paths.staging).parquet(*day_paths)
    staged = staged.where(F.col(day_col).isin(*days)).drop("batch")
    out = _dealt_by_day(rollup(staged), day_col, days, "user_id")
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day_col).parquet(paths.output)


def run_daily_upsert(
    source: DataFrame,
    paths: StreamPaths,
    day_col: str,
    rollup: Callable[[DataFrame], DataFrame],
    keep: Callable[[DataFrame], DataFrame] | None = None,
    late: Callable[[DataFrame], DataFrame] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the incremental rollup as a streaming query.

    ``available_now`` processes what is there and stops (a scheduled catch-up
    run); otherwise the query keeps running on ``processing_time`` triggers.
    """
    writer = source.writeStream.foreachBatch(
        lambda df, bid: daily_upsert_batch(df, bid, paths, day_col, rollup, keep, late)
    ).option("checkpointLocation", paths.checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_output(spark: SparkSession, paths: StreamPaths, day_col: str, schema) -> DataFrame:
    """The current daily table, keys first."""
    out = read_features(spark, paths.output, day_col, schema)
    return out.select(*[f.name for f in schema.fields])


def read_late_rows(spark: SparkSession, paths: StreamPaths, schema) -> DataFrame:
    """Rows the job set aside as late, one copy per input row."""
    return read_features(spark, paths.late, schema=schema).select(*[f.name for f in schema.fields])
