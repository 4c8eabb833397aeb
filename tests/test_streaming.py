"""Streaming rollups equal the batch rollups, across batches, restarts and replays."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from nightjar.operators import rollups as R
from nightjar.sources.logs import SCHEMAS, read_logs
from nightjar.operators.habits import activity_streaks
from nightjar.streaming import jobs as S
from nightjar.streaming import streaks
from nightjar.streaming.incremental import StreamPaths, daily_upsert_batch

from oracle import assert_same


def _split(src: str, out_dir: str, parts: int) -> list[str]:
    """Copy a table into ``parts`` files in its row order (late rows sit in later files)."""
    os.makedirs(out_dir, exist_ok=True)
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


def test_plays_stream_in_batches_equals_batch_rollup(spark, sf001, scratch_dir):
    src = os.path.join(scratch_dir, "plays")
    _split(os.path.join(sf001, "plays.parquet"), src, 4)
    root = os.path.join(scratch_dir, "job")
    S.streaming_daily_engagement(spark, src, root, max_files_per_trigger=1).awaitTermination()
    got = S.daily_engagement_output(spark, root)
    expected = R.daily_engagement_rollup(read_logs(spark, sf001, "plays")[0])
    assert_same(got, expected.toPandas(), ["user_id", "dt"])


def test_restart_picks_up_new_files_only(spark, sf001, scratch_dir):
    staging = os.path.join(scratch_dir, "all")
    files = _split(os.path.join(sf001, "messages.parquet"), staging, 4)
    src = os.path.join(scratch_dir, "messages")
    os.makedirs(src)
    for f in files[:2]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    root = os.path.join(scratch_dir, "job")
    S.streaming_message_counts(spark, src, root).awaitTermination()
    for f in files[2:]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    S.streaming_message_counts(spark, src, root).awaitTermination()
    # A finished stream run again reads nothing new and changes nothing.
    S.streaming_message_counts(spark, src, root).awaitTermination()
    got = S.message_counts_output(spark, root)
    expected = R.daily_message_counts(read_logs(spark, sf001, "messages")[0])
    assert_same(got, expected.toPandas(), ["user_id", "dt"])


def test_replayed_batch_is_not_counted_twice(spark, sf001, scratch_dir):
    plays = read_logs(spark, sf001, "plays")[0]
    first = plays.where(F.col("play_id") % 2 == 0)
    second = plays.where(F.col("play_id") % 2 == 1)
    paths = StreamPaths(os.path.join(scratch_dir, "job"))
    daily_upsert_batch(first, 0, paths, "dt", R.daily_engagement_rollup)
    daily_upsert_batch(second, 1, paths, "dt", R.daily_engagement_rollup)
    daily_upsert_batch(second, 1, paths, "dt", R.daily_engagement_rollup)
    got = S.daily_engagement_output(spark, paths.root)
    assert_same(got, R.daily_engagement_rollup(plays).toPandas(), ["user_id", "dt"])


def test_app_events_split_on_time_and_late(spark, sf001, scratch_dir):
    src = os.path.join(scratch_dir, "app_events")
    _split(os.path.join(sf001, "app_events.parquet"), src, 3)
    root = os.path.join(scratch_dir, "job")
    S.streaming_app_event_counts(spark, src, root, max_files_per_trigger=1).awaitTermination()
    app = read_logs(spark, sf001, "app_events")[0]
    on_time = app.where(F.datediff("dt", "client_dt") <= 3)
    expected = R.daily_app_event_counts(on_time)
    assert_same(S.app_event_counts_output(spark, root), expected.toPandas(), ["user_id", "client_dt"])
    late = S.app_event_late_rows(spark, root)
    assert late.count() == app.where(~(F.datediff("dt", "client_dt") <= 3)).count() > 0
    assert late.columns == [f.name for f in SCHEMAS["app_events"].fields]


def test_streaks_after_late_rows_and_a_restart(spark, sf001, scratch_dir):
    staging = os.path.join(scratch_dir, "all")
    files = _split(os.path.join(sf001, "plays.parquet"), staging, 4)
    src, root = os.path.join(scratch_dir, "plays"), os.path.join(scratch_dir, "job")
    os.makedirs(src)
    for part in (files[2:], files[:2]):  # the later half first: all of the other half comes late
        for f in part:
            os.link(f, os.path.join(src, os.path.basename(f)))
        streaks.streaming_streaks(spark, src, root, max_files_per_trigger=1).awaitTermination()
    plays = read_logs(spark, sf001, "plays")[0]
    runs = activity_streaks(plays)
    newest = plays.agg(F.max("dt")).first()[0]
    expected = runs.groupBy("user_id").agg(
        F.max("streak_end").alias("last_play_date"), F.max_by("streak_days", "streak_end").cast("long").alias("current_streak_days"),
        F.max("streak_days").cast("long").alias("longest_streak_days"), F.sum("streak_days").alias("active_days"),
        (F.datediff(F.lit(newest), F.max("streak_end")) + 1).alias("days_since_last_playback"))
    assert_same(streaks.streaks_output(spark, root), expected.toPandas(), ["user_id"])


def test_each_day_of_a_batch_is_staged_in_one_file(spark, sf0001, scratch_dir):
    src, root = os.path.join(scratch_dir, "events"), os.path.join(scratch_dir, "job")
    files = _split(os.path.join(sf0001, "app_events.parquet"), src, 4)
    batch = spark.read.parquet(files[0]).unionByName(spark.read.parquet(files[0]))
    daily_upsert_batch(batch, 0, StreamPaths(root), "client_dt", R.daily_app_event_counts)
    for folder in (StreamPaths(root).staging, StreamPaths(root).output):
        written = [os.path.dirname(f) for f in spark.read.parquet(folder).inputFiles()]
        assert len(written) == len(set(written))
