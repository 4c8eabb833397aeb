"""Feature jobs: validation before writing, idempotent reruns, restartable backfill."""

import os

import pytest
from pyspark.sql import functions as F

from nightjar.plans import catalog as C
from nightjar.plans import jobs as J
from nightjar.sources.store import read_features

from oracle import assert_same


def _logs(spark, folder):
    return C.load_logs(spark, folder, "plays", "app_events", "messages", "subscriptions")


def _stored_count(spark, path):
    from pyspark.errors import AnalysisException

    try:
        return read_features(spark, path).count()
    except AnalysisException:
        return 0


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("family,date,horizon", [
    ("weekly", "2024-01-02", 28),
    ("first_n", "2024-13-02", 28),
    ("first_n", "2024-01-02", 29),
    ("first_n", "2024-01-02", 6),
    ("last_n", "2024-01-02", 0),
    ("snapshot", "2024-01-02", -1),
    ("first_n", "2024-01-02", "x"),
])
def test_bad_arguments_fail_before_writing(spark, sf0001, scratch_dir, family, date, horizon):
    with pytest.raises(J.JobArgumentError):
        C.feature_job_entry(spark, sf0001, family, date, horizon, warehouse=scratch_dir)
    assert os.listdir(scratch_dir) == []


def test_entry_writes_both_tables(spark, sf001, scratch_dir):
    summary = {r.table_name: r for r in C.feature_job_entry(spark, sf001, warehouse=scratch_dir).collect()}
    assert summary["features__engagement_first_n_days"].columns_written == 714
    assert summary["features__events_first_n_days"].columns_written == 271
    stored = read_features(spark, os.path.join(scratch_dir, "features__engagement_first_n_days"), "signup_date")
    expected = C.first_n_engagement_table(spark, sf001)
    assert summary["features__engagement_first_n_days"].rows_written == expected.count() > 0
    assert_same(stored.select(*expected.columns), expected.toPandas(), ["user_id", "signup_date"])


def test_scheduled_run_twice_changes_nothing(spark, sf001, scratch_dir):
    first = _rows(C.scheduled_feature_run(spark, sf001, "2024-02-01", warehouse=scratch_dir))
    tables = sorted(os.listdir(scratch_dir))
    before = {t: _stored_count(spark, os.path.join(scratch_dir, t)) for t in tables}
    second = _rows(C.scheduled_feature_run(spark, sf001, "2024-02-01", warehouse=scratch_dir))
    after = {t: _stored_count(spark, os.path.join(scratch_dir, t)) for t in tables}
    assert first == second and before == after
    assert len(first) == 6
    assert {r[4] for r in first} == {714, 271, 198, 76, 1402, 531}


def test_other_dates_are_kept(spark, sf001, scratch_dir):
    logs = _logs(spark, sf001)
    J.run_family(spark, logs, "first_n", ["2024-01-02"], 28, scratch_dir)
    J.run_family(spark, logs, "first_n", ["2024-01-03"], 28, scratch_dir)
    J.run_family(spark, logs, "first_n", ["2024-01-02"], 28, scratch_dir)
    stored = read_features(spark, os.path.join(scratch_dir, "features__engagement_first_n_days"), "signup_date")
    counts = {r.signup_date.isoformat(): r["count"] for r in stored.groupBy("signup_date").count().collect()}
    single = C.first_n_engagement_table(spark, sf001, "2024-01-02").count()
    assert counts["2024-01-02"] == single and counts["2024-01-03"] > 0


def test_backfill_resumes_without_doubling(spark, sf001, scratch_dir):
    logs = _logs(spark, sf001)
    days = [f"2024-01-{d:02d}" for d in range(1, 11)]
    J.backfill(spark, logs, "first_n", days[:4], 28, scratch_dir, chunk_days=2, job_name="fill")
    progress = os.path.join(scratch_dir, "_progress", "fill")
    assert len(J.completed_dates(spark, progress)) == 4
    # A stop after writing a chunk but before recording it: the chunk is written again on resume.
    extra = J.build_table(logs, "first_n", J.ENGAGEMENT, days[4:6], 28)
    J.write_features(extra, os.path.join(scratch_dir, "features__engagement_first_n_days"), "signup_date")
    summary = J.backfill(spark, logs, "first_n", days, 28, scratch_dir, chunk_days=2, job_name="fill")
    stored = read_features(spark, os.path.join(scratch_dir, "features__engagement_first_n_days"), "signup_date")
    expected = C.cohort_backfill(spark, sf001, days[0], days[-1])
    assert_same(stored.select(*expected.columns), expected.toPandas(), ["user_id", "signup_date"])
    assert summary.where(F.col("table_name") == "features__engagement_first_n_days").agg(
        F.sum("rows_written")).first()[0] == expected.count()
    again = J.backfill(spark, logs, "first_n", days, 28, scratch_dir, chunk_days=2, job_name="fill")
    assert _rows(again) == _rows(summary)


def test_feature_table_append_history(spark, sf001, scratch_dir):
    history = C.feature_table_append(spark, sf001, warehouse=scratch_dir)
    per_date = {r.snapshot_date.isoformat(): r["count"] for r in history.groupBy("snapshot_date").count().collect()}
    first = C.trailing_engagement(spark, sf001, "2024-10-01").count()
    assert per_date["2024-10-01"] == first
    assert "most_playback_content_type" in history.columns
    assert history.where((F.col("snapshot_date") == "2024-10-01") & F.col("most_playback_content_type").isNotNull()).count() == 0


def test_empty_rerun_replaces_its_date_only(spark, sf001, scratch_dir):
    logs = _logs(spark, sf001)
    for day in ("2024-01-02", "2024-01-03"):
        J.run_family(spark, logs, "first_n", [day], 28, scratch_dir)
    nobody = J.Logs(logs.plays, logs.app_events, logs.messages, logs.subscriptions.limit(0))
    summary = J.run_family(spark, nobody, "first_n", ["2024-01-02"], 28, scratch_dir)
    assert [r.rows_written for r in summary.collect()] == [0, 0]
    stored = read_features(spark, os.path.join(scratch_dir, "features__engagement_first_n_days"), "signup_date")
    assert {r.signup_date.isoformat() for r in stored.select("signup_date").distinct().collect()} == {"2024-01-03"}


def test_equal_destinations_are_rejected(spark, sf001, scratch_dir):
    with pytest.raises(J.JobArgumentError):
        J.feature_job(spark, _logs(spark, sf001), "first_n", "2024-01-02", 28, scratch_dir, "same", "same")
    assert os.listdir(scratch_dir) == []


def test_default_location_resumes(spark, sf0001, monkeypatch):
    days = {"first_day": "2024-01-01", "horizon_days": 28, "chunk_days": 2}
    C.feature_backfill_job(spark, sf0001, last_day="2024-01-04", **days)
    built = []
    plain = J.build_tables
    monkeypatch.setattr(J, "build_tables", lambda logs, family, dates, h: built.extend(dates) or plain(logs, family, dates, h))
    C.feature_backfill_job(spark, sf0001, last_day="2024-01-06", **days)
    assert [d.isoformat() for d in built] == ["2024-01-05", "2024-01-06"]
