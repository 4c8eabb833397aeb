"""Plan shape: pruning reaches the scan, no cartesian products, no Python evaluation."""

import pytest

from nightjar.plans import catalog as C


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ALL = [
    C.trailing_engagement, C.trailing_events, C.category_preferences, C.trailing_user_profile,
    C.first_n_engagement_table, C.first_n_events_table, C.last_n_engagement_table, C.last_n_events_table,
    C.snapshot_engagement_table, C.snapshot_events_table, C.snapshot_backfill, C.cohort_backfill,
    C.activity_streaks, C.activity_calendar, C.input_quality_report, C.late_event_impact,
    C.user_id_spelling_variants, C.approx_snapshot_engagement, C.trailing_multi_horizon_engagement,
]


@pytest.mark.parametrize("query", ALL, ids=lambda q: q.__name__)
def test_no_cartesian_or_python(spark, sf0001, query):
    text = plan_text(query(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "FlatMapGroupsInPandas", "MapInPandas"):
        assert bad not in text, bad


def test_date_range_and_columns_reach_the_scan(spark, sf0001):
    df = C.trailing_engagement(spark, sf0001)
    text = plan_text(df)
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    pushed = scan.split("PushedFilters: ")[1]
    assert "GreaterThanOrEqual(dt,2024-09-03)" in pushed and "IsNotNull(user_id)" in pushed
    assert "play_id" not in scan


def test_small_cohort_is_broadcast(spark, sf0001):
    text = plan_text(C.first_n_daily_engagement(spark, sf0001))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_large_cohort_is_not_broadcast(spark, sf001):
    spark.conf.set("nightjar.broadcast.maxRows", "1")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # only a hint could broadcast now
    try:
        text = plan_text(C.first_n_daily_engagement(spark, sf001))
    finally:
        spark.conf.unset("nightjar.broadcast.maxRows")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in text and "BroadcastHashJoin" not in text


def test_wide_table_has_its_fixed_columns(spark, sf0001):
    df = C.last_n_engagement_table(spark, sf0001)
    assert len(df.columns) == 1402


def test_date_partitioned_logs_prune_partitions(spark, sf0001, scratch_dir):
    """With a log stored by day, the window becomes a partition filter."""
    from nightjar.operators import features as FX
    from nightjar.sources.logs import read_log, read_logs

    plays = read_logs(spark, sf0001, "plays")[0]
    path = f"{scratch_dir}/plays"
    plays.write.partitionBy("dt").parquet(path)
    by_day = read_log(spark, path, "plays")
    text = plan_text(FX.trailing_engagement(by_day, "2024-10-01", 28))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "PartitionFilters: [isnotnull(dt" in scan and "(dt#" in scan.split("PartitionFilters: ")[1]
    from oracle import assert_same

    expected = FX.trailing_engagement(plays, "2024-10-01", 28)
    same = FX.trailing_engagement(by_day, "2024-10-01", 28).select(*expected.columns)
    assert_same(same, expected.toPandas(), ["user_id"])
