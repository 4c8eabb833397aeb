"""How often the rows of a log move between tasks."""

from nightjar.plans import catalog

from shuffles import moved


def test_more_snapshots_do_not_move_more_rows(spark, sf0001):
    few, many = (catalog.snapshot_backfill(spark, sf0001, [f"2024-06-{d:02d}" for d in days]) for days in ((1, 12), range(1, 13)))
    assert moved(many) <= 1.05 * moved(few)


def test_daily_engagement_moves_each_play_twice_at_most(spark, sf0001):
    plays = spark.read.parquet(f"{sf0001}/plays.parquet").count()
    assert moved(catalog.daily_engagement_rollup(spark, sf0001)) <= 2 * plays


def test_sessions_are_not_merged_into_few_tasks(spark, sf0001):
    assert catalog.app_sessions(spark, sf0001).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
