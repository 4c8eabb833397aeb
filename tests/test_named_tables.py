"""Catalog tables as destinations of feature jobs."""

import math

from pyspark.sql import functions as F

from nightjar.plans import catalog as C
from nightjar.sources.store import write_named_features


def test_replaces_only_the_dates_of_a_run(spark, scratch_dir):
    name = "store_tests.features"
    day = lambda d, *rows: spark.createDataFrame([(u, n) for u, n in rows], "user_id string, n bigint").select("user_id", F.to_date(F.lit(d)).alias("day"), "n")
    write = lambda df, *dates: write_named_features(df, name, "day", dates, f"{scratch_dir}/features")
    stored = lambda: sorted((r["user_id"], str(r["day"]), r["n"]) for r in spark.table(name).collect())
    write(day("2024-01-01", ("a", 1), ("b", 2)).union(day("2024-01-02", ("a", 3))), "2024-01-01", "2024-01-02")
    write(day("2024-01-02", ("c", 4)), "2024-01-02")
    assert stored() == [("a", "2024-01-01", 1), ("b", "2024-01-01", 2), ("c", "2024-01-02", 4)]
    write(day("2024-01-01"), "2024-01-01")
    assert stored() == [("c", "2024-01-02", 4)]


def test_a_new_catalog_finds_earlier_dates(spark, scratch_dir):
    rows = spark.createDataFrame([("a", 1)], "user_id string, n bigint")
    for name, date in (("store_tests.before", "2024-01-01"), ("store_tests.after", "2024-01-02")):
        write_named_features(rows.withColumn("day", F.to_date(F.lit(date))), name, "day", [date], f"{scratch_dir}/shared")
    assert spark.table("store_tests.after").count() == 2


def test_churn_tables_hold_the_daily_features(spark, sf001, scratch_dir):
    got = {(r["user_id"], str(r["paid_subscription_end_date"])): r for r in C.named_feature_tables(spark, sf001, warehouse=scratch_dir).collect()}
    seen = set()
    for query, column in ((C.last_n_daily_engagement, "playback_minutes"), (C.last_n_daily_events, "app_starts")):
        for date in ("2024-11-21", "2024-11-23"):
            daily = query(spark, sf001, date, 56).groupBy("user_id").agg(F.coalesce(F.sum(column), F.lit(0)).alias("n"))
            for r in daily.collect():
                seen.add((r["user_id"], date))
                assert math.isclose(got[r["user_id"], date][column], r["n"], rel_tol=1e-9)
    assert seen and seen == {key for key in got if key[1] != "2024-11-22"}
