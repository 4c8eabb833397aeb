"""Queries without a SQL restatement run on the dirty tables and keep their keys unique.

The dirty tables hold NULL ids, repeated rows, repeated keys and misspelt
categories.
"""

import pytest
from pyspark.sql import functions as F

from nightjar.plans import catalog as C

from table_folders import odd_folder

CASES = [
    (C.first_n_engagement_table, ["user_id", "signup_date"], 714),
    (C.first_n_events_table, ["user_id", "signup_date"], 271),
    (C.first_7_day_engagement_table, ["user_id", "signup_date"], 198),
    (C.first_7_day_events_table, ["user_id", "signup_date"], 76),
    (C.first_n_combined_table, ["user_id", "signup_date"], 714 + 271 - 2),
    (C.last_n_engagement_table, ["user_id", "paid_subscription_end_date"], 1402),
    (C.last_n_events_table, ["user_id", "paid_subscription_end_date"], 531),
    (C.last_n_combined_table, ["user_id", "paid_subscription_end_date"], 1402 + 531 - 2),
    (C.snapshot_engagement_table, ["user_id", "snapshot_date"], 119),
    (C.snapshot_events_table, ["user_id", "snapshot_date"], 67),
    (C.snapshot_combined_table, ["user_id", "snapshot_date"], 119 + 67 - 2),
    (C.trailing_multi_horizon_engagement, ["user_id", "snapshot_date"], 2 + 3 * 24),
    (C.approx_trailing_engagement, ["user_id", "snapshot_date"], 26),
    (C.approx_snapshot_engagement, ["user_id", "snapshot_date", "weeks_before_snapshot"], 26),
    (C.custom_measure_features, ["user_id", "signup_date", "days_from_signup"], None),
    (C.cohort_backfill, ["user_id", "signup_date"], 714),
    (C.snapshot_backfill, ["user_id", "snapshot_date"], 119),
]


@pytest.fixture(scope="module")
def odd():
    return odd_folder() or pytest.skip("no dirty tables next to the scale folders")


@pytest.mark.parametrize("query,keys,width", CASES, ids=[c[0].__name__ for c in CASES])
def test_runs_with_unique_keys(spark, odd, query, keys, width):
    df = query(spark, odd)
    if width is not None:
        assert len(df.columns) == width
    total = df.count()
    assert total > 0
    assert df.select(*keys).distinct().count() == total
    assert df.where(F.col("user_id").isNull()).count() == 0
