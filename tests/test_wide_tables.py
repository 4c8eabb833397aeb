"""Wide tables hold exactly the long features: each cell is its bucket's value, or 0."""

import math

import pytest

from nightjar.plans import catalog as C

CASES = [
    (C.first_n_engagement_table, [(C.first_n_daily_engagement, "days_from_signup", {}),
                                  (C.first_n_weekly_engagement, "weeks_from_signup", {})], "signup_date"),
    (C.first_n_events_table, [(C.first_n_daily_events, "days_from_signup", {}),
                              (C.first_n_weekly_events, "weeks_from_signup", {})], "signup_date"),
    (C.last_n_engagement_table, [(C.last_n_daily_engagement, "days_until_cancel", {}),
                                 (C.last_n_weekly_engagement, "weeks_until_cancel", {})], "paid_subscription_end_date"),
    (C.last_n_events_table, [(C.last_n_daily_events, "days_until_cancel", {}),
                             (C.last_n_weekly_events, "weeks_until_cancel", {})], "paid_subscription_end_date"),
]

KEYS = {"user_id", "signup_date", "free_trial_start_date", "free_trial_end_date", "paid_subscription_start_date",
        "paid_subscription_end_date"}


@pytest.mark.parametrize("wide_fn,parts,anchor", CASES, ids=[c[0].__name__ for c in CASES])
def test_wide_cells_equal_long_values(spark, sf001, wide_fn, parts, anchor):
    wide = wide_fn(spark, sf001).toPandas().set_index("user_id")
    expected = {}
    for long_fn, label_col, _ in parts:
        long = long_fn(spark, sf001).toPandas()
        for _, r in long.iterrows():
            for m in long.columns:
                if m in KEYS or m == label_col:
                    continue
                col = f"{r[label_col]}_{m}"
                if col in wide.columns:
                    v = r[m]
                    expected[(r.user_id, col)] = 0.0 if v is None or (isinstance(v, float) and math.isnan(v)) else v
    users = {u for u, _ in expected}
    assert users == set(wide.index)
    measure_cols = [c for c in wide.columns if c != anchor]
    for u in wide.index:
        for c in measure_cols:
            want = expected.get((u, c), 0)
            assert wide.at[u, c] == pytest.approx(want), (u, c)


@pytest.mark.parametrize("table", [C.snapshot_engagement_table, C.snapshot_events_backfill])
def test_snapshot_windows_are_not_grouped_twice(spark, sf0001, table):
    assert "pivotfirst" not in table(spark, sf0001)._jdf.queryExecution().toString().lower()
