"""Drift between two sets of features equals a direct computation on small frames."""

import math

import numpy as np

from nightjar.operators.drift import feature_drift

SCHEMA = "a double, b bigint, c double"


def finite(values):
    return sorted(round(float(v), 12) for v in values if v is not None and math.isfinite(v))


def distance(x, y):
    if not x or not y:
        return None
    at = sorted({*x, *y})
    return float(np.abs(np.searchsorted(x, at, side="right") / len(x) - np.searchsorted(y, at, side="right") / len(y)).max())


def test_equals_direct_computation(spark):
    rng = np.random.default_rng(5)
    old = [(float(rng.normal()), int(rng.integers(4)), None) for _ in range(400)] + [(math.nan, None, math.inf)] * 7
    new = [(float(rng.normal(0.4)), int(rng.integers(2, 6)), 1.5) for _ in range(300)] + [(-math.inf, 3, None)] * 5
    got = {r["feature"]: r for r in feature_drift(spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA), ["a", "b", "c"]).collect()}
    back = {r["feature"]: r for r in feature_drift(spark.createDataFrame(new, SCHEMA), spark.createDataFrame(old, SCHEMA), ["a", "b", "c"]).collect()}
    assert set(got) == {"a", "b", "c"}
    for i, name in enumerate("abc"):
        x, y, row = finite(r[i] for r in old), finite(r[i] for r in new), got[name]
        assert (row["baseline_values"], row["current_values"]) == (len(x), len(y))
        assert math.isclose(row["baseline_missing_share"], 1 - len(x) / len(old), abs_tol=1e-12)
        assert math.isclose(row["current_mean"], np.mean(y), rel_tol=1e-9)
        expected = distance(x, y)
        assert row["ks_distance"] is None if expected is None else math.isclose(row["ks_distance"], expected, abs_tol=1e-12)
        assert row["ks_distance"] == back[name]["ks_distance"]


def test_empty_sides_give_a_row_for_every_feature(spark):
    none = spark.createDataFrame([], SCHEMA)
    rows = feature_drift(none, none, ["a", "b", "c"]).collect()
    assert sorted(r["feature"] for r in rows) == ["a", "b", "c"]
    assert all(r["baseline_values"] == 0 and r["baseline_missing_share"] is None and r["ks_distance"] is None for r in rows)


def test_users_are_spread_before_they_become_a_row_per_feature(spark):
    frame = spark.createDataFrame([(1.0, 2, 3.0), (None, 4, 5.0)], SCHEMA)
    plan = feature_drift(frame, frame, ["a", "b", "c"])._jdf.queryExecution().toString()
    assert "REPARTITION_BY_NUM" in plan
