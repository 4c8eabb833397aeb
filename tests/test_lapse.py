"""Lapse risks tell who stops playing, on data that the model has not seen."""

import datetime as dt
import os

import numpy as np

from nightjar.operators.lapse import with_lapse
from nightjar.plans import catalog as C

from table_folders import data_root


def test_ranks_and_is_calibrated(spark):
    folder = os.path.join(data_root(), "sf0.1")
    scores = C.lapse_risk_scores(spark, folder)
    rows = with_lapse(scores, C._plays(spark, folder)).select("user_id", "lapse_risk", "lapsed").toPandas()
    assert rows["user_id"].is_unique and rows["lapse_risk"].between(0, 1).all() and len(rows) >= 300
    gone = rows["lapsed"] == 1
    ranks = rows["lapse_risk"].rank()
    area = (ranks[gone].sum() - gone.sum() * (gone.sum() + 1) / 2) / (gone.sum() * (~gone).sum())
    error = np.mean((rows["lapse_risk"] - rows["lapsed"]) ** 2)
    assert area >= 0.92 and error <= 0.09, (area, error, len(rows))


def test_a_play_within_28_days_is_no_lapse(spark):
    day = dt.date(2024, 11, 1)
    users = spark.createDataFrame([(u, day) for u in "abcd"], "user_id string, snapshot_date date")
    plays = spark.createDataFrame([("a", day), ("b", day + dt.timedelta(27)), ("c", day + dt.timedelta(28)), ("d", day - dt.timedelta(1))], "user_id string, dt date")
    got = {r["user_id"]: r["lapsed"] for r in with_lapse(users, plays).collect()}
    assert got == {"a": 0.0, "b": 0.0, "c": 1.0, "d": 1.0}


def test_wide_features_are_not_sorted_for_their_labels(spark):
    day = dt.date(2024, 11, 1)
    users = spark.createDataFrame([("a", day)], "user_id string, snapshot_date date")
    plan = with_lapse(users, spark.createDataFrame([("a", day)], "user_id string, dt date"))._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
