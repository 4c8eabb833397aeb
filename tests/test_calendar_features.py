"""Late rows, visits, quantiles, event paths and id typos against plain versions and laws."""

import datetime as dt
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from nightjar.operators import every_day, paths, quantiles, repair, typos
from nightjar.operators.features import trailing_engagement
from nightjar.operators.joins import BROADCAST_ROWS_CONF
from nightjar.operators.retention import activation_features, first_week_measures
from nightjar.plans import catalog as C
from nightjar.sources.logs import SCHEMAS, read_logs

from oracle import assert_same


def files_of(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, files in os.walk(folder) for f in files if f.endswith(".parquet")}


def test_late_events_in_two_parts(spark, sf001, scratch_dir):
    app, subs = read_logs(spark, sf001, "app_events", "subscriptions")
    dates, path = [dt.date(2024, 11, d) for d in range(1, 31)], f"{scratch_dir}/history"
    arrived = app.where("dt <= '2024-11-20' or event_id % 2 = 0")
    repair.store_at_once(app, subs, dates, 56, path)
    before = files_of(path)
    assert repair.repair_late_events(spark, app.where("dt < '2024-01-01'"), subs, dates, 56, path) == [] and files_of(path) == before
    written = repair.repair_late_events(spark, arrived, subs, dates, 56, path) + repair.repair_late_events(spark, app, subs, dates, 56, path)
    after = files_of(path)
    kept = {f: t for f, t in before.items() if not any(f"={day}/" in f for day in written)}
    assert written and kept and kept.items() <= after.items()
    assert repair.repair_late_events(spark, app, subs, dates, 56, path) == [] and files_of(path) == after
    whole = repair.features_with_late_rows(app, subs, dates, 56)
    keys = ["user_id", "paid_subscription_end_date", "days_until_cancel"]
    assert_same(repair.stored_history(spark, path, whole.schema), whole.toPandas(), keys)


def test_every_day_equals_single_days(spark, sf001):
    plays = read_logs(spark, sf001, "plays")[0]
    every = every_day.engagement_for_every_day(plays, "2024-02-20", "2024-03-05", 7).cache()
    for day in ("2024-02-20", "2024-03-01", "2024-03-05"):
        assert_same(every.where(F.col("snapshot_date") == day), trailing_engagement(plays, day, 7).toPandas(), ["user_id"])
    every.unpersist()


def test_quantiles_are_close(spark):
    rng = random.Random(1)
    day = dt.date(2024, 12, 1)
    rows = [("USER_1", day - dt.timedelta(days=rng.randint(1, 364)), rng.choice([0, -5, rng.randint(0, 1000), int(rng.lognormvariate(12, 2))])) for _ in range(30_000)]
    rows += [("user_2", day - dt.timedelta(days=8), 7), ("USER_3", day - dt.timedelta(days=1), None), ("guest", day - dt.timedelta(days=1), 9), (None, day, 1)]
    plays = spark.createDataFrame(rows, "user_id string, dt date, playback_ms long")
    got = {(r["user_id"], r["weeks_before_snapshot"]): r for r in quantiles.playback_length_quantiles(plays.repartition(20), day).collect()}
    assert {k for k in got if k[0] == "user_2"} == {("user_2", f"last_{w}w") for w in (4, 8, 26, 52)} and got.keys() - {("user_2", f"last_{w}w") for w in (4, 8, 26, 52)} == {("USER_1", f"last_{w}w") for w in (1, 4, 8, 26, 52)}
    assert tuple(got["user_2", "last_4w"])[3:] == (1, 7, 7, 7)
    for weeks in (1, 4, 8, 26, 52):
        lengths = [ms for user, at, ms in rows if user == "USER_1" and (day - at).days <= 7 * weeks]
        row = got["USER_1", f"last_{weeks}w"]
        assert row["plays"] == len(lengths)
        for q, v in zip((0.5, 0.9, 0.99), tuple(row)[4:]):
            assert sum(x < v for x in lengths) / len(lengths) <= q + 0.01 and sum(x <= v for x in lengths) / len(lengths) >= q - 0.01


def plain_paths(app, members):
    """Every pattern of every user, by looking at all combinations of events."""
    found, users = {}, {r["user_id"]: r for r in members}
    log = {}
    for event in {r["event_id"]: r for r in app}.values():
        user = users.get(event["user_id"])
        if user and 0 <= (user["path_end"] - event["client_dt"]).days <= 56:
            log.setdefault(event["user_id"], []).append((event["event_time"], event["event_id"], event["event_type"].lower()))
    for user, events in log.items():
        names = [name for _, _, name in sorted(events)]
        ending = [set(), set(), set()]
        for name in names:
            ending[2] |= {(*p, name) for p in ending[1]}
            ending[1] |= {(*p, name) for p in ending[0]}
            ending[0].add((name,))
        for pattern in itertools.chain(*ending):
            found.setdefault(pattern, [0, 0])[not users[user]["leaver"]] += 1
    leavers = sum(r["leaver"] for r in members)
    return {p: (a, b, a / leavers, b / (len(members) - leavers)) for p, (a, b) in found.items() if 20 * a >= leavers and a}


def test_paths_equal_all_combinations(spark, sf001):
    app, subs = read_logs(spark, sf001, "app_events", "subscriptions")
    members = paths.leavers_and_stayers(subs, "2024-11-01", "2024-11-30", "2024-12-31", "2024-10-05")
    got = {tuple(r["pattern"]): tuple(r)[1:] for r in C.cancellation_paths(spark, sf001).collect()}
    expected = plain_paths(app.where("user_id is not null and client_dt between '2024-09-01' and '2024-11-30'").collect(), members.collect())
    assert got.keys() == expected.keys() and len({len(p) for p in got}) == 3
    assert all(got[p] == pytest.approx(expected[p]) for p in got)
    nobody = spark.createDataFrame([], SCHEMAS["subscriptions"])
    assert paths.event_paths(app, paths.leavers_and_stayers(nobody, "2024-11-01", "2024-11-30", "2024-12-31", "2024-10-05")).count() == 0


def test_ids_one_edit_from_a_busy_account(spark):
    # Ids are made up for the test.
    busy = ["USER_0123", "USER_0124", "USER_9999"]
    rare = {"USER_012": ("USER_0123", 2), "USER_0125": ("USER_0123", 2), "USSER_9999": ("USER_9999", 1), "USER_9998": None, "USER_99": None, "x": None, "": None}
    subs = spark.createDataFrame([(u,) for u in [*busy, "USER_9998", None]], "user_id string")
    log = spark.createDataFrame([(u,) for u in busy * 20 + ["USER_0123", None] + [*rare]], "user_id string")
    got = {r["user_id"]: (r["likely_id"], r["candidates"]) for r in typos.mistyped_user_ids(subs, log, log.limit(0)).collect()}
    assert got == {user: found for user, found in rare.items() if found}


def test_activation_by_shuffle_and_without_signups(spark, sf001):
    """A cohort too large to broadcast gives the same features; no signups give none."""
    expected = C.onboarding_activation(spark, sf001).toPandas()
    spark.conf.set(BROADCAST_ROWS_CONF, "0")
    try:
        assert_same(C.onboarding_activation(spark, sf001), expected, ["user_id", "signup_date"])
    finally:
        spark.conf.unset(BROADCAST_ROWS_CONF)
    plays = read_logs(spark, sf001, "plays")[0]
    nobody = spark.createDataFrame([], SCHEMAS["subscriptions"])
    assert activation_features(nobody, [(plays, "dt", first_week_measures()[0])]).count() == 0
