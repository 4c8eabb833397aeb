"""Hand-worked cases: six plays of one user, and the edge cases of each rule.

All rows here are made up for the tests; expected values are worked out by
hand from the feature definitions.
"""

import datetime as dt

import pytest

from nightjar.operators import features as FX
from nightjar.operators import habits as H
from nightjar.plans import tables as TB
from nightjar.sources.logs import SCHEMAS
from nightjar.sources.store import read_features, write_features

D = dt.date


def ts(day, hh, mm=0):
    return dt.datetime(day.year, day.month, day.day, hh, mm, tzinfo=dt.timezone.utc)


def play(user, day, hh, ctype, pb, dur, pct, mm=0, cid="c1", pid=None, dev="d1", start=True):
    return (1, user, day, ctype, cid, pid, dev, ts(day, hh, mm) if start else None, pb, dur, pct)


SIX = [
    play("USER_a", D(2024, 1, 23), 17, "meditation", 60000, 400000, 15.0),
    play("USER_a", D(2024, 1, 24), 9, "meditation", 290000, 400000, 72.0),
    play("USER_a", D(2024, 1, 28), 12, "sleepcast", 1200000, 2400000, 50.0),
    play("USER_a", D(2024, 1, 29), 4, "course", 10000, 600000, 2.0),
    play("USER_a", D(2024, 1, 30), 22, "course", 600000, 600000, 100.0, mm=10),
    play("USER_a", D(2024, 1, 31), 8, "workout", 60000, 60000, 100.0),
]


@pytest.fixture()
def plays(spark):
    return spark.createDataFrame(SIX, SCHEMAS["plays"])


def subs(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["subscriptions"])


def apps(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["app_events"])


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_trailing_week(plays):
    r = one(FX.trailing_engagement(plays, "2024-01-31", 7))
    assert r.last7d_distinct_content_types == 3
    assert r.last7d_content_starts == 4
    assert r.last7d_playback_minutes == pytest.approx(35.0)
    assert r.last7d_avg_content_percentage_consumed == pytest.approx(0.56)
    assert r.last7d_content_percentage_consumed == pytest.approx(0.525)
    assert r.last7d_latenight_playback_minutes == pytest.approx(10.0)
    assert r.last7d_evening_playback_minutes == 0.0


def test_category_picks(plays):
    assert one(H.most_recent_category(plays, "content_type", "2024-01-31", 7)).most_recent_content_type == "course"
    assert one(H.most_played_category(plays, "content_type", "2024-01-31", 7)).most_playback_content_type == "sleepcast"
    # Three-way tie (the 10,000 ms play does not qualify), smallest value wins.
    assert one(H.most_frequent_category(plays, "content_type", "2024-01-31", 7)).most_freq_content_type == "course"
    assert one(H.most_frequent_category(plays, "content_type", "2024-01-31", 28)).most_freq_content_type == "meditation"


def test_snapshot_windows(plays):
    rows = {r.weeks_before_snapshot: r for r in FX.snapshot_engagement(plays, "2024-01-31", id_prefix="USER").collect()}
    assert rows["last_1w"].playback_minutes == pytest.approx(35.0)
    for w in ("last_4w", "last_8w", "last_26w", "last_52w"):
        assert rows[w].playback_minutes == pytest.approx(36.0)


def test_streak_and_recency(plays):
    r = one(H.streak_and_recency(plays, "2024-01-31"))
    assert r.longest_streak_last52weeks == 3
    assert r.days_since_last_playback == 1
    assert one(H.days_since_last_playback(plays, "2024-01-31")).days_since_last_playback == 1


def test_first_n_trial_end_cuts_off(spark, plays):
    s = subs(spark, [("USER_a", D(2024, 1, 23), D(2024, 1, 23), D(2024, 1, 30), None, None)])
    labels = sorted(r.days_from_signup for r in FX.first_n_daily_engagement(plays, s, "2024-01-23", 28).collect())
    assert labels == ["day0", "day1", "day5", "day6", "day7"]


def test_last_n_counts_back_from_end(spark, plays):
    s = subs(spark, [("USER_a", D(2023, 12, 1), None, None, D(2023, 12, 1), D(2024, 1, 30))])
    labels = sorted(r.days_until_cancel for r in FX.last_n_daily_engagement(plays, s, "2024-01-30", 7).collect())
    assert labels == ["day0", "day1", "day2", "day6", "day7"]


def test_year_old_play_counts_for_streak_only(spark):
    p = spark.createDataFrame([play("USER_b", D(2023, 1, 31), 10, "course", 60000, 60000, 100.0)], SCHEMAS["plays"])
    r = one(H.streak_and_recency(p, "2024-01-31"))
    assert (r.longest_streak_last52weeks, r.days_since_last_playback) == (1, 365)
    assert FX.snapshot_engagement(p, "2024-01-31").count() == 0
    assert TB.snapshot_engagement_table(p, "2024-01-31").count() == 0


def test_short_horizon_drops_long_windows(plays):
    got = {r.weeks_before_snapshot for r in FX.snapshot_engagement(plays, "2024-01-31", 8).collect()}
    assert got == {"last_1w", "last_4w", "last_8w"}
    assert FX.snapshot_distinct_engagement(plays, "2024-01-31", 8).count() == 0
    wide = TB.snapshot_engagement_table(plays, "2024-01-31", 8)
    assert len(wide.columns) == 2 + 3 * 23 + 2


def test_events_labelled_by_arrival_day(spark):
    s = subs(spark, [("USER_c", D(2024, 1, 10), D(2024, 1, 10), D(2024, 1, 17), None, None)])
    a = apps(spark, [(1, "USER_c", "App Start", D(2024, 1, 10), D(2024, 1, 9), ts(D(2024, 1, 10), 8), 1, None)])
    assert one(FX.first_n_daily_events(a, s, "2024-01-10", 28)).days_from_signup == "day-1"
    assert one(FX.first_n_weekly_events(a, s, "2024-01-10", 27)).weeks_from_signup == "week0"


def test_no_end_dates_no_cohort(spark, plays):
    s = subs(spark, [("USER_a", D(2024, 1, 23), None, None, None, None)])
    assert FX.first_n_daily_engagement(plays, s, "2024-01-23", 28).count() == 0


def test_duplicated_subscription_changes_nothing(spark, plays):
    row = ("USER_a", D(2024, 1, 23), D(2024, 1, 23), D(2024, 1, 30), None, None)
    once = FX.first_n_daily_engagement(plays, subs(spark, [row]), "2024-01-23", 28).orderBy("days_from_signup")
    twice = FX.first_n_daily_engagement(plays, subs(spark, [row, row]), "2024-01-23", 28).orderBy("days_from_signup")
    assert once.collect() == twice.collect()


def test_corrected_subscription_keeps_latest_end(spark, plays):
    early = ("USER_a", D(2024, 1, 23), D(2024, 1, 23), D(2024, 1, 24), None, None)
    later = ("USER_a", D(2024, 1, 23), D(2024, 1, 23), D(2024, 1, 30), None, None)
    rows = FX.first_n_daily_engagement(plays, subs(spark, [early, later]), "2024-01-23", 28).collect()
    assert {r.free_trial_end_date for r in rows} == {D(2024, 1, 30)}
    assert len(rows) == 5


def test_empty_cohort_keeps_schema(spark, plays):
    s = subs(spark, [("USER_z", D(2024, 1, 2), D(2024, 1, 2), D(2024, 1, 9), None, None)])
    t = TB.first_n_engagement_table(plays, s, "2024-01-02", 28)
    assert t.count() == 0
    assert len(t.columns) == 714


def test_messages_without_app_events(spark):
    m = spark.createDataFrame(
        [(1, "USER_m", "users_messages_email_delivery", D(2024, 1, 30), ts(D(2024, 1, 30), 9), None)],
        SCHEMAS["messages"],
    )
    a = apps(spark, [(1, "USER_x", "App Start", D(2024, 1, 30), D(2024, 1, 30), ts(D(2024, 1, 30), 8), 1, None)])
    assert {r.user_id for r in FX.snapshot_message_events(m, "2024-01-31").collect()} == {"USER_m"}
    assert {r.user_id for r in TB.snapshot_events_table(a, m, "2024-01-31").collect()} == {"USER_x"}


def test_null_category_can_win(spark):
    rows = [play("USER_n", D(2024, 1, 30), 10, None, 20000, 30000, 50.0, mm=m) for m in range(3)]
    rows.append(play("USER_n", D(2024, 1, 30), 11, "course", 20000, 30000, 50.0))
    p = spark.createDataFrame(rows, SCHEMAS["plays"])
    assert one(H.most_frequent_category(p, "content_type", "2024-01-31", 7)).most_freq_content_type is None
    # Most recent takes the smallest non-null value of the latest day.
    assert one(H.most_recent_category(p, "content_type", "2024-01-31", 7)).most_recent_content_type == "course"


def test_id_spellings(spark):
    rows = [play(u, D(2024, 1, 30), 10, "course", 20000, 30000, 50.0) for u in ("user_a", "USER_a", "guest_a")]
    p = spark.createDataFrame(rows, SCHEMAS["plays"])
    assert FX.snapshot_engagement(p, "2024-01-31").select("user_id").distinct().count() == 2
    assert FX.trailing_engagement(p, "2024-01-31", 7).count() == 3


def test_screen_names_keep_their_case(spark):
    a = apps(spark, [
        (1, "USER_s", "Viewed Home Screenview", D(2024, 1, 30), D(2024, 1, 30), ts(D(2024, 1, 30), 8), 1, None),
        (2, "USER_s", "viewed home screenview", D(2024, 1, 30), D(2024, 1, 30), ts(D(2024, 1, 30), 9), 1, None),
    ])
    r = one(FX.trailing_events(a, "2024-01-31", 7))
    assert r.last7d_distinct_screens_viewed == 2
    assert r.last7d_distinct_tabs_viewed == 0


def test_large_totals_stay_exact(spark):
    p = spark.createDataFrame([play("USER_t", D(2024, 1, 30), 10, "course", 16777217, 16777217, 100.0)],
                              SCHEMAS["plays"])
    assert one(FX.trailing_engagement(p, "2024-01-31", 7)).last7d_playback_minutes == 16777217 / 60000


def test_zero_duration(spark):
    s = subs(spark, [("USER_z", D(2024, 1, 29), D(2024, 1, 29), D(2024, 2, 5), None, None)])
    p = spark.createDataFrame([play("USER_z", D(2024, 1, 30), 10, "course", 20000, 0, None)], SCHEMAS["plays"])
    assert one(FX.first_n_daily_engagement(p, s, "2024-01-29", 28)).content_percentage_consumed is None
    assert one(TB.first_n_engagement_table(p, s, "2024-01-29", 28)).day1_content_percentage_consumed == 0.0


def test_shared_start_counts_once(spark):
    rows = [play("USER_d", D(2024, 1, 30), 10, "course", 20000, 30000, 50.0),
            play("USER_d", D(2024, 1, 30), 10, "course", 40000, 30000, 50.0)]
    r = one(FX.trailing_engagement(spark.createDataFrame(rows, SCHEMAS["plays"]), "2024-01-31", 7))
    assert r.last7d_content_starts == 1
    assert r.last7d_playback_minutes == pytest.approx(1.0)


def test_same_date_written_twice(spark, plays, scratch_dir):
    path = f"{scratch_dir}/history"
    t = FX.trailing_engagement(plays, "2024-01-31", 7)
    write_features(t, path, "snapshot_date")
    write_features(t, path, "snapshot_date")
    assert read_features(spark, path, "snapshot_date").count() == 1
    write_features(t, path, "snapshot_date", mode="append")
    assert read_features(spark, path, "snapshot_date").count() == 2


def test_history_accepts_new_columns(spark, plays, scratch_dir):
    from pyspark.sql import functions as F

    path = f"{scratch_dir}/history"
    write_features(FX.trailing_engagement(plays, "2024-01-30", 7), path, "snapshot_date")
    wider = FX.trailing_engagement(plays, "2024-01-31", 7).withColumn("extra", F.lit(1))
    write_features(wider, path, "snapshot_date")
    back = {r.snapshot_date: r for r in read_features(spark, path, "snapshot_date").collect()}
    assert back[D(2024, 1, 30)].extra is None and back[D(2024, 1, 31)].extra == 1
    assert read_features(spark, path, "snapshot_date").columns[:2] == ["user_id", "snapshot_date"]


def test_widths(spark, sf001):
    from nightjar.plans import catalog as C

    widths = {
        C.first_n_engagement_table: 714, C.first_n_events_table: 271,
        C.first_7_day_engagement_table: 198, C.first_7_day_events_table: 76,
        C.last_n_engagement_table: 1402, C.last_n_events_table: 531,
        C.snapshot_engagement_table: 119, C.snapshot_events_table: 67,
    }
    for fn, width in widths.items():
        assert len(fn(spark, sf001).columns) == width, fn.__name__


def test_wide_table_round_trips_long_form(spark, sf001):
    """Every value of the long daily features is found in its wide column."""
    from nightjar.plans import catalog as C

    long = C.first_n_daily_engagement(spark, sf001).toPandas()
    wide = C.first_n_engagement_table(spark, sf001).toPandas().set_index("user_id")
    assert len(wide) == long.user_id.nunique()
    for _, r in long.iterrows():
        if r.days_from_signup not in {f"day{i}" for i in range(29)}:
            continue
        assert wide.loc[r.user_id, f"{r.days_from_signup}_playback_minutes"] == pytest.approx(
            r.playback_minutes if r.playback_minutes == r.playback_minutes else 0.0)
        assert wide.loc[r.user_id, f"{r.days_from_signup}_content_starts"] == r.content_starts
