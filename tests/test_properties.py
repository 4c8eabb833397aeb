"""Properties that hold for any input, checked on small generated logs.

The generated plays and app events are made up for the tests.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from nightjar.operators import features as FX
from nightjar.sources.logs import SCHEMAS

D = dt.date(2024, 3, 1)
TYPES = ["wakeup", "course", "sleepcast", "Sleepcast", " meditation", "kids", None]
EVENTS = ["App Start", "app start", "Viewed Home Screenview", "viewed sleep tab screenview", "Viewed Café Screenview",
          "Survey Start", None]
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _play(i, user, back, hour, ctype, pb, dur, pct, cid):
    day = D - dt.timedelta(days=back)
    start = dt.datetime(day.year, day.month, day.day, hour, tzinfo=dt.timezone.utc)
    return (i, user, day, ctype, f"c{cid}", None if cid % 3 else f"p{cid}", f"d{cid % 2}", start, pb, dur, pct)


plays_lists = st.lists(
    st.tuples(
        st.sampled_from(["USER_1", "USER_2", "user_2", "guest_3"]),
        st.integers(min_value=-3, max_value=400),
        st.integers(min_value=0, max_value=23),
        st.sampled_from(TYPES),
        st.one_of(st.none(), st.integers(min_value=-1000, max_value=4_000_000)),
        st.one_of(st.none(), st.integers(min_value=0, max_value=4_000_000)),
        st.one_of(st.none(), st.floats(min_value=0, max_value=150)),
        st.integers(min_value=0, max_value=6),
    ),
    min_size=1,
    max_size=40,
)


def _frame(spark, rows):
    return spark.createDataFrame([_play(i, *r) for i, r in enumerate(rows)], SCHEMAS["plays"])


@SETTINGS
@given(rows=plays_lists)
def test_dayparts_add_up_to_playback(spark, rows):
    out = FX.trailing_engagement(_frame(spark, rows), D, 28).collect()
    for r in out:
        parts = sum(r[f"last28d_{p}_playback_minutes"] or 0 for p in
                    ("latenight", "earlymorning", "latemorning", "afternoon", "evening"))
        total = r.last28d_playback_minutes
        assert (total is None and parts == 0) or abs(parts - total) < 1e-9


@SETTINGS
@given(rows=plays_lists)
def test_cumulative_windows_never_shrink(spark, rows):
    out = FX.snapshot_engagement(_frame(spark, rows), D).collect()
    by_user = {}
    for r in out:
        by_user.setdefault(r.user_id, {})[int(r.weeks_before_snapshot[5:-1])] = r
    for windows in by_user.values():
        ws = sorted(windows)
        for a, b in zip(ws, ws[1:]):
            for c in ("distinct_daily_content_types", "distinct_daily_content_titles", "distinct_daily_playlists",
                      "distinct_daily_devices", "content_starts"):
                assert windows[a][c] <= windows[b][c]


@SETTINGS
@given(rows=plays_lists, seed=st.randoms())
def test_input_order_does_not_matter(spark, rows, seed):
    shuffled = list(rows)
    seed.shuffle(shuffled)
    a = FX.trailing_engagement(_frame(spark, rows), D, 28)
    b = FX.trailing_engagement(_frame(spark, shuffled), D, 28)
    assert sorted(map(_rounded, a.collect()), key=repr) == sorted(map(_rounded, b.collect()), key=repr)


def _rounded(row):
    """Row values with floats rounded, since summation order may change the last bits."""
    return tuple(round(v, 9) if isinstance(v, float) else v for v in row)


events_lists = st.lists(
    st.tuples(
        st.sampled_from(["USER_1", "USER_2", None]),
        st.sampled_from(EVENTS),
        st.integers(min_value=1, max_value=30),
        st.integers(min_value=-1, max_value=5),
    ),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(rows=events_lists)
def test_tabs_are_a_subset_of_screens(spark, rows):
    data = []
    for i, (user, event, back, late) in enumerate(rows):
        day = D - dt.timedelta(days=back)
        stamp = dt.datetime(day.year, day.month, day.day, 12, tzinfo=dt.timezone.utc)
        data.append((i, user, event or "Other", day, day + dt.timedelta(days=late), stamp, -1, None))
    app = spark.createDataFrame(data, SCHEMAS["app_events"])
    for r in FX.trailing_events(app, D, 28).collect():
        assert r.last28d_distinct_tabs_viewed <= r.last28d_distinct_screens_viewed
        assert r.last28d_active_days_app_start <= r.last28d_app_starts
