"""Multi-date runs equal the union of single-date runs, and brute force."""

from nightjar.functions import measures as M
from nightjar.operators import features as FX
from nightjar.plans import catalog as C
from nightjar.plans import tables as TB
from nightjar.sources.logs import read_logs

from oracle import assert_same

SNAPSHOTS = ["2024-03-01", "2024-06-15", "2024-06-20", "2024-12-01"]


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _brute_force(log, measures, dates, day_col="dt", prefix="USER"):
    """Explode every row into every (date, window) holding it, then aggregate once."""
    rows = FX.snapshot_rows(log, dates, 52, day_col=day_col, id_prefix=prefix)
    return rows.groupBy("user_id", "snapshot_date", "weeks_before_snapshot").agg(*M.aggregates(measures))


def test_snapshot_engagement_many_dates(spark, sf001):
    plays = read_logs(spark, sf001, "plays")[0]
    many = FX.snapshot_engagement(plays, SNAPSHOTS)
    singles = _union([FX.snapshot_engagement(plays, d) for d in SNAPSHOTS])
    keys = ["user_id", "snapshot_date", "weeks_before_snapshot"]
    assert_same(many, singles.toPandas(), keys)
    brute = _brute_force(plays, M.engagement_measures("daily", with_ratio=False), SNAPSHOTS)
    assert_same(many, brute.select(*many.columns).toPandas(), keys)


def test_snapshot_app_events_many_dates(spark, sf001):
    app = read_logs(spark, sf001, "app_events")[0]
    many = FX.snapshot_app_events(app, SNAPSHOTS)
    brute = _brute_force(app, M.app_event_measures(with_email=False), SNAPSHOTS, "client_dt")
    assert_same(many, brute.select(*many.columns).toPandas(), ["user_id", "snapshot_date", "weeks_before_snapshot"])


def test_snapshot_table_backfill_equals_single_runs(spark, sf001):
    plays = read_logs(spark, sf001, "plays")[0]
    many = TB.snapshot_engagement_table(plays, SNAPSHOTS[:2])
    singles = _union([TB.snapshot_engagement_table(plays, d) for d in SNAPSHOTS[:2]])
    assert_same(many, singles.toPandas(), ["user_id", "snapshot_date"])


def test_cohort_backfill_equals_single_runs(spark, sf001):
    plays, subs = read_logs(spark, sf001, "plays", "subscriptions")
    days = ["2024-01-02", "2024-01-03", "2024-01-08", "2024-02-10"]
    many = TB.first_n_engagement_table(plays, subs, days, 28)
    singles = _union([TB.first_n_engagement_table(plays, subs, d, 28) for d in days])
    assert many.count() > 0
    assert_same(many, singles.toPandas(), ["user_id", "signup_date"])


def test_last_n_backfill_equals_single_runs(spark, sf001):
    app, subs = read_logs(spark, sf001, "app_events", "subscriptions")
    days = ["2024-11-20", "2024-11-23", "2024-11-30"]
    many = TB.last_n_events_table(app, subs, days, 56)
    singles = _union([TB.last_n_events_table(app, subs, d, 56) for d in days])
    assert_same(many, singles.toPandas(), ["user_id", "paid_subscription_end_date"])


def test_multi_horizon_matches_single_horizons(spark, sf001):
    plays = read_logs(spark, sf001, "plays")[0]
    wide = TB.trailing_multi_horizon_engagement(plays, "2024-10-01", (7, 14, 28)).toPandas()
    for h in (7, 28):
        one = FX.trailing_engagement(plays, "2024-10-01", h)
        cols = ["user_id", "snapshot_date"] + [c for c in one.columns if c.startswith(f"last{h}d_")]
        part = wide[cols].dropna(subset=[f"last{h}d_content_starts"]).reset_index(drop=True)
        assert_same(one.select(*cols), part, ["user_id"])


def test_approx_snapshot_within_error(spark, sf001):
    plays = read_logs(spark, sf001, "plays")[0]
    exact = FX.snapshot_engagement(plays, "2024-12-01").toPandas()
    approx = FX.approx_snapshot_engagement(plays, "2024-12-01").toPandas()
    keys = ["user_id", "snapshot_date", "weeks_before_snapshot"]
    merged = exact.merge(approx, on=keys, suffixes=("", "_a"))
    assert len(merged) == len(exact) == len(approx)
    for c in ["distinct_daily_content_types", "distinct_daily_content_titles", "distinct_daily_playlists",
              "distinct_daily_devices", "content_starts"]:
        err = (merged[c] - merged[c + "_a"]).abs()
        allowed = (merged[c] * 0.05).clip(lower=1)
        assert (err <= allowed).mean() >= 0.99, c
        assert (merged[c + "_a"] >= 0).all()
    for c in ["playback_minutes", "duration_minutes", "evening_playback_minutes"]:
        assert ((merged[c] - merged[c + "_a"]).abs().fillna(0) < 1e-6).all(), c


def test_events_backfills_equal_single_runs(spark, sf001):
    app, msgs, subs = read_logs(spark, sf001, "app_events", "messages", "subscriptions")
    days = ["2024-01-02", "2024-01-05"]
    many = TB.first_n_events_table(app, subs, days, 28)
    singles = _union([TB.first_n_events_table(app, subs, d, 28) for d in days])
    assert_same(many, singles.toPandas(), ["user_id", "signup_date"])
    snaps = SNAPSHOTS[:3]
    many = TB.snapshot_events_table(app, msgs, snaps)
    singles = _union([TB.snapshot_events_table(app, msgs, d) for d in snaps])
    assert_same(many, singles.toPandas(), ["user_id", "snapshot_date"])


def test_approximate_trailing_counts_stay_within_bounds(spark, sf001):
    keys = ["user_id", "snapshot_date"]
    exact = C.trailing_engagement(spark, sf001).toPandas().set_index(keys).sort_index()
    near = C.approx_trailing_engagement(spark, sf001).toPandas().set_index(keys).sort_index()
    assert list(exact.columns) == list(near.columns) and exact.index.equals(near.index) and len(exact)
    counts = [c for c in exact.columns if "distinct" in c or c.endswith("content_starts")]
    for c in exact.columns:
        off = (exact[c] - near[c]).abs()
        if c in counts:
            assert (off <= (0.05 * exact[c]).clip(lower=1)).mean() >= 0.99
        else:
            assert (off.fillna(0) < 1e-9).all()


def test_custom_measures_over_each_log(spark, sf001):
    """Counts by a caller's measure equal plain counts over the same window."""
    from pyspark.sql import functions as F

    from nightjar.functions import measures as M

    found = C.custom_measure_features(spark, sf001, "snapshot", "2024-10-01", 52, "messages", [M.count_of("messages", F.lit(True))])
    year = found.where("weeks_before_snapshot = 'last_52w'").agg(F.sum("messages")).first()[0]
    log = spark.read.parquet(f"{sf001}/messages.parquet").where("upper(user_id) like 'USER%' and dt between date'2024-10-01' - 364 and date'2024-09-30'")
    assert year == log.count() > 0
    last = C.custom_measure_features(spark, sf001, "last_n", "2024-11-23", 56, "app_events", [M.count_of("events", F.lit(True))])
    assert "events" in last.columns and last.where("events < 1").isEmpty()
