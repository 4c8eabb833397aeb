"""Ready-to-run feature queries over a folder holding the four logs.

Each function takes a session and a folder with ``plays.parquet``,
``subscriptions.parquet``, ``app_events.parquet`` and ``messages.parquet``
(files or partitioned folders), reads and validates what it needs, and
returns a lazy DataFrame. Keyword arguments carry the anchor dates and
horizons; their defaults are the standard examples used in this project's
documentation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.functions.buckets import as_date, as_dates, date_range
from nightjar.operators import attribution, every_day, paths, quantiles, repair, sessions, subscribers, typos
from nightjar.operators import features as FX
from nightjar.operators import habits as H
from nightjar.operators import retention as RT
from nightjar.operators import rollups as R
from nightjar.operators.cohorts import dedupe_subscriptions, matured_cohorts as _matured
from nightjar.operators.drift import feature_drift
from nightjar.plans import tables as TB
from nightjar.sources.logs import APP_EVENTS, MESSAGES, PLAYS, SUBSCRIPTIONS, read_logs
from nightjar.sources.store import new_run_dir, staged

TRAILING_DATE = "2024-10-01"
SIGNUP_DATE = "2024-01-02"
PAID_END_DATE = "2024-11-23"
SNAPSHOT_DATE = "2024-12-01"
RUN_DAY = "2024-11-24"


def _plays(spark, d):
    return read_logs(spark, d, PLAYS)[0]


def _app(spark, d):
    return read_logs(spark, d, APP_EVENTS)[0]


def _subs(spark, d):
    return read_logs(spark, d, SUBSCRIPTIONS)[0]


def _msgs(spark, d):
    return read_logs(spark, d, MESSAGES)[0]


# Trailing window.


def trailing_engagement(spark: SparkSession, tables_dir: str, snapshot_date=TRAILING_DATE, horizon_days=28) -> DataFrame:
    return FX.trailing_engagement(_plays(spark, tables_dir), snapshot_date, horizon_days)


def approx_trailing_engagement(spark, tables_dir, snapshot_date=TRAILING_DATE, horizon_days=28) -> DataFrame:
    return FX.approx_trailing_engagement(_plays(spark, tables_dir), snapshot_date, horizon_days)


def trailing_events(spark, tables_dir, snapshot_date=TRAILING_DATE, horizon_days=28) -> DataFrame:
    return FX.trailing_events(_app(spark, tables_dir), snapshot_date, horizon_days)


def most_recent_category(spark, tables_dir, col="content_type", snapshot_date=TRAILING_DATE, horizon_days=28):
    return H.most_recent_category(_plays(spark, tables_dir), col, snapshot_date, horizon_days)


def most_played_category(spark, tables_dir, col="content_type", snapshot_date=TRAILING_DATE, horizon_days=28):
    return H.most_played_category(_plays(spark, tables_dir), col, snapshot_date, horizon_days)


def most_frequent_category(spark, tables_dir, col="content_type", snapshot_date=TRAILING_DATE, horizon_days=28):
    return H.most_frequent_category(_plays(spark, tables_dir), col, snapshot_date, horizon_days)


def category_preferences(spark, tables_dir, snapshot_date=TRAILING_DATE, horizon_days=28):
    return H.category_preferences(_plays(spark, tables_dir), snapshot_date, horizon_days)


def trailing_multi_horizon_engagement(spark, tables_dir, snapshot_date=TRAILING_DATE, horizons=(7, 14, 28)):
    return TB.trailing_multi_horizon_engagement(_plays(spark, tables_dir), snapshot_date, horizons)


def trailing_user_profile(spark, tables_dir, snapshot_date=TRAILING_DATE, horizon_days=28, col="content_type"):
    return TB.trailing_user_profile(_plays(spark, tables_dir), _app(spark, tables_dir), snapshot_date, horizon_days, col)


def trailing_playback_by_category(spark, tables_dir, snapshot_date=TRAILING_DATE, horizon_days=28):
    return R.trailing_playback_by_category(_plays(spark, tables_dir), snapshot_date, horizon_days)


# First N days after signup.


def first_n_daily_engagement(spark, tables_dir, signup_date=SIGNUP_DATE, horizon_days=28):
    return FX.first_n_daily_engagement(_plays(spark, tables_dir), _subs(spark, tables_dir), signup_date, horizon_days)


def first_n_weekly_engagement(spark, tables_dir, signup_date=SIGNUP_DATE, horizon_days=27):
    return FX.first_n_weekly_engagement(_plays(spark, tables_dir), _subs(spark, tables_dir), signup_date, horizon_days)


def first_n_daily_events(spark, tables_dir, signup_date=SIGNUP_DATE, horizon_days=28):
    return FX.first_n_daily_events(_app(spark, tables_dir), _subs(spark, tables_dir), signup_date, horizon_days)


def first_n_weekly_events(spark, tables_dir, signup_date=SIGNUP_DATE, horizon_days=27):
    return FX.first_n_weekly_events(_app(spark, tables_dir), _subs(spark, tables_dir), signup_date, horizon_days)


def first_n_engagement_table(spark, tables_dir, signup_date=SIGNUP_DATE, horizon_days=28):
    return TB.first_n_engagement_table(_plays(spark, tables_dir), _subs(spark, tables_dir), signup_date, horizon_days)


def first_n_events_table(spark, tables_dir, signup_date=SIGNUP_DATE, horizon_days=28):
    return TB.first_n_events_table(_app(spark, tables_dir), _subs(spark, tables_dir), signup_date, horizon_days)


def first_7_day_engagement_table(spark, tables_dir, signup_date=SIGNUP_DATE):
    return first_n_engagement_table(spark, tables_dir, signup_date, 7)


def first_7_day_events_table(spark, tables_dir, signup_date=SIGNUP_DATE):
    return first_n_events_table(spark, tables_dir, signup_date, 7)


def first_n_combined_table(spark, tables_dir, signup_date=SIGNUP_DATE, horizon_days=28):
    return TB.first_n_combined_table(
        _plays(spark, tables_dir), _app(spark, tables_dir), _subs(spark, tables_dir), signup_date, horizon_days
    )


def cohort_backfill(spark, tables_dir, first_day="2024-01-01", last_day="2024-01-31", horizon_days=28):
    """Onboarding engagement for every signup day in a range, in one job."""
    return TB.first_n_engagement_table(
        _plays(spark, tables_dir), _subs(spark, tables_dir), date_range(first_day, last_day), horizon_days
    )


def first_n_events_backfill(spark, tables_dir, first_day="2024-01-01", last_day="2024-01-31", horizon_days=28):
    """Onboarding app-event table for every signup day in a range, in one job."""
    return TB.first_n_events_table(
        _app(spark, tables_dir), _subs(spark, tables_dir), date_range(first_day, last_day), horizon_days
    )


def subscription_dedupe(spark, tables_dir):
    return dedupe_subscriptions(_subs(spark, tables_dir))


def late_event_impact(spark, tables_dir, horizon_days=28):
    return R.late_event_impact(_app(spark, tables_dir), _subs(spark, tables_dir), horizon_days)


def matured_cohorts(spark, tables_dir, as_of=RUN_DAY):
    return _matured(_subs(spark, tables_dir), as_of)


# Last N days before a paid end.


def last_n_daily_engagement(spark, tables_dir, end_date=PAID_END_DATE, horizon_days=56):
    return FX.last_n_daily_engagement(_plays(spark, tables_dir), _subs(spark, tables_dir), end_date, horizon_days)


def last_n_weekly_engagement(spark, tables_dir, end_date=PAID_END_DATE, horizon_days=55):
    return FX.last_n_weekly_engagement(_plays(spark, tables_dir), _subs(spark, tables_dir), end_date, horizon_days)


def last_n_daily_events(spark, tables_dir, end_date=PAID_END_DATE, horizon_days=56):
    return FX.last_n_daily_events(_app(spark, tables_dir), _subs(spark, tables_dir), end_date, horizon_days)


def last_n_weekly_events(spark, tables_dir, end_date=PAID_END_DATE, horizon_days=55):
    return FX.last_n_weekly_events(_app(spark, tables_dir), _subs(spark, tables_dir), end_date, horizon_days)


def last_n_engagement_table(spark, tables_dir, end_date=PAID_END_DATE, horizon_days=56):
    return TB.last_n_engagement_table(_plays(spark, tables_dir), _subs(spark, tables_dir), end_date, horizon_days)


def last_n_events_table(spark, tables_dir, end_date=PAID_END_DATE, horizon_days=56):
    return TB.last_n_events_table(_app(spark, tables_dir), _subs(spark, tables_dir), end_date, horizon_days)


def last_n_combined_table(spark, tables_dir, end_date=PAID_END_DATE, horizon_days=56):
    return TB.last_n_combined_table(
        _plays(spark, tables_dir), _app(spark, tables_dir), _subs(spark, tables_dir), end_date, horizon_days
    )


def last_n_backfill(spark, tables_dir, first_day="2024-11-01", last_day="2024-11-30", horizon_days=56):
    """Churn engagement for a month of paid-end dates, in one job."""
    return TB.last_n_engagement_table(
        _plays(spark, tables_dir), _subs(spark, tables_dir), date_range(first_day, last_day), horizon_days
    )


# Cumulative snapshot windows.


def snapshot_engagement(spark, tables_dir, snapshot_date=SNAPSHOT_DATE, horizon_weeks=52):
    return FX.snapshot_engagement(_plays(spark, tables_dir), snapshot_date, horizon_weeks)


def approx_snapshot_engagement(spark, tables_dir, snapshot_date=SNAPSHOT_DATE, horizon_weeks=52):
    return FX.approx_snapshot_engagement(_plays(spark, tables_dir), snapshot_date, horizon_weeks)


def snapshot_distinct_engagement(spark, tables_dir, snapshot_date=SNAPSHOT_DATE, horizon_weeks=52):
    return FX.snapshot_distinct_engagement(_plays(spark, tables_dir), snapshot_date, horizon_weeks)


def snapshot_app_events(spark, tables_dir, snapshot_date=SNAPSHOT_DATE, horizon_weeks=52):
    return FX.snapshot_app_events(_app(spark, tables_dir), snapshot_date, horizon_weeks)


def snapshot_distinct_app_events(spark, tables_dir, snapshot_date=SNAPSHOT_DATE, horizon_weeks=52):
    return FX.snapshot_distinct_app_events(_app(spark, tables_dir), snapshot_date, horizon_weeks)


def snapshot_message_events(spark, tables_dir, snapshot_date=SNAPSHOT_DATE, horizon_weeks=52):
    return FX.snapshot_message_events(_msgs(spark, tables_dir), snapshot_date, horizon_weeks)


def longest_streak(spark, tables_dir, snapshot_date=SNAPSHOT_DATE, horizon_weeks=52):
    return H.longest_streak(_plays(spark, tables_dir), snapshot_date, horizon_weeks)


def days_since_last_playback(spark, tables_dir, snapshot_date=SNAPSHOT_DATE, horizon_weeks=52):
    return H.days_since_last_playback(_plays(spark, tables_dir), snapshot_date, horizon_weeks)


def snapshot_engagement_table(spark, tables_dir, snapshot_date=SNAPSHOT_DATE, horizon_weeks=52):
    return TB.snapshot_engagement_table(_plays(spark, tables_dir), snapshot_date, horizon_weeks)


def snapshot_events_table(spark, tables_dir, snapshot_date=SNAPSHOT_DATE, horizon_weeks=52):
    return TB.snapshot_events_table(_app(spark, tables_dir), _msgs(spark, tables_dir), snapshot_date, horizon_weeks)


def snapshot_combined_table(spark, tables_dir, snapshot_date=SNAPSHOT_DATE, horizon_weeks=52):
    return TB.snapshot_combined_table(
        _plays(spark, tables_dir), _app(spark, tables_dir), _msgs(spark, tables_dir), snapshot_date, horizon_weeks
    )


# First day of each month of 2024: the twelve monthly snapshot dates.
MONTHLY_SNAPSHOTS_2024 = [f"2024-{m:02d}-01" for m in range(1, 13)]


def snapshot_backfill(spark, tables_dir, snapshot_dates=tuple(MONTHLY_SNAPSHOTS_2024), horizon_weeks=52):
    """Snapshot engagement for twelve monthly dates in one job."""
    return TB.snapshot_engagement_table(_plays(spark, tables_dir), list(snapshot_dates), horizon_weeks)


def snapshot_events_backfill(spark, tables_dir, snapshot_dates=tuple(MONTHLY_SNAPSHOTS_2024), horizon_weeks=52):
    """Snapshot app-event and messaging table for twelve monthly dates in one job."""
    return TB.snapshot_events_table(_app(spark, tables_dir), _msgs(spark, tables_dir), list(snapshot_dates),
                                    horizon_weeks)


# Whole-log rollups and audits.


def daily_engagement_rollup(spark, tables_dir):
    return R.daily_engagement_rollup(_plays(spark, tables_dir))


def activity_calendar(spark, tables_dir):
    return R.activity_calendar(_plays(spark, tables_dir), _app(spark, tables_dir), _msgs(spark, tables_dir))


def activity_streaks(spark, tables_dir):
    return H.activity_streaks(_plays(spark, tables_dir))


def user_id_spelling_variants(spark, tables_dir):
    return R.user_id_spelling_variants(*read_logs(spark, tables_dir, PLAYS, SUBSCRIPTIONS, APP_EVENTS, MESSAGES))


def event_type_catalog(spark, tables_dir):
    return R.event_type_catalog(_app(spark, tables_dir))


def custom_measure_features(spark, tables_dir, family="first_n", anchor_date=SIGNUP_DATE, horizon=28, log=PLAYS,
                            measures=None):
    """A feature family over one log with the caller's own measures.

    ``log`` is plays, app_events or messages; ``measures`` is a list of
    ``Measure``, by default the example completion measures over plays.
    """
    from nightjar.operators.custom import completion_measures, family_features

    if measures is None and log != PLAYS:
        raise ValueError(f"measures over {log} must be given")
    subs = _subs(spark, tables_dir) if family in ("first_n", "last_n") else None
    rows, day_col = read_logs(spark, tables_dir, log)[0], "client_dt" if log == APP_EVENTS else "dt"
    return family_features(family, rows, measures or completion_measures(), anchor_date, horizon, subs, day_col=day_col)


def input_quality_report(spark, tables_dir):
    from nightjar.operators.quality import input_quality_report as report

    return report(*read_logs(spark, tables_dir, PLAYS, SUBSCRIPTIONS, APP_EVENTS, MESSAGES))


# Retention, activation, attribution and drift.


def signup_retention(spark, tables_dir, as_of="2024-12-31"):
    """Weekly retention of every monthly signup cohort, over the weeks that ended by ``as_of``."""
    return RT.signup_retention(_plays(spark, tables_dir), _subs(spark, tables_dir), as_of)


def onboarding_activation(spark, tables_dir, measures=None, horizon_days=7):
    """First-week features of every signup; ``measures`` are lists over plays, app events and messages."""
    over_plays, over_events, over_messages = measures or RT.first_week_measures()
    logs = [(_plays(spark, tables_dir), "dt", over_plays), (_app(spark, tables_dir), "client_dt", over_events),
            (_msgs(spark, tables_dir), "dt", over_messages)]
    return RT.activation_features(_subs(spark, tables_dir), [log for log in logs if log[2]], horizon_days)


def campaign_playback_attribution(spark, tables_dir):
    """Playback credited to the campaign whose message its user opened last in the day before."""
    return attribution.campaign_playback_attribution(_msgs(spark, tables_dir), _plays(spark, tables_dir))


def feature_drift_report(spark, tables_dir, baseline_date="2024-11-01", current_date=SNAPSHOT_DATE):
    """Every snapshot engagement feature compared between two snapshot dates."""
    baseline, current = (snapshot_engagement_table(spark, tables_dir, day) for day in (baseline_date, current_date))
    features = [c for c in baseline.columns if c not in TB.SNAPSHOT_KEYS]
    return feature_drift(staged(baseline, "drift-baseline"), staged(current, "drift-current"), features)


def lapse_risk_scores(spark, tables_dir, learn_date="2024-11-01", score_date=SNAPSHOT_DATE):
    """Risk of each user at ``score_date`` not to play for 28 days, learned from the users of ``learn_date``.

    Plays from ``score_date`` on have no influence, so ``learn_date`` must lie at least 28 days earlier.
    """
    from nightjar.operators import lapse

    if (as_date(score_date) - as_date(learn_date)).days < 28:
        raise ValueError("outcomes of learn_date must be complete before score_date")
    learn, score = (staged(snapshot_engagement_table(spark, tables_dir, day), "lapse-features") for day in (learn_date, score_date))
    return lapse.lapse_risk_scores(learn, _plays(spark, tables_dir), score)


# Along the calendar.


def engagement_for_every_day(spark, tables_dir, first_day="2024-01-01", last_day="2024-12-31", horizon_days=28):
    """Trailing engagement of every user for every day of a year."""
    return every_day.engagement_for_every_day(_plays(spark, tables_dir), first_day, last_day, horizon_days)


def active_user_rollup(spark, tables_dir, first_day="2024-01-01", last_day="2024-12-31"):
    """Exact daily, weekly and monthly active users of every day, by content type, daypart, both and overall."""
    return every_day.active_user_rollup(_plays(spark, tables_dir), first_day, last_day)


def app_sessions(spark, tables_dir, gap_minutes=sessions.GAP_MINUTES):
    """Visits to the app, split where a user was inactive for ``gap_minutes``."""
    return sessions.app_sessions(_plays(spark, tables_dir), _app(spark, tables_dir), gap_minutes)


def playback_length_quantiles(spark, tables_dir, snapshot_date=SNAPSHOT_DATE, horizon_weeks=52):
    """Typical and extreme playback lengths per user and snapshot window."""
    return quantiles.playback_length_quantiles(_plays(spark, tables_dir), snapshot_date, horizon_weeks)


def subscription_survival(spark, tables_dir, as_of="2024-12-31"):
    """Share of paid subscriptions still running after each number of days."""
    return subscribers.subscription_survival(_subs(spark, tables_dir), as_of)


def subscriber_movement(spark, tables_dir, first_month="2023-01-01", last_month="2024-12-01"):
    """Paying users gained, won back and lost in each month."""
    return subscribers.subscriber_movement(_subs(spark, tables_dir), first_month, last_month)


def cancellation_paths(spark, tables_dir, first_end="2024-11-01", last_end="2024-11-30", still_paid_after="2024-12-31", paid_since="2024-10-05"):
    """Sequences of app events before paid subscriptions end, and how common they are among users who stay."""
    members = paths.leavers_and_stayers(_subs(spark, tables_dir), first_end, last_end, still_paid_after, paid_since)
    return paths.event_paths(_app(spark, tables_dir), members)


def mistyped_user_ids(spark, tables_dir):
    """Ids that are probably another account's id with one typing error."""
    return typos.mistyped_user_ids(_subs(spark, tables_dir), *read_logs(spark, tables_dir, PLAYS, APP_EVENTS, MESSAGES))


# Jobs that write history tables. Outputs go under ``warehouse``, by default a
# folder of the job and its logs in the cluster's shared checkpoint folder.


def load_logs(spark, tables_dir, *names):
    """The named logs of a folder, validated, as a ``Logs`` bundle for the job functions."""
    from nightjar.plans.jobs import Logs

    frames = dict(zip(names, read_logs(spark, tables_dir, *names)))
    return Logs(
        plays=frames.get(PLAYS),
        app_events=frames.get(APP_EVENTS),
        messages=frames.get(MESSAGES),
        subscriptions=frames.get(SUBSCRIPTIONS),
    )


def _warehouse(spark, tables_dir, warehouse, label):
    from nightjar.sources.store import job_dir

    return warehouse or job_dir(spark, label, tables_dir)


def _single_table_job(spark, tables_dir, family, kind, date, horizon, warehouse, label, needs):
    from nightjar.plans import jobs as J

    which = (kind == J.ENGAGEMENT, kind == J.EVENTS)
    logs = load_logs(spark, tables_dir, *needs)
    return J.run_family(spark, logs, family, [date], horizon, _warehouse(spark, tables_dir, warehouse, label), which=which)


def first_n_engagement_job(spark, tables_dir, signup_date=SIGNUP_DATE, horizon_days=28, warehouse=None):
    """Write onboarding engagement for one signup day to its history table."""
    return _single_table_job(spark, tables_dir, "first_n", "engagement", signup_date, horizon_days, warehouse,
                             "first_n_engagement_job", (PLAYS, SUBSCRIPTIONS))


def first_n_events_job(spark, tables_dir, signup_date=SIGNUP_DATE, horizon_days=28, warehouse=None):
    return _single_table_job(spark, tables_dir, "first_n", "events", signup_date, horizon_days, warehouse,
                             "first_n_events_job", (APP_EVENTS, SUBSCRIPTIONS))


def last_n_engagement_job(spark, tables_dir, end_date=PAID_END_DATE, horizon_days=56, warehouse=None):
    return _single_table_job(spark, tables_dir, "last_n", "engagement", end_date, horizon_days, warehouse,
                             "last_n_engagement_job", (PLAYS, SUBSCRIPTIONS))


def last_n_events_job(spark, tables_dir, end_date=PAID_END_DATE, horizon_days=56, warehouse=None):
    return _single_table_job(spark, tables_dir, "last_n", "events", end_date, horizon_days, warehouse,
                             "last_n_events_job", (APP_EVENTS, SUBSCRIPTIONS))


def snapshot_engagement_job(spark, tables_dir, snapshot_date=SNAPSHOT_DATE, horizon_weeks=52, warehouse=None):
    return _single_table_job(spark, tables_dir, "snapshot", "engagement", snapshot_date, horizon_weeks, warehouse,
                             "snapshot_engagement_job", (PLAYS,))


def snapshot_events_job(spark, tables_dir, snapshot_date=SNAPSHOT_DATE, horizon_weeks=52, warehouse=None):
    return _single_table_job(spark, tables_dir, "snapshot", "events", snapshot_date, horizon_weeks, warehouse,
                             "snapshot_events_job", (APP_EVENTS, MESSAGES))


def scheduled_feature_run(spark, tables_dir, as_of=RUN_DAY, warehouse=None):
    """The daily launcher for one run day; returns one summary row per table."""
    from nightjar.plans import jobs as J

    logs = load_logs(spark, tables_dir, PLAYS, APP_EVENTS, SUBSCRIPTIONS)
    summary = J.scheduled_feature_run(spark, logs, as_of, _warehouse(spark, tables_dir, warehouse, "scheduled_feature_run"))
    return summary


def feature_job_entry(spark, tables_dir, family="first_n", anchor_date=SIGNUP_DATE, horizon=28,
                      engagement_dest=None, events_dest=None, warehouse=None):
    """Validated entry point of one family for one anchor date."""
    from nightjar.plans import jobs as J

    J.validate_args(family, anchor_date, horizon)
    logs = load_logs(spark, tables_dir, PLAYS, APP_EVENTS, MESSAGES, SUBSCRIPTIONS)
    wh = _warehouse(spark, tables_dir, warehouse, "feature_job_entry")
    return J.feature_job(spark, logs, family, anchor_date, horizon, wh, engagement_dest, events_dest)


def feature_backfill_job(spark, tables_dir, first_day="2024-01-01", last_day="2024-01-31", horizon_days=28,
                         warehouse=None, chunk_days=7):
    """Restartable first-N backfill of a range of signup days."""
    from nightjar.plans import jobs as J

    logs = load_logs(spark, tables_dir, PLAYS, APP_EVENTS, SUBSCRIPTIONS)
    wh = _warehouse(spark, tables_dir, warehouse, "feature_backfill_job")
    return J.backfill(spark, logs, "first_n", date_range(first_day, last_day), horizon_days, wh, chunk_days=chunk_days)


def feature_table_append(spark, tables_dir, first_date=TRAILING_DATE, second_date="2024-10-08", horizon_days=28,
                         warehouse=None):
    """Three runs into one trailing-feature history, read back.

    Run one writes trailing engagement for the first date; run two writes the
    second date with an extra column (the most played content type); run three
    recomputes the first date, replacing its rows. The history then holds each
    date once, with NULL in the new column for the first date.
    """
    from nightjar.sources.store import read_features, write_features

    plays = _plays(spark, tables_dir)
    path = f"{_warehouse(spark, tables_dir, warehouse, 'feature_table_append')}/features__trailing_engagement"
    write_features(FX.trailing_engagement(plays, first_date, horizon_days), path, "snapshot_date")
    wider = FX.trailing_engagement(plays, second_date, horizon_days).join(
        H.most_played_category(plays, "content_type", second_date, horizon_days), ["user_id", "snapshot_date"], "left"
    )
    write_features(wider, path, "snapshot_date")
    write_features(FX.trailing_engagement(plays, first_date, horizon_days), path, "snapshot_date")
    return read_features(spark, path, "snapshot_date")


def named_feature_tables(spark, tables_dir, end_dates=("2024-11-21", "2024-11-22", PAID_END_DATE), horizon_days=56,
                         engagement_table="ds_staging.features__engagement_last_n_days",
                         events_table="ds_staging.features__events_last_n_days", warehouse=None):
    """Backfill churn features into two catalog tables, rerun the last date, and total them from the tables by name.

    Users missing from one table for a date have NULL in its column.
    """
    from nightjar.sources.store import write_named_features

    root = _warehouse(spark, tables_dir, warehouse, "named_feature_tables")
    plays, app, subs = _plays(spark, tables_dir), _app(spark, tables_dir), _subs(spark, tables_dir)
    day_columns = [f"day{k}" for k in range(horizon_days + 1)]
    totals = []
    for name, log, build, measure in ((engagement_table, plays, TB.last_n_engagement_table, "playback_minutes"),
                                      (events_table, app, TB.last_n_events_table, "app_starts")):
        for dates in (list(end_dates), [end_dates[-1]]):
            write_named_features(build(log, subs, dates, horizon_days), name, "paid_subscription_end_date", dates, f"{root}/{name}")
        stored = spark.table(name).where(F.col("paid_subscription_end_date").isin(*as_dates(list(end_dates))))
        total = sum((F.col(f"{day}_{measure}") for day in day_columns[1:]), F.col(f"{day_columns[0]}_{measure}"))
        totals.append(stored.select(*TB.LAST_N_KEYS, total.alias(measure)))
    return totals[0].join(totals[1], TB.LAST_N_KEYS, "full")


def user_erasure_job(spark, tables_dir, ids, snapshot_dates=("2024-10-01", "2024-11-01", SNAPSHOT_DATE), horizon_weeks=52, warehouse=None):
    """Store both snapshot feature tables, remove the users of ``ids`` (``user_id``) from them, report what was removed."""
    from nightjar.operators import erasure
    from nightjar.plans import jobs as J

    logs, root = load_logs(spark, tables_dir, PLAYS, APP_EVENTS, MESSAGES), warehouse or new_run_dir(spark, "user_erasure_job")
    J.run_family(spark, logs, J.SNAPSHOT, list(snapshot_dates), horizon_weeks, root)
    tables = {name: f"{root}/{name}" for name in J.DESTINATIONS[J.SNAPSHOT]}
    return erasure.erase_users(spark, tables, J.ANCHORS[J.SNAPSHOT], ids, as_dates(list(snapshot_dates)))


def late_event_repair(spark, tables_dir, first_day="2024-01-01", last_day="2024-12-31", horizon_days=56, warehouse=None):
    """Store a year of churn event features as they were known at each paid end, bring in late events, return the history."""
    app, subs, dates = _app(spark, tables_dir), _subs(spark, tables_dir), date_range(first_day, last_day)
    path = f"{warehouse or new_run_dir(spark, 'late_event_repair')}/features__events_last_n_days"
    repair.store_at_once(app, subs, dates, horizon_days, path)
    repair.repair_late_events(spark, app, subs, dates, horizon_days, path)
    return repair.stored_history(spark, path, repair.features_with_late_rows(app, subs, dates, horizon_days).schema)


# Streaming jobs, run as a catch-up over everything present, then read back.


def streaming_daily_engagement(spark, tables_dir, root=None, max_files_per_trigger=None):
    """Stream the plays log into a daily engagement table and return that table."""
    from nightjar.sources.logs import table_path
    from nightjar.streaming import jobs as S

    root = _warehouse(spark, tables_dir, root, "streaming_daily_engagement")
    S.streaming_daily_engagement(spark, table_path(tables_dir, PLAYS), root, max_files_per_trigger).awaitTermination()
    return S.daily_engagement_output(spark, root)


def streaming_streaks_and_recency(spark, tables_dir, root=None, max_files_per_trigger=None):
    """Stream the plays log into every user's streaks and days since the last play."""
    from nightjar.sources.logs import table_path
    from nightjar.streaming import streaks

    root = _warehouse(spark, tables_dir, root, "streaming_streaks_and_recency")
    streaks.streaming_streaks(spark, table_path(tables_dir, PLAYS), root, max_files_per_trigger).awaitTermination()
    return streaks.streaks_output(spark, root)


def streaming_app_event_counts(spark, tables_dir, root=None, max_files_per_trigger=None):
    """Stream app events into daily on-time counts; late events go to a side table."""
    from nightjar.sources.logs import table_path
    from nightjar.streaming import jobs as S

    root = _warehouse(spark, tables_dir, root, "streaming_app_event_counts")
    S.streaming_app_event_counts(spark, table_path(tables_dir, APP_EVENTS), root, max_files_per_trigger).awaitTermination()
    return S.app_event_counts_output(spark, root)


def streaming_message_counts(spark, tables_dir, root=None, max_files_per_trigger=None):
    from nightjar.sources.logs import table_path
    from nightjar.streaming import jobs as S

    root = _warehouse(spark, tables_dir, root, "streaming_message_counts")
    S.streaming_message_counts(spark, table_path(tables_dir, MESSAGES), root, max_files_per_trigger).awaitTermination()
    return S.message_counts_output(spark, root)
