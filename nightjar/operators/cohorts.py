"""Anchor tables: who is in a signup-day or paid-end cohort, with which dates.

Subscriptions may hold several rows for one user and day (exact repeats and
corrected rows). Every cohort keeps one row per user and anchor, chosen by a
fixed order of the lifecycle dates, so that repeated rows never multiply
feature rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightjar.functions.buckets import as_date, as_dates
from nightjar.functions.ids import known_users

DATE_COLS = (
    "free_trial_start_date",
    "free_trial_end_date",
    "paid_subscription_start_date",
    "paid_subscription_end_date",
)

SIGNUP_ANCHOR = "signup_date"
PAID_END_ANCHOR = "paid_subscription_end_date"


def activity_end() -> Column:
    """Last day a signup cohort member counts: paid end, else trial end."""
    return F.coalesce(F.col("paid_subscription_end_date"), F.col("free_trial_end_date"))


def _pick(order: list[Column], cols: list[str]) -> Column:
    # max_by over a struct key: struct ordering puts NULL fields lowest.
    return F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order))


def dedupe_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """One row per (user_id, dt): the latest-ending of repeated or corrected rows.

    Order: latest coalesce(paid end, trial end), then paid start, trial start,
    trial end and paid end, NULLs lowest. ``source_rows`` counts the merged rows.
    """
    order = [
        activity_end(),
        F.col("paid_subscription_start_date"),
        F.col("free_trial_start_date"),
        F.col("free_trial_end_date"),
        F.col("paid_subscription_end_date"),
    ]
    picked = (
        known_users(subscriptions)
        .groupBy("user_id", "dt")
        .agg(_pick(order, list(DATE_COLS)).alias("s"), F.count(F.lit(1)).alias("source_rows"))
    )
    return picked.select("user_id", "dt", *[F.col(f"s.{c}").alias(c) for c in DATE_COLS], "source_rows")


def signup_cohort(subscriptions: DataFrame, signup_dates=None) -> DataFrame:
    """Users who signed up on any of ``signup_dates``, one row per user and day.

    ``None`` takes every signup day at once. Columns: user_id, signup_date, the
    four lifecycle dates, window_end (the activity end). Users whose activity
    end is NULL are left out.
    """
    order = [
        activity_end(),
        F.col("paid_subscription_start_date"),
        F.col("free_trial_start_date"),
        F.col("free_trial_end_date"),
        F.col("paid_subscription_end_date"),
    ]
    rows = known_users(subscriptions)
    if signup_dates is not None:
        rows = rows.where(F.col("dt").isin(*as_dates(signup_dates)))
    picked = rows.groupBy("user_id", F.col("dt").alias(SIGNUP_ANCHOR)).agg(_pick(order, list(DATE_COLS)).alias("s"))
    out = picked.select("user_id", SIGNUP_ANCHOR, *[F.col(f"s.{c}").alias(c) for c in DATE_COLS])
    out = out.withColumn("window_end", activity_end())
    return out.where(F.col("window_end").isNotNull())


def paid_end_cohort(subscriptions: DataFrame, end_dates) -> DataFrame:
    """Users whose paid subscription ends on any of ``end_dates``.

    One row per user and end date; of several, the latest signup (then trial
    start, trial end, paid start; NULLs lowest) gives the dates. When the
    subscription began plays no part.
    """
    dates = as_dates(end_dates)
    order = [
        F.col("dt"),
        F.col("free_trial_start_date"),
        F.col("free_trial_end_date"),
        F.col("paid_subscription_start_date"),
    ]
    carried = ["free_trial_start_date", "free_trial_end_date", "paid_subscription_start_date"]
    rows = known_users(subscriptions).where(F.col("paid_subscription_end_date").isin(*dates))
    picked = rows.groupBy("user_id", "paid_subscription_end_date").agg(_pick(order, carried).alias("s"))
    return picked.select(
        "user_id",
        *[F.col(f"s.{c}").alias(c) for c in carried],
        "paid_subscription_end_date",
    )


# Cohorts whose windows close on a run day: (cohort, horizon in days, days
# between the anchor and the run day).
DEFAULT_SPECS = (("first_n", 28, 28), ("first_n", 7, 7), ("last_n", 56, 1))


def matured_cohorts(subscriptions: DataFrame, as_of, specs=DEFAULT_SPECS) -> DataFrame:
    """Users whose feature windows close on ``as_of``, one row per spec and user.

    ``first_n`` specs list the signup cohort of ``as_of - lag`` (users with a
    known activity end); ``last_n`` specs list users whose paid period ended on
    ``as_of - lag``. Users are listed whether or not they were active.
    """
    run_day = as_date(as_of)
    parts = []
    for cohort, horizon, lag in specs:
        anchor = run_day.fromordinal(run_day.toordinal() - int(lag))
        if cohort == "first_n":
            users = signup_cohort(subscriptions, [anchor]).select("user_id")
        elif cohort == "last_n":
            users = paid_end_cohort(subscriptions, [anchor]).select("user_id")
        else:
            raise ValueError(f"unknown cohort kind {cohort!r}")
        parts.append(
            users.select(
                F.lit(cohort).alias("cohort"),
                F.lit(int(horizon)).cast("int").alias("horizon_days"),
                F.lit(anchor).alias("anchor_date"),
                "user_id",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
