"""Trailing windows that end on every day of a period.

A window that moves by one day loses one day and gains one. So nothing is
computed per window: rows are reduced to user-days once, and each user's
changes are followed along the calendar.

* Sums come from user-day partial sums over the days of the window.
* A distinct value counts from the day after it was seen until the window has
  passed the last day it was seen. Days closer together than the window is long
  are one stretch. Each stretch adds one at its start and takes one away
  behind its end, and running totals of these are the exact counts.

Between two changes a user's features stay the same; only in the last step is
the row repeated for the days it holds.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightjar.functions import measures as M
from nightjar.functions.buckets import as_date, horizon_label
from nightjar.functions.ids import known_users
from nightjar.operators.windows import stack_values


def stretch_edges(day: Column, span: int, same_value: Window) -> tuple[Column, Column]:
    """Whether a stretch of ``span``-day windows starts with ``day``, and whether one ends with it."""
    earlier, later = F.lag(day).over(same_value), F.lead(day).over(same_value)
    return earlier.isNull() | (F.datediff(day, earlier) > span), later.isNull() | (F.datediff(later, day) > span)


def held_days(totals: DataFrame, keys: list[str], first: _dt.date, last: _dt.date, name: str) -> DataFrame:
    """Repeat each row of ``totals`` for every day from its ``_from`` to the next row's, within the period."""
    following = F.lead("_from").over(Window.partitionBy(*keys).orderBy("_from"))
    begin, end = F.greatest("_from", F.lit(first)), F.least(F.date_sub(following, 1), F.lit(last))
    held = totals.withColumn("_begin", begin).withColumn("_end", end).where("_begin <= _end")
    return held.withColumn(name, F.explode(F.sequence("_begin", "_end"))).drop("_from", "_begin", "_end")


def trailing_features_every_day(log: DataFrame, measures: list[M.Measure], first_day, last_day, horizon_days: int, day_col: str = "dt") -> DataFrame:
    """``trailing_features`` for every snapshot date from ``first_day`` to ``last_day``.

    One row per user and date with a row of the log in the ``horizon_days`` days before it.
    """
    for m in measures:
        if m.kind in (M.CUSTOM, M.APPROX_DISTINCT):
            raise ValueError(f"measure {m.name!r} of kind {m.kind!r} can't be followed from day to day")
    first, last, day = as_date(first_day), as_date(last_day), F.col(day_col)
    rows = known_users(log).where(day.between(first - _dt.timedelta(days=horizon_days), last - _dt.timedelta(days=1))).withColumn("_day", day)
    exact = [m for m in measures if m.kind == M.DISTINCT]
    additive = [M.count_of("_rows", F.lit(True)), *(m for m in measures if m.kind != M.DISTINCT)]
    stacked, fields = stack_values(rows, exact, keep_days=True)
    is_marker = F.col("_k") == -1
    days = stacked.groupBy("user_id", "_k", "_d", *fields).agg(*(p for m in additive for p in m.partials(is_marker)))

    starts, ends = stretch_edges(F.col("_d"), horizon_days, Window.partitionBy("user_id", "_k", *fields).orderBy("_d"))
    edges = F.array(F.struct(F.date_add("_d", 1).alias("_from"), F.lit(1).alias("_sign"), (is_marker | starts).alias("_is")),
                    F.struct(F.date_add("_d", horizon_days + 1).alias("_from"), F.lit(-1).alias("_sign"), (is_marker | ends).alias("_is")))
    changes = days.withColumn("_edges", edges).withColumn("_edge", F.explode("_edges")).where("_edge._is").select("*", "_edge.*")
    sums = [f"{m.name}__p{i}" for m in additive for i in range(len(m.merge()))]
    per_day = changes.groupBy("user_id", "_from").agg(
        *(F.sum(F.when(F.col("_sign") == 1, F.col(c))).alias(c) for c in sums),
        *(F.sum(F.when(F.col("_k") == i, F.col("_sign")).otherwise(0)).alias(f"_n{i}") for i in range(len(exact))),
    )

    along = Window.partitionBy("user_id").orderBy(F.unix_date("_from"))
    in_window, so_far = along.rangeBetween(1 - horizon_days, 0), along.rowsBetween(Window.unboundedPreceding, 0)
    totals = per_day.select("user_id", "_from", *(F.sum(c).over(in_window).alias(c) for c in sums), *(F.sum(f"_n{i}").over(so_far).alias(f"_n{i}") for i in range(len(exact))))
    held = held_days(totals, ["user_id"], first, last, "snapshot_date").where("_rows__p0 > 0")
    finished = {m.name: m.finish() for m in additive} | {m.name: F.col(f"_n{i}").alias(m.name) for i, m in enumerate(exact)}
    return held.select("user_id", "snapshot_date", *(finished[m.name] for m in measures))


def engagement_for_every_day(plays: DataFrame, first_day, last_day, horizon_days: int = 28) -> DataFrame:
    """Trailing engagement of every user for every day of a period."""
    return trailing_features_every_day(plays, M.prefixed(M.engagement_measures(), horizon_label(horizon_days) + "_"), first_day, last_day, horizon_days)


#: Days counted as a day, a week and a month of active users.
ACTIVE_SPANS = (("daily_users", 1), ("weekly_users", 7), ("monthly_users", 28))


def active_user_rollup(plays: DataFrame, first_day, last_day) -> DataFrame:
    """Exact active users of every day, week and month up to each day, by content type and daypart, by either and overall.

    Users are followed like distinct values above, once in each combination they
    belong to, so totals count nobody twice. Combinations without a user in the
    last 28 days have no row.
    """
    first, last = as_date(first_day), as_date(last_day)
    longest = max(span for _, span in ACTIVE_SPANS)
    hour = M.utc_hour(F.col("content_start_time"))
    part = F.coalesce(*(F.when(hour.isin(*hours), name) for name, hours in M.DAYPARTS))
    rows = known_users(plays).where(F.col("dt").between(first - _dt.timedelta(days=longest - 1), last))
    rows = rows.select("user_id", "dt", "content_type", part.alias("daypart")).distinct()
    combination = lambda every_type, every_part: F.struct(
        F.lit(every_type).alias("all_content_types"), F.when(F.lit(not every_type), F.col("content_type")).alias("content_type"),
        F.lit(every_part).alias("all_dayparts"), F.when(F.lit(not every_part), F.col("daypart")).alias("daypart"),
    )
    keys = ["all_content_types", "content_type", "all_dayparts", "daypart"]
    days = rows.select("user_id", "dt", F.explode(F.array(*(combination(t, p) for t in (False, True) for p in (False, True)))).alias("c")).select("user_id", "dt", "c.*").distinct()

    same_user, changes = Window.partitionBy("user_id", *keys).orderBy("dt"), []
    for i, (_, span) in enumerate(ACTIVE_SPANS):
        starts, ends = stretch_edges(F.col("dt"), span, same_user)
        changes += [F.struct(F.lit(i).alias("i"), F.col("dt").alias("_from"), starts.cast("int").alias("n")),
                    F.struct(F.lit(i).alias("i"), F.date_add("dt", span).alias("_from"), (-ends.cast("int")).alias("n"))]
    per_day = days.withColumn("_changes", F.array(*changes)).select(*keys, F.explode("_changes").alias("c")).where("c.n != 0").groupBy(*keys, "c._from").agg(
        *(F.sum(F.when(F.col("c.i") == i, F.col("c.n")).otherwise(0)).alias(name) for i, (name, _) in enumerate(ACTIVE_SPANS)))
    so_far = Window.partitionBy(*keys).orderBy("_from").rowsBetween(Window.unboundedPreceding, 0)
    totals = per_day.select(*keys, "_from", *(F.sum(name).over(so_far).alias(name) for name, _ in ACTIVE_SPANS))
    held = held_days(totals, keys, first, last, "day").where(F.col(ACTIVE_SPANS[-1][0]) > 0)
    return held.select("day", *keys, *(name for name, _ in ACTIVE_SPANS))
