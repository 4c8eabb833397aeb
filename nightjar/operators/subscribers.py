"""How long paid subscriptions last, and how the number of payers moves from month to month."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightjar.functions.buckets import as_date
from nightjar.functions.ids import known_users
from nightjar.operators.cohorts import dedupe_subscriptions


def subscription_survival(subscriptions: DataFrame, as_of) -> DataFrame:
    """Share of paid periods still running after each number of days, with and without a trial before.

    Periods that run beyond ``as_of`` are at risk up to that day and never end
    here. Periods are first counted by length, so what is sorted is bounded by the calendar.
    """
    day, start, end = F.lit(as_date(as_of)), F.col("paid_subscription_start_date"), F.col("paid_subscription_end_date")
    periods = dedupe_subscriptions(subscriptions).where((start <= day) & (end >= start))
    lengths = periods.groupBy(F.col("free_trial_start_date").isNotNull().alias("had_trial"), F.datediff(F.least(end, day), start).alias("days")).agg(
        F.count(F.lit(1)).alias("observed"), F.count_if(end <= day).alias("ended"))
    by_length = Window.partitionBy("had_trial").orderBy("days")
    at_risk = lengths.withColumn("at_risk", F.sum("observed").over(by_length.rowsBetween(0, Window.unboundedFollowing))).where("ended > 0")
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(by_length.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.select("had_trial", "days", "at_risk", "ended", survival.alias("survival"))


def subscriber_movement(subscriptions: DataFrame, first_month, last_month) -> DataFrame:
    """Payers that each month opened with, gained, won back, lost and closed with.

    Users are reduced to whether they paid on the last day of each month and
    when they first paid; repeated and overlapping rows make no difference.
    """
    months, month, last = [], as_date(first_month).replace(day=1), as_date(last_month)
    while month <= last:
        months.append(month)
        month = (month + _dt.timedelta(days=31)).replace(day=1)
    one_day, start, end = _dt.timedelta(days=1), F.col("paid_subscription_start_date"), F.col("paid_subscription_end_date")
    pays = [F.max((start <= F.lit(day)) & (end >= F.lit(day))) for day in (m - one_day for m in [*months, month])]
    users = known_users(subscriptions).where(start <= end).groupBy("user_id").agg(F.min(start).alias("first_paid"), F.array(*pays).alias("pays"))
    each = users.select("first_paid", F.explode(F.transform(F.array(*map(F.lit, months)), lambda m, i: F.struct(
        m.alias("month"), F.get("pays", i).alias("opened"), F.get("pays", i + 1).alias("closed")))).alias("m")).select("first_paid", "m.*")
    before = F.col("first_paid") < F.col("month")
    counts = each.groupBy("month").agg(
        F.count_if("opened").alias("opening"), F.count_if(F.col("closed") & ~before).alias("joined"), F.count_if(F.col("closed") & ~F.col("opened") & before).alias("returned"),
        F.count_if(F.col("opened") & ~F.col("closed")).alias("lost"), F.count_if("closed").alias("closing"))
    every = subscriptions.sparkSession.createDataFrame([(m,) for m in months], "month date")
    return every.join(counts, "month", "left").na.fill(0)
