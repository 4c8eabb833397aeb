"""Sequences of app events that lead up to the end of a subscription."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.functions.buckets import as_date
from nightjar.functions.ids import known_users
from nightjar.operators.joins import join_small_side
from nightjar.sources.store import staged

DAYS_BEFORE = 56
#: A pattern counts if at least one in this many leavers follows it.
ONE_IN = 20


def leavers_and_stayers(subscriptions: DataFrame, first_end, last_end, still_paid_after, paid_since) -> DataFrame:
    """``user_id``, ``leaver`` and the day ``path_end``, for users whose last paid day lies in the range or after ``still_paid_after``.

    Stayers have paid since ``paid_since`` at the latest; their paths end with the range.
    """
    first, last = as_date(first_end), as_date(last_end)
    users = known_users(subscriptions).groupBy("user_id").agg(F.max("paid_subscription_end_date").alias("end"), F.min("paid_subscription_start_date").alias("start"))
    leaver = F.col("end").between(first, last)
    stayer = (F.col("end") > as_date(still_paid_after)) & (F.col("start") <= as_date(paid_since))
    return users.where(leaver | stayer).select("user_id", leaver.alias("leaver"), F.when(leaver, F.col("end")).otherwise(F.lit(last)).alias("path_end"))


def event_paths(app_events: DataFrame, members: DataFrame, days_before: int = DAYS_BEFORE) -> DataFrame:
    """Patterns of one to three event names that leavers follow, and how many leavers and stayers do.

    A user follows a pattern if different events with its names happened in this
    order, whatever lies between. Patterns grow name by name: of each one a user
    follows, only the earliest place where it can end matters for the next
    name. A longer pattern can't be more common than its beginning, so rare
    beginnings are left out before they grow. No user's events are gathered or sorted.
    """
    members = staged(members, "path-members")
    ends = members.agg(F.min("path_end"), F.max("path_end"), F.count_if("leaver"), F.count_if(~F.col("leaver"))).first()
    n_leavers, n_stayers = ends[2], ends[3]
    first, last = ends[0] or _dt.date(1970, 1, 1), ends[1] or _dt.date(1970, 1, 1)  # without members, any day does
    log = known_users(app_events).where(F.col("client_dt").between(first - _dt.timedelta(days=days_before), last))
    log = log.select(F.col("user_id").alias("_uid"), "client_dt", F.lower("event_type").alias("name"), F.struct("event_time", "event_id").alias("at"))
    in_path = (F.col("_uid") == F.col("user_id")) & (F.col("client_dt") <= F.col("path_end")) & (F.datediff("path_end", "client_dt") <= days_before)
    events = staged(join_small_side(log, members, in_path).select("user_id", "leaver", "name", "at"), "path-events")

    def common(followed: DataFrame) -> DataFrame:
        counts = followed.groupBy("pattern").agg(F.count_if("leaver").alias("leavers"), F.count_if(~F.col("leaver")).alias("stayers"))
        return staged(counts.where((F.col("leavers") > 0) & (ONE_IN * F.col("leavers") >= n_leavers)), "path-patterns")

    names = events.groupBy("user_id", "leaver", "name").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    singles = common(names.withColumn("pattern", F.array("name")))
    frequent = singles.select(F.get("pattern", F.lit(0)).alias("name"))
    by_user = names.join(frequent, "name", "left_semi").groupBy("user_id").agg(F.collect_list(F.struct("name", "first", "last")).alias("names"))  # frequent names only
    by_user = staged(by_user, "path-names")

    begun = events.join(frequent, "name", "left_semi").join(by_user, "user_id").withColumn("before", F.explode(F.filter("names", lambda n: n["first"] < F.col("at"))))
    pairs = staged(begun.groupBy("user_id", "leaver", F.array("before.name", "name").alias("pattern")).agg(F.min("at").alias("end")), "path-pairs")
    common_pairs = common(pairs)
    going_on = pairs.join(common_pairs, "pattern", "left_semi").join(by_user, "user_id").withColumn("after", F.explode(F.filter("names", lambda n: n["last"] > F.col("end"))))
    triples = common(going_on.select("leaver", F.concat("pattern", F.array("after.name")).alias("pattern")))
    share = lambda count, total: F.try_divide(F.col(count), F.lit(total))
    return singles.unionByName(common_pairs).unionByName(triples).select(
        "pattern", "leavers", "stayers", share("leavers", n_leavers).alias("leaver_share"), share("stayers", n_stayers).alias("stayer_share"))
