"""Account ids that are probably another account's id with one typing error."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.functions.ids import known_users

#: Rows that a mistyped id has at most, and how many times as many its account has at least.
MAX_ROWS = 3
MIN_RATIO = 10


def mistyped_user_ids(subscriptions: DataFrame, *logs: DataFrame, max_rows: int = MAX_ROWS, min_ratio: int = MIN_RATIO) -> DataFrame:
    """Rare ids without a subscription that are one edit away from a much busier account with one.

    Numbered ids are often one digit apart, so being close isn't enough. A
    suspect has at most ``max_rows`` rows in all logs and never signed up; its
    likely owner did, and has ``min_ratio`` times as many rows.
    ``candidates`` counts such accounts; ``likely_id`` is the busiest, ties going
    to the smallest id.

    Two ids one edit apart are equal after deleting at most one character
    from each. Ids meet under these shortened forms, never all with all.
    """
    rows = reduce(DataFrame.unionByName, (known_users(log).select("user_id") for log in logs)).groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    signed_up = known_users(subscriptions).select("user_id").distinct()
    suspects = rows.where(F.col("rows") <= max_rows).join(signed_up, "user_id", "left_anti")
    accounts = rows.where(F.col("rows") >= min_ratio).join(signed_up, "user_id", "left_semi")

    def shortened(ids: DataFrame, name: str) -> DataFrame:
        user = F.col("user_id")
        without = F.transform(F.sequence(F.lit(1), F.greatest(F.length(user), F.lit(1))), lambda i: F.concat(F.substr(user, F.lit(1), i - 1), F.substr(user, i + 1)))
        return ids.select(user.alias(name), F.col("rows").alias(f"{name}_rows"), F.explode(F.array_distinct(F.array_append(without, user))).alias("form"))

    pairs = shortened(suspects, "suspect").join(shortened(accounts, "account"), "form").drop("form").distinct()
    likely = pairs.where((F.levenshtein("suspect", "account") == 1) & (F.col("account_rows") >= min_ratio * F.col("suspect_rows")))
    found = likely.groupBy("suspect", "suspect_rows").agg(F.count(F.lit(1)).alias("candidates"), F.min(F.struct((-F.col("account_rows")).alias("rank"), "account")).alias("best"))
    return found.select(F.col("suspect").alias("user_id"), F.col("suspect_rows").alias("rows"), F.col("best.account").alias("likely_id"), (-F.col("best.rank")).alias("likely_id_rows"), "candidates")
