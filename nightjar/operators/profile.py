"""Trailing engagement and category picks of one column in a single pass over plays.

The engagement measures need distinct values per user and the picks need
per-(user, value) playback and counts. Both come from one stacked aggregation:
every play contributes a marker element (the additive partials), one element
per distinct measure (its value), and one element for the pick column (its
value, playback and qualified flag). A second aggregation per user merges the
partials, counts distinct values and chooses the picks, so the window is read
once and shuffled twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.functions import measures as M
from nightjar.functions.buckets import as_date, horizon_label
from nightjar.functions.measures import QUALIFIED_PLAY_MS
from nightjar.operators.features import trailing_rows
from nightjar.operators.habits import FREQUENT, PLAYED, RECENT


def trailing_engagement_with_picks(
    plays: DataFrame,
    snapshot_date,
    horizon_days: int = 28,
    col: str = "content_type",
    min_playback_ms: int = QUALIFIED_PLAY_MS,
    measures: list[M.Measure] | None = None,
) -> DataFrame:
    """One row per user with a play in [D - h, D - 1]: ``last{h}d_*`` engagement and the three picks.

    Picks follow the category rules: recent and frequent look at plays over
    ``min_playback_ms`` (NULL when the user has none), played looks at all plays.
    """
    d = as_date(snapshot_date)
    ms = M.prefixed(measures or M.engagement_measures(), horizon_label(horizon_days) + "_")
    exact = [m for m in ms if m.kind == M.DISTINCT]
    additive = [m for m in ms if m.kind != M.DISTINCT]
    rows = trailing_rows(plays, d, horizon_days)
    qualified = F.col("playback_ms") > F.lit(min_playback_ms)

    pick = len(exact)
    fields = [f"_v{i}" for i in range(len(exact) + 1)]
    values = [m.value for m in exact] + [F.col(col).cast("string")]

    def element(k):
        return F.struct(F.lit(k).alias("_k"), *[F.when(F.lit(k == j), values[j]).alias(fields[j]) for j in range(len(values))])

    marker = F.struct(F.lit(-1).alias("_k"), *[F.when(F.lit(False), v).alias(f) for v, f in zip(values, fields)])
    stacked = rows.withColumn("_q", qualified).withColumn(
        "_e", F.explode(F.array(marker, *[element(k) for k in range(len(values))]))
    ).select("*", "_e.*").drop("_e")
    present = reduce(lambda a, b: a | b, [F.col(f).isNotNull() for f in fields[:-1]]) if exact else F.lit(False)
    stacked = stacked.where((F.col("_k") < 0) | (F.col("_k") == pick) | present)

    is_marker = F.col("_k") == -1
    is_pick = F.col("_k") == pick
    grouped = stacked.groupBy("user_id", "snapshot_date", "_k", *fields).agg(
        *[p for m in additive for p in m.partials(is_marker)],
        F.sum(F.when(is_pick, F.col("playback_ms"))).alias("_playback"),
        F.count_if(is_pick & F.col("_q")).alias("_qualified_plays"),
        F.max(F.when(is_pick & F.col("_q"), F.col("dt"))).alias("_last_qualified"),
    )

    v = F.col(fields[pick])
    value_last = [v.isNull(), v]
    has_q = F.col("_qualified_plays") > 0
    recent_key = F.when(is_pick & has_q, F.struct(F.negative(F.unix_date(F.col("_last_qualified"))), *value_last))
    played_key = F.when(is_pick, F.struct(F.col("_playback").isNull(), F.negative(F.col("_playback")), *value_last))
    frequent_key = F.when(is_pick & has_q, F.struct(F.negative(F.col("_qualified_plays")), *value_last))
    per_user = grouped.groupBy("user_id", "snapshot_date").agg(
        *[c for m in additive for c in m.merge()],
        *[F.count_if(F.col("_k") == i).alias(f"_n{i}") for i in range(len(exact))],
        F.max(is_pick & has_q).alias("_qualified"),
        F.min_by(F.when(is_pick, v), recent_key).alias(f"{RECENT}_{col}"),
        F.min_by(F.when(is_pick, v), played_key).alias(f"{PLAYED}_{col}"),
        F.min_by(F.when(is_pick, v), frequent_key).alias(f"{FREQUENT}_{col}"),
    )
    finished = {m.name: m.finish() for m in additive}
    finished.update({m.name: F.col(f"_n{i}").cast("bigint").alias(m.name) for i, m in enumerate(exact)})
    return per_user.select(
        "user_id",
        "snapshot_date",
        *[finished[m.name] for m in ms],
        F.when(F.col("_qualified"), F.col(f"{RECENT}_{col}")).alias(f"{RECENT}_{col}"),
        f"{PLAYED}_{col}",
        F.when(F.col("_qualified"), F.col(f"{FREQUENT}_{col}")).alias(f"{FREQUENT}_{col}"),
    )
