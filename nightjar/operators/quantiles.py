"""Approximate quantiles of playback lengths in cumulative windows."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.functions.buckets import SNAPSHOT_WINDOWS, active_windows, as_date, window_label
from nightjar.functions.ids import ACCOUNT_PREFIX, known_users

#: Size of the sketches. Ranks are then off by about 0.2 percent, and small groups are exact.
SKETCH_SIZE = 1600


def playback_length_quantiles(plays: DataFrame, snapshot_date, horizon_weeks: int = 52, windows=SNAPSHOT_WINDOWS,
                              quantiles=(0.5, 0.9, 0.99), id_prefix: str | None = ACCOUNT_PREFIX) -> DataFrame:
    """Number and quantiles of known playback lengths per user and window before ``snapshot_date``.

    Each play enters one sketch, that of the shortest window it lies in; longer
    windows merge the sketches of shorter ones.
    """
    day, weeks = as_date(snapshot_date), active_windows(windows, horizon_weeks)
    rows = known_users(plays, id_prefix).where(F.col("dt").between(day - _dt.timedelta(days=7 * weeks[-1]), day - _dt.timedelta(days=1)) & F.col("playback_ms").isNotNull())
    back = F.datediff(F.lit(day), "dt")
    shortest = F.coalesce(*(F.when(back <= 7 * w, F.lit(w)) for w in weeks))
    parts = rows.groupBy("user_id", shortest.alias("_w")).agg(F.count(F.lit(1)).alias("plays"), F.kll_sketch_agg_bigint("playback_ms", SKETCH_SIZE).alias("_lengths"))
    holding = F.explode(F.filter(F.array(*map(F.lit, weeks)), lambda w: w >= F.col("_w")))
    merged = parts.withColumn("_weeks", holding).groupBy("user_id", "_weeks").agg(F.sum("plays").alias("plays"), F.kll_merge_agg_bigint("_lengths").alias("_lengths"))
    labels = F.coalesce(*(F.when(F.col("_weeks") == w, F.lit(window_label(w))) for w in weeks))
    return merged.select("user_id", F.lit(day).alias("snapshot_date"), labels.alias("weeks_before_snapshot"), "plays",
                         *(F.kll_sketch_get_quantile_bigint("_lengths", F.lit(float(q))).alias(f"p{round(100 * q)}_playback_ms") for q in quantiles))
