"""Feature families with caller-supplied measures.

The built-in engagement, app-event and messaging sets are just lists of
``Measure``; any list works in their place, and the family decides alignment
and buckets exactly as for the built-in sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.functions import measures as M
from nightjar.functions.buckets import SNAPSHOT_WINDOWS
from nightjar.operators import features as FX

FIRST_N = "first_n"
LAST_N = "last_n"
SNAPSHOT = "snapshot"


def family_features(family: str, log: DataFrame, measures: list[M.Measure], anchor_dates, horizon: int,
                    subscriptions: DataFrame | None = None, bucket: str = FX.DAY, day_col: str = "dt",
                    label_day_col: str | None = None, windows=SNAPSHOT_WINDOWS, id_prefix: str | None = "USER"):
    """Long features of one family over ``log`` with the given measures.

    first_n and last_n need ``subscriptions`` and take ``horizon`` in days with
    day or week buckets; snapshot takes ``horizon`` in weeks and cumulative windows.
    """
    if not measures:
        raise ValueError("at least one measure is needed")
    if family == FIRST_N:
        return FX.first_n_features(log, subscriptions, measures, anchor_dates, horizon, bucket, day_col, label_day_col)
    if family == LAST_N:
        return FX.last_n_features(log, subscriptions, measures, anchor_dates, horizon, bucket, day_col)
    if family == SNAPSHOT:
        return FX.snapshot_features(log, measures, anchor_dates, horizon, windows, day_col, id_prefix)
    raise ValueError(f"unknown family {family!r}")


def completion_measures() -> list[M.Measure]:
    """An example custom set over plays: completion and sleep-content habits."""
    ms = F.col("playback_ms")
    sleepy = F.col("content_type").isin("sleepcast", "sleep music", "wind down")
    return [
        M.count_of("plays", F.lit(True)),
        M.count_of("completed_plays", F.col("content_percentage_consumed") >= 90),
        M.distinct_of("distinct_sleep_titles", F.when(sleepy, F.col("content_id"))),
        M.ratio_of("sleep_playback_share", F.when(sleepy, ms).otherwise(F.lit(0)), ms),
        M.aggregate_of("longest_play_minutes", F.max(ms) / F.lit(M.MS_PER_MINUTE)),
    ]
