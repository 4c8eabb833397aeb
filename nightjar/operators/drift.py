"""How far the features of two snapshots differ, feature by feature."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightjar.operators.joins import over_all_tasks
from nightjar.sources.store import staged

SIDES = ("baseline", "current")
#: Ranges of values that each feature is cut into, so that its values are sorted in several tasks.
RANGES = 64


def feature_drift(baseline: DataFrame, current: DataFrame, features: list[str]) -> DataFrame:
    """Missing shares, means and the Kolmogorov-Smirnov distance of each of ``features``.

    NULL, NaN and infinite values are missing. Equal values are counted first.
    Each feature is then cut at approximate quantiles into ranges; running
    shares within a range start from the totals of the ranges before it, so
    no task has to sort all values of a feature. Users are spread over all tasks
    first, since each becomes as many rows as there are features. The cuts decide only where
    the work is done, not the result. Sides without values give NULL.
    """
    def long(side: str, df: DataFrame) -> DataFrame:
        values = over_all_tasks(df, *features).select(*(F.col(f).cast("double").alias(f) for f in features)).unpivot([], features, "feature", "value")
        return values.select("feature", "value", *(F.lit(int(side == s)).cast("bigint").alias(s) for s in SIDES))

    value = F.col("value")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))
    rows = long("baseline", baseline).unionByName(long("current", current)).withColumn("value", F.when(finite, value))

    def mean(side: str) -> Column:
        return F.avg(F.when(F.col(side) == 1, value)).alias(f"{side}_mean")

    totals = rows.groupBy("feature").agg(
        *(F.sum(s).alias(f"{s}_rows") for s in SIDES), *(F.count_if(value.isNotNull() & (F.col(s) == 1)).alias(f"{s}_values") for s in SIDES),
        *map(mean, SIDES), F.percentile_approx(F.round(value, 12), [i / RANGES for i in range(1, RANGES)], 1000).alias("cuts"),
    )
    totals = staged(totals, "drift-totals")  # cuts are approximate: all steps must see the same ones
    counted = rows.where("value is not null").groupBy("feature", F.round(value, 12).alias("value")).agg(*(F.sum(s).alias(s) for s in SIDES))
    bounds = F.broadcast(totals.select("feature", "cuts", *(f"{s}_values" for s in SIDES)))  # one row per feature
    placed = counted.join(bounds, "feature").withColumn("range", F.size(F.filter("cuts", lambda c: c < F.col("value")))).drop("cuts")

    before = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("feature", "range").agg(*(F.sum(s).alias(s) for s in SIDES))
    starts = starts.select("feature", "range", *(F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"{s}_before") for s in SIDES))
    within = Window.partitionBy("feature", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = lambda s: F.try_divide(F.col(f"{s}_before") + F.sum(s).over(within), F.col(f"{s}_values"))
    gaps = placed.join(F.broadcast(starts), ["feature", "range"]).select("feature", F.abs(share("baseline") - share("current")).alias("gap"))
    distance = gaps.groupBy("feature").agg(F.max("gap").alias("ks_distance"))

    every = baseline.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    missing = lambda s: F.try_divide(F.col(f"{s}_rows") - F.col(f"{s}_values"), F.col(f"{s}_rows")).alias(f"{s}_missing_share")
    return every.join(totals, "feature", "left").join(distance, "feature", "left").select(
        "feature", *(F.coalesce(f"{s}_values", F.lit(0)).alias(f"{s}_values") for s in SIDES),
        *map(missing, SIDES), *(f"{s}_mean" for s in SIDES), "ks_distance",
    )
