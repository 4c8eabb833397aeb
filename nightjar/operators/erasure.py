"""Removing users who asked to be forgotten from stored feature histories."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.functions.ids import known_users, normalized_id
from nightjar.operators.joins import join_small_side
from nightjar.sources.store import read_features, staged, write_features


def erase_users(spark: SparkSession, tables: dict[str, str], anchor: str, ids: DataFrame, dates) -> DataFrame:
    """Remove all rows of the users in ``ids`` from histories; one row per table and date with the rows before, erased and left.

    ``tables`` maps names to paths, ``ids`` has a ``user_id`` in any spelling: case
    and surrounding spaces don't matter, nor do repeated or unknown ids. Only
    ``dates`` are looked at, and of these only ones with such users are written.
    """
    asked = staged(known_users(ids).select(normalized_id(F.col("user_id")).alias("_asked")).distinct(), "users-to-erase")
    wanted = spark.createDataFrame([(day,) for day in dates], "snapshot_date date")
    reports = []
    for name, path in tables.items():
        stored = read_features(spark, path)
        rows = stored.where(F.col(anchor).isin(dates))
        marked = join_small_side(rows.select(anchor, "user_id"), asked, normalized_id(F.col("user_id")) == F.col("_asked"), "left")
        counts = marked.groupBy(F.col(anchor).alias("snapshot_date")).agg(F.count(F.lit(1)).alias("rows_before"), F.count("_asked").alias("rows_erased"))
        report = staged(wanted.join(counts, "snapshot_date", "left").na.fill(0), "erased-rows")
        touched = [row[0] for row in report.where("rows_erased > 0").select("snapshot_date").collect()]
        if touched:
            left = join_small_side(rows.where(F.col(anchor).isin(touched)), asked, normalized_id(F.col("user_id")) == F.col("_asked"), "left_anti")
            write_features(staged(left, "rows-left"), path, anchor, dates=touched)
        reports.append(report.select(F.lit(name).alias("table_name"), "snapshot_date", "rows_before", "rows_erased", (F.col("rows_before") - F.col("rows_erased")).alias("rows_left")))
    return reduce(DataFrame.unionByName, reports)
