"""Session settings the feature plans are designed around.

Adaptive execution sizes shuffle partitions from measured map output and
splits skewed join partitions, which the cohort joins rely on when a cohort is
too large to broadcast. Partition sizes (``spark.sql.files.maxPartitionBytes``,
``spark.sql.adaptive.advisoryPartitionSizeInBytes``) are left to the cluster:
larger values suit very large inputs, Spark's defaults suit small ones. Time-of-day features are computed in UTC whatever the
session time zone, but UTC keeps displayed instants consistent.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def feature_session(app_name: str = "nightjar", master: str | None = None, **overrides: str) -> SparkSession:
    """Get or create a session with ``RECOMMENDED_CONF`` plus ``overrides``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **overrides}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
