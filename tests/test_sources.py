"""Reading logs enforces their declared schemas."""

import pytest
from pyspark.sql import functions as F

from nightjar.operators.quality import input_quality_report
from nightjar.sources.logs import SchemaError, read_log, read_logs, table_path, validate


def test_tables_read_and_validate(spark, sf0001):
    for name in ("plays", "subscriptions", "app_events", "messages"):
        df = read_log(spark, table_path(sf0001, name), name)
        assert validate(df, name, required_only=False) is df


def test_missing_column_is_named(spark, sf0001):
    plays = read_logs(spark, sf0001, "plays")[0].drop("duration_ms")
    with pytest.raises(SchemaError, match="plays.duration_ms: missing"):
        validate(plays, "plays")


def test_wrong_type_is_named(spark, sf0001):
    subs = read_logs(spark, sf0001, "subscriptions")[0].withColumn("dt", F.col("dt").cast("string"))
    with pytest.raises(SchemaError, match="subscriptions.dt: string, expected date"):
        validate(subs, "subscriptions")


def test_quality_report_checks_schemas_first(spark, sf0001):
    plays, subs, app, msgs = read_logs(spark, sf0001, "plays", "subscriptions", "app_events", "messages")
    with pytest.raises(SchemaError, match="messages.campaign_name"):
        input_quality_report(plays, subs, app, msgs.drop("campaign_name"))
