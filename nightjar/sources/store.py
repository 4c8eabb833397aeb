"""Feature history tables: Parquet folders partitioned by the anchor date.

``write_features`` adds a run. By default it replaces the anchor dates of the run
and leaves every other date alone (dynamic partition overwrite), so running a
date twice keeps one copy. A date that was asked for and now has no rows is
replaced by none. ``append`` keeps earlier
copies instead. New columns are welcome: each run writes its own files, and
``read_features`` merges the schemas, giving NULL where an older run lacks a
column.

Writes go through Spark's committer: a failed task is retried and a failed
job leaves the previous partitions of that date in place.
"""

from __future__ import annotations

import os
import uuid
import zlib

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from nightjar.functions.buckets import as_dates

REPLACE = "replace"
APPEND = "append"


def write_features(df: DataFrame, path: str, anchor_col: str, mode: str = REPLACE, dates=()) -> None:
    """Write ``df`` into the history at ``path``, partitioned by ``anchor_col``.

    ``dates`` are the anchor dates the run was made for. Those without rows in
    ``df`` are emptied when replacing; their rows are counted during the write.
    """
    if anchor_col not in df.columns:
        raise ValueError(f"anchor column {anchor_col!r} is not in the frame")
    if mode not in (REPLACE, APPEND):
        raise ValueError(f"unknown write mode {mode!r}; use {REPLACE!r} or {APPEND!r}")
    dates, counted = (as_dates(dates) if dates else []) if mode == REPLACE else [], Observation()
    if dates:
        df = df.observe(counted, *(F.count_if(F.col(anchor_col) == F.lit(day)).alias(day.isoformat()) for day in dates))
    writer = df.write.partitionBy(anchor_col).option("compression", "zstd")
    if mode == APPEND:
        writer.mode("append").parquet(path)
        return
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    rows = counted.get if dates else {}
    none = df.sparkSession.createDataFrame([], df.drop(anchor_col).schema)
    for day in dates:
        if not rows[day.isoformat()]:
            none.write.mode("overwrite").parquet(os.path.join(path, f"{anchor_col}={day.isoformat()}"))


def write_named_features(df: DataFrame, name: str, anchor_col: str, dates, location: str) -> None:
    """Replace ``dates`` in the catalog table ``name`` (``schema.table``) by the rows of ``df``.

    Schema and table are created where they are missing: a Parquet table
    partitioned by ``anchor_col`` over the files at ``location``, with the dates
    that already lie there. An existing table keeps its own location. Dates are
    replaced as by ``write_features`` and then made known to the catalog.
    """
    spark, schema = df.sparkSession, name.rpartition(".")[0]
    if schema:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (`{anchor_col}`) LOCATION '{location}'")
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'")
    write_features(df, described.first()["data_type"], anchor_col, dates=dates)
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)


#: Conditions under which a folder simply has no data yet; other read errors are raised.
NO_DATA = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_features(spark: SparkSession, path: str, anchor_col: str | None = None, schema: T.StructType | None = None):
    """Read a history back, merging the schemas of all runs.

    The anchor column is moved back next to ``user_id``. A folder without data
    files reads as an empty frame when ``schema`` is given.
    """
    reader = spark.read.option("mergeSchema", "true")
    try:
        df = reader.schema(schema).parquet(path) if schema is not None else reader.parquet(path)
    except AnalysisException as error:
        if schema is None or error.getCondition() not in NO_DATA:
            raise
        return spark.createDataFrame([], schema)
    if anchor_col and anchor_col in df.columns:
        rest = [c for c in df.columns if c not in ("user_id", anchor_col)]
        lead = ["user_id"] if "user_id" in df.columns else []
        df = df.select(*lead, anchor_col, *rest)
    return df


def write_summary(spark: SparkSession, table_name: str, path: str, schema: T.StructType, anchor_col: str,
                  dates, horizon: int) -> DataFrame:
    """One row per requested anchor date: rows now stored for it and the table width.

    Counts are read back from the history, so they report what was stored;
    the width is that of ``schema``, the schema the run wrote.
    """
    stored = read_features(spark, path, anchor_col, schema)
    counts = stored.where(F.col(anchor_col).isin(*dates)).groupBy(F.col(anchor_col).alias("anchor_date")).agg(
        F.count(F.lit(1)).alias("rows_written")
    )
    wanted = spark.createDataFrame([(d,) for d in dates], "anchor_date date")
    return wanted.join(counts, "anchor_date", "left").select(
        F.lit(table_name).alias("table_name"),
        "anchor_date",
        F.lit(int(horizon)).cast("int").alias("horizon_days"),
        F.coalesce(F.col("rows_written"), F.lit(0)).cast("bigint").alias("rows_written"),
        F.lit(len(schema.fields)).cast("int").alias("columns_written"),
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run's outputs."""
    return os.path.join(shared_dir(spark), "nightjar", f"{label}-{uuid.uuid4().hex[:12]}")


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back, for steps that read it several times."""
    folder = new_run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def job_dir(spark: SparkSession, label: str, source: str) -> str:
    """The folder of a job over one source, the same for each call, so that reruns replace and resume.

    Other files in the source, or the same ones with another size or change time, give another folder.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
    state = files.agg(F.coalesce(F.bit_xor(F.xxhash64("path", "length", "modificationTime")), F.lit(0))).first()[0]
    return os.path.join(shared_dir(spark), "nightjar", f"{label}-{zlib.crc32(source.rstrip('/').encode()):08x}-{state & (1 << 64) - 1:016x}")
