"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nightjar.sources.store import new_run_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back.

    Later steps read the files instead of computing ``df`` again, also after
    executors are lost. The folder is new for each call and is left to the
    cleaning of the shared folder, since results may still read it.
    """
    folder = new_run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
