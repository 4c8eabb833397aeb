"""Feature jobs: build wide tables for anchor dates and write them to history tables.

A job is a function call: arguments are validated first, then each table is
built as one Spark plan and written with date replacement, so reruns are
idempotent and a failed run leaves the other tables and dates untouched.
Every job returns a small summary frame read back from what was stored:
table_name, anchor_date, horizon_days, rows_written, columns_written.
"""

from __future__ import annotations

import datetime as _dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.functions.buckets import as_date, as_dates
from nightjar.plans import tables as TB
from nightjar.sources.store import read_features, write_features, write_summary

FIRST_N = "first_n"
LAST_N = "last_n"
SNAPSHOT = "snapshot"
FAMILIES = (FIRST_N, LAST_N, SNAPSHOT)

ANCHORS = {FIRST_N: "signup_date", LAST_N: "paid_subscription_end_date", SNAPSHOT: "snapshot_date"}

# Default destination names of each family: (engagement table, events table).
DESTINATIONS = {
    FIRST_N: ("features__engagement_first_n_days", "features__events_first_n_days"),
    LAST_N: ("features__engagement_last_n_days", "features__events_last_n_days"),
    SNAPSHOT: ("features__engagement_snapshot", "features__events_snapshot"),
}
FIRST_7_DESTINATIONS = ("features__engagement_first_7_days", "features__events_first_7_days")

# Accepted horizons: first-N in days, 7 to 28; last-N in days; snapshot in weeks.
FIRST_N_HORIZONS = range(7, 29)


@dataclass(frozen=True, eq=False)
class Logs:
    """The four input logs of the feature jobs (any may be None if unused)."""

    plays: DataFrame | None = None
    app_events: DataFrame | None = None
    messages: DataFrame | None = None
    subscriptions: DataFrame | None = None


class JobArgumentError(ValueError):
    """A job was called with arguments it cannot run with; nothing was written."""


def validate_args(family: str, anchor_date, horizon) -> tuple[str, _dt.date, int]:
    if family not in FAMILIES:
        raise JobArgumentError(f"family must be one of {', '.join(FAMILIES)}, not {family!r}")
    try:
        day = as_date(anchor_date)
    except (TypeError, ValueError) as exc:
        raise JobArgumentError(f"anchor date {anchor_date!r} is not an ISO date (YYYY-MM-DD)") from exc
    if isinstance(horizon, bool) or not isinstance(horizon, int):
        try:
            if isinstance(horizon, bool) or float(horizon) != int(horizon):
                raise ValueError
            horizon = int(horizon)
        except (TypeError, ValueError) as exc:
            raise JobArgumentError(f"horizon {horizon!r} is not a whole number") from exc
    if family == FIRST_N and horizon not in FIRST_N_HORIZONS:
        raise JobArgumentError(f"first_n horizons run from 7 to 28 days, not {horizon}")
    if horizon < 1:
        raise JobArgumentError(f"{family} horizon must be positive, not {horizon}")
    return family, day, horizon


ENGAGEMENT = "engagement"
EVENTS = "events"


def build_table(logs: Logs, family: str, kind: str, dates, horizon: int) -> DataFrame:
    """The engagement or events wide table of a family for the given anchor dates."""
    if family == FIRST_N:
        if kind == ENGAGEMENT:
            return TB.first_n_engagement_table(logs.plays, logs.subscriptions, dates, horizon)
        return TB.first_n_events_table(logs.app_events, logs.subscriptions, dates, horizon)
    if family == LAST_N:
        if kind == ENGAGEMENT:
            return TB.last_n_engagement_table(logs.plays, logs.subscriptions, dates, horizon)
        return TB.last_n_events_table(logs.app_events, logs.subscriptions, dates, horizon)
    if kind == ENGAGEMENT:
        return TB.snapshot_engagement_table(logs.plays, dates, horizon)
    return TB.snapshot_events_table(logs.app_events, logs.messages, dates, horizon)


def build_tables(logs: Logs, family: str, dates, horizon: int) -> tuple[DataFrame, DataFrame]:
    return (build_table(logs, family, ENGAGEMENT, dates, horizon), build_table(logs, family, EVENTS, dates, horizon))


def write_table(spark: SparkSession, table: DataFrame, warehouse: str, name: str, family: str, dates,
                horizon: int, mode: str = "replace") -> DataFrame:
    """Write one wide table for its anchor dates and summarise what is stored."""
    path = os.path.join(warehouse, name)
    anchor = ANCHORS[family]
    write_features(table, path, anchor, mode, dates)
    return write_summary(spark, name, path, table.schema, anchor, as_dates(dates), horizon)


def run_family(spark: SparkSession, logs: Logs, family: str, dates, horizon: int, warehouse: str,
               destinations: tuple[str, str] | None = None, which: tuple[bool, bool] = (True, True)) -> DataFrame:
    """Build and write the family's tables (both by default) for the anchor dates."""
    dest = destinations or DESTINATIONS[family]
    summaries = []
    for wanted, kind, name in zip(which, (ENGAGEMENT, EVENTS), dest):
        if wanted:
            table = build_table(logs, family, kind, dates, horizon)
            summaries.append(write_table(spark, table, warehouse, name, family, dates, horizon))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def feature_job(spark: SparkSession, logs: Logs, family: str, anchor_date, horizon, warehouse: str,
                engagement_dest: str | None = None, events_dest: str | None = None) -> DataFrame:
    """Entry point of one family: validate, build both tables for one date, write them.

    Invalid arguments raise ``JobArgumentError`` before anything is read or written.
    """
    family, day, horizon = validate_args(family, anchor_date, horizon)
    default = DESTINATIONS[family]
    dest = (engagement_dest or default[0], events_dest or default[1])
    for name in dest:
        if not name or os.sep in name or name.startswith("."):
            raise JobArgumentError(f"destination {name!r} must be a plain table name")
    if dest[0] == dest[1]:
        raise JobArgumentError(f"both tables would be written to {dest[0]!r}")
    return run_family(spark, logs, family, [day], horizon, warehouse, dest)


# The daily launcher's three runs: (family, horizon, days before the run day, destinations).
SCHEDULE = (
    (FIRST_N, 28, 28, DESTINATIONS[FIRST_N]),
    (FIRST_N, 7, 7, FIRST_7_DESTINATIONS),
    (LAST_N, 56, 1, DESTINATIONS[LAST_N]),
)


def scheduled_feature_run(spark: SparkSession, logs: Logs, as_of, warehouse: str, schedule=SCHEDULE) -> DataFrame:
    """Daily launcher: first-N for signups 28 and 7 days ago, last-N for paid ends yesterday.

    Runs one after another; each replaces only its own anchor date, so a failed
    run leaves the others written and a rerun of the same day changes nothing.
    """
    run_day = as_date(as_of)
    out = None
    for family, horizon, lag, dest in schedule:
        anchor = run_day - _dt.timedelta(days=int(lag))
        summary = run_family(spark, logs, family, [anchor], horizon, warehouse, dest)
        out = summary if out is None else out.unionByName(summary)
    return out


def backfill(spark: SparkSession, logs: Logs, family: str, dates, horizon: int, warehouse: str,
             destinations: tuple[str, str] | None = None, chunk_days: int = 7, job_name: str | None = None):
    """Backfill many anchor dates into a family's tables, restartably.

    Dates are built in chunks of ``chunk_days`` (each chunk is one multi-date
    Spark job per table). After both tables of a chunk are written, its dates
    are recorded in a progress table; a restart skips recorded dates. A stop
    between the write and the record only means the chunk is rewritten, which
    date replacement makes harmless. Returns one summary row per table and date.
    """
    family, _, horizon = validate_args(family, as_dates(dates)[0], horizon)
    all_dates = as_dates(dates)
    dest = destinations or DESTINATIONS[family]
    name = job_name or f"backfill__{dest[0]}__{dest[1]}__h{horizon}"
    progress_path = os.path.join(warehouse, "_progress", name)
    done = set(completed_dates(spark, progress_path))
    todo = [d for d in all_dates if d not in done]
    schemas = {}
    for i in range(0, len(todo), chunk_days):
        chunk = todo[i : i + chunk_days]
        engagement, events = build_tables(logs, family, chunk, horizon)
        for table, table_name in zip((engagement, events), dest):
            write_features(table, os.path.join(warehouse, table_name), ANCHORS[family], dates=chunk)
            schemas[table_name] = table.schema
        mark_completed(spark, progress_path, chunk)
    if len(schemas) < 2:
        engagement, events = build_tables(logs, family, all_dates[:1], horizon)
        schemas = {dest[0]: engagement.schema, dest[1]: events.schema}
    summaries = [
        write_summary(spark, n, os.path.join(warehouse, n), schemas[n], ANCHORS[family], all_dates, horizon)
        for n in dest
    ]
    return summaries[0].unionByName(summaries[1])


def completed_dates(spark: SparkSession, progress_path: str) -> list[_dt.date]:
    """Anchor dates a backfill has recorded as fully written."""
    stored = read_features(spark, progress_path, schema=_PROGRESS_SCHEMA)
    return [r.anchor_date for r in stored.select("anchor_date").distinct().collect()]


def mark_completed(spark: SparkSession, progress_path: str, dates) -> None:
    rows = spark.createDataFrame([(d,) for d in as_dates(dates)], _PROGRESS_SCHEMA)
    rows.withColumn("recorded_at", F.current_timestamp()).write.mode("append").parquet(progress_path)


_PROGRESS_SCHEMA = "anchor_date date"
