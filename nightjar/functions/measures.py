"""Feature measures: named aggregates over an activity log.

A measure is described once and can be evaluated two ways:

* ``aggregate()`` gives a single Spark aggregate expression, used when every
  input row belongs to exactly one output group;
* ``partials()`` / ``merge()`` / ``finish()`` split it into mergeable partial
  aggregates, used when rows are first collapsed to a small grain (a user-day)
  and then rolled up into overlapping windows.

Distinct counts cannot be merged from partial counts; they carry their value
expression so that callers can deduplicate values instead.

Sums are taken over the exact integer column and divided once at the end, so
minute totals are not rounded through 32-bit floats.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM = "sum"
COUNT = "count"
DISTINCT = "distinct"
APPROX_DISTINCT = "approx_distinct"
MEAN = "mean"
RATIO = "ratio"
CUSTOM = "custom"

MS_PER_MINUTE = 60000.0


@dataclass(frozen=True, eq=False)
class Measure:
    """One output column computed by aggregation.

    kind:
      ``sum``       sum(value) / divisor (no division when divisor is 1)
      ``count``     number of rows where ``value`` (a boolean) is true
      ``distinct``  number of distinct non-null ``value``
      ``approx_distinct`` HyperLogLog estimate of the same, within ``rsd``
      ``mean``      avg(value) / divisor
      ``ratio``     sum(value) / sum(denominator); NULL when the latter is 0 or NULL
      ``custom``    ``value`` is itself an aggregate expression (single pass only)
    """

    name: str
    kind: str
    value: Column
    divisor: float = 1.0
    denominator: Column | None = None
    rsd: float = 0.01

    def renamed(self, name: str) -> "Measure":
        return Measure(name, self.kind, self.value, self.divisor, self.denominator, self.rsd)

    def approximate(self, rsd: float = 0.01) -> "Measure":
        """The same measure with distinct counts replaced by HyperLogLog estimates."""
        if self.kind != DISTINCT:
            return self
        return Measure(self.name, APPROX_DISTINCT, self.value, rsd=rsd)

    def _scaled(self, c: Column) -> Column:
        return c / F.lit(self.divisor) if self.divisor != 1.0 else c

    def aggregate(self) -> Column:
        """Single-pass aggregate expression, aliased to the measure name."""
        if self.kind == SUM:
            out = self._scaled(F.sum(self.value))
        elif self.kind == COUNT:
            out = F.count_if(self.value)
        elif self.kind == DISTINCT:
            out = F.count_distinct(self.value)
        elif self.kind == APPROX_DISTINCT:
            out = F.approx_count_distinct(self.value, self.rsd)
        elif self.kind == MEAN:
            out = self._scaled(F.avg(self.value))
        elif self.kind == RATIO:
            out = F.try_divide(F.sum(self.value), F.sum(self.denominator))
        elif self.kind == CUSTOM:
            out = self.value
        else:
            raise ValueError(f"unknown measure kind {self.kind!r}")
        return out.alias(self.name)

    # Mergeable form: everything but exact distinct counts and custom aggregates.

    @property
    def sketch_lg_k(self) -> int:
        """HyperLogLog size for mergeable sketches matching ``rsd`` (2^k buckets)."""
        k = 4
        while 1.04 / (2 ** (k / 2)) > self.rsd and k < 21:
            k += 1
        return k

    def partials(self, where: Column | None = None) -> list[Column]:
        """Partial aggregates for one group, named ``{name}__p{i}``.

        ``where`` restricts the rows that feed them (others count as absent).
        """
        n = self.name

        def only(c: Column) -> Column:
            return c if where is None else F.when(where, c)

        if self.kind == APPROX_DISTINCT:
            hashed = F.when(self.value.isNotNull(), F.xxhash64(self.value))
            return [F.hll_sketch_agg(only(hashed), self.sketch_lg_k).alias(f"{n}__p0")]
        if self.kind == SUM:
            return [F.sum(only(self.value)).alias(f"{n}__p0")]
        if self.kind == COUNT:
            return [F.count_if(only(self.value)).alias(f"{n}__p0")]
        if self.kind == MEAN:
            v = only(self.value)
            return [F.sum(v).alias(f"{n}__p0"), F.count(v).alias(f"{n}__p1")]
        if self.kind == RATIO:
            return [F.sum(only(self.value)).alias(f"{n}__p0"), F.sum(only(self.denominator)).alias(f"{n}__p1")]
        raise ValueError(f"measure {n!r} of kind {self.kind!r} has no mergeable partials")

    def merge(self) -> list[Column]:
        """Aggregates that combine partial rows into coarser partial rows."""
        n = self.name
        if self.kind == APPROX_DISTINCT:
            return [F.hll_union_agg(f"{n}__p0").alias(f"{n}__p0")]
        cols = [f"{n}__p0"] if self.kind in (SUM, COUNT) else [f"{n}__p0", f"{n}__p1"]
        return [F.sum(c).alias(c) for c in cols]

    def finish(self) -> Column:
        """Final value from merged partial columns."""
        n = self.name
        p0 = F.col(f"{n}__p0")
        if self.kind == SUM:
            out = self._scaled(p0)
        elif self.kind == COUNT:
            out = F.coalesce(p0, F.lit(0)).cast("bigint")
        elif self.kind == MEAN:
            out = self._scaled(F.try_divide(p0, F.col(f"{n}__p1")))
        elif self.kind == RATIO:
            out = F.try_divide(p0, F.col(f"{n}__p1"))
        elif self.kind == APPROX_DISTINCT:
            out = F.coalesce(F.hll_sketch_estimate(p0), F.lit(0)).cast("bigint")
        else:
            raise ValueError(f"measure {n!r} of kind {self.kind!r} has no mergeable partials")
        return out.alias(n)


def sum_of(name: str, value: Column, divisor: float = 1.0) -> Measure:
    return Measure(name, SUM, value, divisor)


def count_of(name: str, condition: Column) -> Measure:
    return Measure(name, COUNT, condition)


def distinct_of(name: str, value: Column) -> Measure:
    return Measure(name, DISTINCT, value)


def mean_of(name: str, value: Column, divisor: float = 1.0) -> Measure:
    return Measure(name, MEAN, value, divisor)


def ratio_of(name: str, numerator: Column, denominator: Column) -> Measure:
    return Measure(name, RATIO, numerator, denominator=denominator)


def aggregate_of(name: str, aggregate: Column) -> Measure:
    """Any Spark aggregate expression, e.g. ``F.max("playback_ms")``."""
    return Measure(name, CUSTOM, aggregate)


def prefixed(measures: list[Measure], prefix: str) -> list[Measure]:
    return [m.renamed(prefix + m.name) for m in measures]


def names(measures: list[Measure]) -> list[str]:
    return [m.name for m in measures]


# The ten content categories that get their own playback-minute column, in
# column order. Matching is exact; the column name drops the spaces.
CONTENT_TYPES = (
    "wakeup",
    "course",
    "sleepcast",
    "meditation",
    "wind down",
    "sleep music",
    "mindful activity",
    "soundscape",
    "workout",
    "focus music",
)

# Parts of the day by UTC start hour, in column order.
DAYPARTS = (
    ("latenight", (0, 1, 2, 3, 22, 23)),
    ("earlymorning", (4, 5, 6, 7, 8)),
    ("latemorning", (9, 10, 11)),
    ("afternoon", (12, 13, 14, 15, 16)),
    ("evening", (17, 18, 19, 20, 21)),
)

# App event names counted per row, matched on the lower-cased raw name, and the
# output column each feeds.
APP_EVENT_COUNTS = (
    ("app_starts", "app start"),
    ("email_opens", "email opens"),
    ("email_clicks", "email clicks"),
    ("button_clickthroughs", "button clickthrough"),
    ("subscription_amended", "subscription amended"),
    ("survey_starts", "survey start"),
)

# Patterns on the lower-cased event name for viewed screens and tabs.
SCREEN_PATTERN = "%viewed%screenview%"
TAB_PATTERN = "%viewed%tab%screenview%"

# Messaging event names counted per row, matched exactly, and their columns.
MESSAGE_EVENT_COUNTS = (
    ("emails_received", "users_messages_email_delivery"),
    ("emails_opened", "users_messages_email_open"),
    ("emails_clicked", "users_messages_email_click"),
    ("emails_unsubscribed", "users_messages_email_unsubscribe"),
    ("pushnotifications_received", "users_messages_pushnotification_send"),
    ("pushnotifications_opened", "users_messages_pushnotification_open"),
)

# Plays longer than this count as qualified for category picks.
QUALIFIED_PLAY_MS = 10000


def utc_hour(ts: Column) -> Column:
    """Hour of day of an instant in UTC, whatever the session time zone."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def distinct_playback_measures(style: str | None = None) -> list[Measure]:
    """Distinct content types, titles, playlists and devices.

    ``style`` names the grain in the column, e.g. ``distinct_daily_content_types``.
    """
    infix = f"distinct_{style}_" if style else "distinct_"
    return [
        Measure(f"{infix}content_types", DISTINCT, F.col("content_type")),
        Measure(f"{infix}content_titles", DISTINCT, F.col("content_id")),
        Measure(f"{infix}playlists", DISTINCT, F.col("playlist_id")),
        Measure(f"{infix}devices", DISTINCT, F.col("device_id")),
    ]


def engagement_measures(style: str | None = None, with_ratio: bool = True) -> list[Measure]:
    """The playback engagement set over ``plays``.

    ``with_ratio=False`` leaves out total playback over total duration, as the
    cumulative snapshot windows do.
    """
    ms = F.col("playback_ms")
    out = distinct_playback_measures(style)
    out.append(Measure("content_starts", DISTINCT, F.col("content_start_time")))
    out.append(Measure("playback_minutes", SUM, ms, MS_PER_MINUTE))
    out.append(Measure("duration_minutes", SUM, F.col("duration_ms"), MS_PER_MINUTE))
    out.append(Measure("avg_content_percentage_consumed", MEAN, F.col("content_percentage_consumed"), 100.0))
    if with_ratio:
        out.append(Measure("content_percentage_consumed", RATIO, ms, denominator=F.col("duration_ms")))
    for t in CONTENT_TYPES:
        matched = F.when(F.col("content_type") == t, ms).otherwise(F.lit(0))
        out.append(Measure(f"{t.replace(' ', '')}_playback_minutes", SUM, matched, MS_PER_MINUTE))
    hour = utc_hour(F.col("content_start_time"))
    for part, hours in DAYPARTS:
        matched = F.when(hour.isin(*hours), ms).otherwise(F.lit(0))
        out.append(Measure(f"{part}_playback_minutes", SUM, matched, MS_PER_MINUTE))
    return out


def _lower_event() -> Column:
    return F.lower(F.col("event_type"))


def screen_measures() -> list[Measure]:
    """Distinct raw names of viewed screens and of viewed tabs."""
    raw = F.col("event_type")
    return [
        Measure("distinct_screens_viewed", DISTINCT, F.when(_lower_event().like(SCREEN_PATTERN), raw)),
        Measure("distinct_tabs_viewed", DISTINCT, F.when(_lower_event().like(TAB_PATTERN), raw)),
    ]


def app_event_measures(with_email: bool = True, day_col: str = "client_dt") -> list[Measure]:
    """The app-event set over ``app_events``.

    ``with_email=False`` leaves out email opens and clicks, as the snapshot
    windows do. Active days are distinct ``day_col`` values with an app start.
    """
    lower = _lower_event()
    out = []
    for name, event in APP_EVENT_COUNTS:
        if not with_email and name in ("email_opens", "email_clicks"):
            continue
        out.append(Measure(name, COUNT, lower == event))
    out.append(Measure("active_days_app_start", DISTINCT, F.when(lower == "app start", F.col(day_col))))
    out.extend(screen_measures())
    return out


def message_measures() -> list[Measure]:
    """Email and push counts over ``messages``, matched exactly on event_name."""
    return [Measure(name, COUNT, F.col("event_name") == event) for name, event in MESSAGE_EVENT_COUNTS]


def aggregates(measures: list[Measure]) -> list[Column]:
    return [m.aggregate() for m in measures]
