"""The uptime report: anchor, ranges, range totals and the three-range report.

The anchor A is the greatest local time of any valid poll. With D the
anchor's midnight and H the anchor truncated to the hour, the ranges are
week ``[D - 7 days, D)``, day ``[D - 1 day, D)`` and hour ``[H - 1 hour, H)``
(``[D - 1 hour, H)`` under the as-coded preset). Week and day totals are
uncapped; hour totals are capped at one hour per shift and per store.

The anchor is fetched to the driver as one value before the report plan is
built, so the range bounds are literals: a redundant bound on
``timestamp_utc`` then reaches the Parquet scan and skips row groups and
partitions outside the ranges.
"""
from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwatch.config import DOCUMENTED, HOUR_US, MAX_ZONE_OFFSET_US, ReportOptions
from shiftwatch.functions.timeofday import day_start, hour_start
from shiftwatch.operators.localize import localize, store_profile
from shiftwatch.operators.matching import match_shifts
from shiftwatch.operators.polls import valid_polls
from shiftwatch.operators.segments import cap_shift_totals, observed_shift_totals, store_totals
from shiftwatch.sources.tables import StoreTables

REPORT_COLUMNS = [
    "report_id", "store_id",
    "uptime_last_hour", "uptime_last_day", "uptime_last_week",
    "downtime_last_hour", "downtime_last_day", "downtime_last_week",
]
REPORT_SCHEMA = (
    "report_id string, store_id long, uptime_last_hour long, uptime_last_day long, uptime_last_week long, "
    "downtime_last_hour long, downtime_last_day long, downtime_last_week long"
)
ANCHOR_SCHEMA = "kind string, anchor timestamp_ntz, range_start timestamp_ntz, range_end timestamp_ntz"
#: No zone is this far from UTC.
ZONE_MARGIN = timedelta(microseconds=MAX_ZONE_OFFSET_US)


@dataclass(frozen=True)
class ReportRanges:
    """Half-open local wall-clock ranges of one report run."""

    anchor: datetime
    week: tuple[datetime, datetime]
    day: tuple[datetime, datetime]
    hour: tuple[datetime, datetime]


def report_ranges(anchor: datetime, options: ReportOptions = DOCUMENTED) -> ReportRanges:
    d = datetime(anchor.year, anchor.month, anchor.day)
    h = anchor.replace(minute=0, second=0, microsecond=0)
    hour_start_ts = d - timedelta(hours=1) if options.hour_from_midnight else h - timedelta(hours=1)
    return ReportRanges(anchor, (d - timedelta(days=7), d), (d - timedelta(days=1), d), (hour_start_ts, h))


def localized_valid_polls(tables: StoreTables, options: ReportOptions = DOCUMENTED) -> DataFrame:
    """Valid polls (copies included) with their store profile and local fields."""
    return localize(valid_polls(tables.polls), store_profile(tables.zones, tables.hours), options)


def restrict_to_local_range(polls: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Keep polls with ``start <= local_ts < end``.

    The extra bound on ``timestamp_utc`` is implied by the first (no zone is
    two days away from UTC) and, unlike it, can be pushed into the scan.
    """
    return polls.where(
        (F.col("timestamp_utc") >= F.lit(start - ZONE_MARGIN))
        & (F.col("timestamp_utc") < F.lit(end + ZONE_MARGIN))
        & (F.col("local_ts") >= F.lit(start))
        & (F.col("local_ts") < F.lit(end))
    )


def find_anchor(tables: StoreTables, options: ReportOptions = DOCUMENTED) -> datetime | None:
    """The latest local time of any valid poll, or None without valid polls.

    Two small jobs: the latest UTC time first, then the local maximum over
    the polls within two days of it, the only ones that can hold it.
    """
    valid = valid_polls(tables.polls)
    latest_utc = valid.agg(F.max("timestamp_utc")).first()[0]
    if latest_utc is None:
        return None
    near = localize(
        valid.where(F.col("timestamp_utc") >= F.lit(latest_utc - 2 * ZONE_MARGIN)),
        store_profile(tables.zones, tables.hours),
        options,
    )
    return near.agg(F.max("local_ts")).first()[0]


def report_anchor(tables: StoreTables, options: ReportOptions = DOCUMENTED) -> DataFrame:
    """Three rows (kind, anchor, range_start, range_end); none without valid polls."""
    spark = tables.polls.sparkSession
    anchor = find_anchor(tables, options)
    if anchor is None:
        return spark.createDataFrame([], ANCHOR_SCHEMA)
    a = F.lit(anchor).cast("timestamp_ntz")
    d, h = day_start(a), hour_start(a)
    hour_from = d if options.hour_from_midnight else h
    rows = F.array(
        F.struct(F.lit("week").alias("kind"), (d - F.expr("INTERVAL 7 DAYS")).alias("s"), d.alias("e")),
        F.struct(F.lit("day").alias("kind"), (d - F.expr("INTERVAL 1 DAYS")).alias("s"), d.alias("e")),
        F.struct(F.lit("hour").alias("kind"), (hour_from - F.expr("INTERVAL 1 HOURS")).alias("s"), h.alias("e")),
    )
    return (
        spark.range(1)
        .select(F.inline(rows))
        .select("kind", a.alias("anchor"), F.col("s").alias("range_start"), F.col("e").alias("range_end"))
    )


def range_uptime(
    tables: StoreTables,
    start: datetime,
    end: datetime,
    options: ReportOptions = DOCUMENTED,
    capped: bool = False,
) -> DataFrame:
    """(store_id, uptime_us, downtime_us) during business hours in ``[start, end)`` local time.

    With ``capped`` the hour rules apply: shift and store totals are capped at
    one hour, durations still run to the shift edges.
    """
    polls = restrict_to_local_range(localized_valid_polls(tables, options), start, end)
    totals = observed_shift_totals(match_shifts(polls, tables.hours, options, distinct_intervals=False), options.slice_us)
    if capped:
        return store_totals(cap_shift_totals(totals), cap_us=HOUR_US)
    return store_totals(totals)


def _empty_report(tables: StoreTables) -> DataFrame:
    return tables.polls.sparkSession.createDataFrame([], REPORT_SCHEMA)


def uptime_report_for(
    tables: StoreTables,
    anchor: datetime | None,
    options: ReportOptions = DOCUMENTED,
    report_id: str | None = None,
) -> DataFrame:
    """The three-range report for ``anchor``, one row per store with a shift in some range.

    All ranges come from one pass: polls of the week range are tagged
    ``week``, those of the hour range ``hour`` (a poll may carry both). The
    day range ``[D - 1 day, D)`` is exactly the week's shifts dated D - 1,
    because shifts never cross local midnight, so it needs no pass of its own.
    A range without any shift of a store leaves its two columns NULL.
    """
    if anchor is None:
        return _empty_report(tables)
    report_id = report_id or str(uuid.uuid4())
    r = report_ranges(anchor, options)
    polls = polls_of_report(localized_valid_polls(tables, options), r)
    return report_figures(polls, tables.hours, r, options).select(F.lit(report_id).alias("report_id"), *REPORT_COLUMNS[1:])


def polls_of_report(localized: DataFrame, r: ReportRanges) -> DataFrame:
    """The polls that fall in any of a report's ranges, or between them."""
    return restrict_to_local_range(localized, min(r.week[0], r.hour[0]), max(r.week[1], r.hour[1]))


def report_figures(polls: DataFrame, hours: DataFrame, r: ReportRanges, options: ReportOptions = DOCUMENTED, keys: Sequence[str] = ()) -> DataFrame:
    """The six figures of every store from ``polls_of_report``, apart for each value of ``keys``."""
    ts = F.col("local_ts")
    in_week = (ts >= F.lit(r.week[0])) & (ts < F.lit(r.week[1]))
    in_hour = (ts >= F.lit(r.hour[0])) & (ts < F.lit(r.hour[1]))
    tagged = polls.withColumn(
        "range_kind",
        F.explode(F.array_compact(F.array(F.when(in_week, F.lit("week")), F.when(in_hour, F.lit("hour"))))),
    )
    matched = match_shifts(tagged, hours, options, distinct_intervals=False)
    totals = observed_shift_totals(matched, options.slice_us, [*keys, "range_kind"])

    is_week = F.col("range_kind") == "week"
    is_day = is_week & (F.col("local_date") == F.lit(r.day[0].date()))
    is_hour = F.col("range_kind") == "hour"
    cap = F.lit(HOUR_US)
    up_h = F.least(F.col("uptime_us"), cap)
    down_h = F.least(F.col("shift_end_us") - F.col("shift_start_us"), cap) - up_h

    def total(cond, value, capped=False):
        s = F.sum(F.when(cond, value)).cast("long")
        s = F.least(s, cap) if capped else s
        return F.when(F.count(F.when(cond, F.lit(1))) > 0, s)

    return totals.groupBy(*keys, "store_id").agg(
        total(is_hour, up_h, True).alias("uptime_last_hour"),
        total(is_day, F.col("uptime_us")).alias("uptime_last_day"),
        total(is_week, F.col("uptime_us")).alias("uptime_last_week"),
        total(is_hour, down_h, True).alias("downtime_last_hour"),
        total(is_day, F.col("downtime_us")).alias("downtime_last_day"),
        total(is_week, F.col("downtime_us")).alias("downtime_last_week"),
    )


def uptime_report(tables: StoreTables, options: ReportOptions = DOCUMENTED, report_id: str | None = None) -> DataFrame:
    """The report at the latest local poll time."""
    return uptime_report_for(tables, find_anchor(tables, options), options, report_id)
