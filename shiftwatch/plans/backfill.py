"""Histories of the report: capped last-hour figures for every local hour,
and one as-of report per anchor date.

Both are computed for many hours or dates in one plan, not one job per
anchor: the anchor becomes part of the grouping key. The ``store_`` functions
keep them as tables with a part per hour or date, which later runs complete.
"""
from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwatch.config import DOCUMENTED, HOUR_US, ReportOptions
from shiftwatch.functions.timeofday import hour_start
from shiftwatch.operators.matching import match_shifts
from shiftwatch.operators.segments import cap_shift_totals, observed_shift_totals, store_totals
from shiftwatch.plans.history import daily_from_shifts
from shiftwatch.plans.report import REPORT_COLUMNS, localized_valid_polls, restrict_to_local_range
from shiftwatch.sources.history_parts import read_parts, write_parts
from shiftwatch.sources.tables import StoreTables

LAST_HOUR_SCHEMA = "hour_end timestamp_ntz, store_id long, uptime_us long, downtime_us long"
DAILY_REPORT_SCHEMA = "anchor_date date, store_id long, " + ", ".join(f"{c} long" for c in REPORT_COLUMNS[2:])
#: Parts computed by one job: a month of history.
DATES_AT_ONCE = 31
HOURS_AT_ONCE = 31 * 24


def _polls_within(tables: StoreTables, options: ReportOptions, within: tuple[datetime, datetime] | None) -> DataFrame:
    polls = localized_valid_polls(tables, options)
    return polls if within is None else restrict_to_local_range(polls, *within)


def capped_totals_by(polls: DataFrame, tables: StoreTables, options: ReportOptions, key: str) -> DataFrame:
    """Hour-rule store totals of the shifts formed by ``polls`` within each value of ``key``."""
    totals = observed_shift_totals(match_shifts(polls, tables.hours, options, distinct_intervals=False), options.slice_us, [key])
    return store_totals(cap_shift_totals(totals), cap_us=HOUR_US, extra_keys=[key])


def _hour_end() -> Column:
    return hour_start(F.col("local_ts")) + F.expr("INTERVAL 1 HOURS")


def last_hour_backfill(
    tables: StoreTables, options: ReportOptions = DOCUMENTED, within: tuple[datetime, datetime] | None = None
) -> DataFrame:
    """(hour_end, store_id, uptime_us, downtime_us): the capped last-hour figures for every local hour with a poll.

    ``within`` limits the polls to a local time range of whole hours.
    """
    polls = _polls_within(tables, options, within).withColumn("hour_end", _hour_end())
    return capped_totals_by(polls, tables, options, "hour_end").select("hour_end", "store_id", "uptime_us", "downtime_us")


def store_last_hours(
    tables: StoreTables, root: str, options: ReportOptions = DOCUMENTED, replace: Collection[datetime] = ()
) -> DataFrame:
    """Complete the table of last-hour figures under ``root``, a part per hour, and return it.

    Hours that are finished there are skipped, unless ``replace`` names them.
    """
    spark = tables.polls.sparkSession
    hours = [r[0] for r in localized_valid_polls(tables, options).select(_hour_end()).distinct().collect()]

    def compute(first: datetime, last: datetime) -> DataFrame:
        return last_hour_backfill(tables, options, (first - timedelta(hours=1), last))

    write_parts(spark, root, LAST_HOUR_SCHEMA, "hour_end", hours, compute, HOURS_AT_ONCE, replace)
    return read_parts(spark, root, LAST_HOUR_SCHEMA)


def daily_report_backfill(
    tables: StoreTables, options: ReportOptions = DOCUMENTED, within: tuple[datetime, datetime] | None = None
) -> DataFrame:
    """One as-of report per anchor date d (anchor d 00:00) for every d whose previous day has a poll.

    Week and day figures come from the whole-history daily totals: each daily
    row feeds the seven anchors that follow it, ``d = date + 1 .. date + 7``,
    and the day figure is the row with ``d = date + 1``. The hour figure of
    anchor d is the capped total of the polls in ``[d - 1 hour, d)``.
    ``within`` limits the polls to a local time range of whole dates; reports
    of the first six of them then lack earlier days.
    """
    loc = _polls_within(tables, options, within)
    anchors = loc.select(F.date_add("local_date", 1).alias("anchor_date")).distinct()
    # One pass for both kinds of shift: every poll forms the whole-day shifts;
    # polls of the day's last hour also form the shifts of the next anchor's
    # hour range.
    last_hour = F.col("local_time_us") >= 23 * HOUR_US
    tagged = loc.withColumn(
        "range_kind", F.explode(F.array_compact(F.array(F.lit("day"), F.when(last_hour, F.lit("hour")))))
    )
    matched = match_shifts(tagged, tables.hours, options, distinct_intervals=False)
    totals = observed_shift_totals(matched, options.slice_us, ["range_kind"])
    daily = daily_from_shifts(totals.where(F.col("range_kind") == "day"))
    spread = daily.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(7)))).withColumn(
        "anchor_date", F.date_add("local_date", F.col("k"))
    ).join(anchors, "anchor_date", "left_semi")
    is_day = F.col("k") == 1
    week_day = spread.groupBy("anchor_date", "store_id").agg(
        F.sum("uptime_us").cast("long").alias("uptime_last_week"),
        F.sum("downtime_us").cast("long").alias("downtime_last_week"),
        F.sum(F.when(is_day, F.col("uptime_us"))).cast("long").alias("uptime_last_day"),
        F.sum(F.when(is_day, F.col("downtime_us"))).cast("long").alias("downtime_last_day"),
    )
    hour_shifts = cap_shift_totals(totals.where(F.col("range_kind") == "hour")).withColumn(
        "anchor_date", F.date_add("local_date", 1)
    )
    hour = store_totals(hour_shifts, cap_us=HOUR_US, extra_keys=["anchor_date"]).select(
        "anchor_date", "store_id", F.col("uptime_us").alias("uptime_last_hour"), F.col("downtime_us").alias("downtime_last_hour")
    )
    return week_day.join(hour, ["anchor_date", "store_id"], "full").select("anchor_date", *REPORT_COLUMNS[1:])


def store_daily_reports(
    tables: StoreTables, root: str, options: ReportOptions = DOCUMENTED, replace: Collection[date] = ()
) -> DataFrame:
    """Complete the table of as-of reports under ``root``, a part per anchor date, and return it.

    Dates that are finished there are skipped, unless ``replace`` names them.
    """
    spark = tables.polls.sparkSession
    dates = [r[0] for r in localized_valid_polls(tables, options).select(F.date_add("local_date", 1)).distinct().collect()]

    def compute(first: date, last: date) -> DataFrame:
        start = datetime.combine(first - timedelta(days=7), time())
        return daily_report_backfill(tables, options, (start, datetime.combine(last, time())))

    write_parts(spark, root, DAILY_REPORT_SCHEMA, "anchor_date", dates, compute, DATES_AT_ONCE, replace)
    return read_parts(spark, root, DAILY_REPORT_SCHEMA)
