"""Uptime in many local time ranges from one pass over the polls.

Ranges are cut at midnight. A shift lies within one local date, so its figures
depend only on the piece of that date which a range covers. Ranges that cover
the same piece, as all do that hold a whole date, share its shift totals. A poll
is counted once per piece, however many ranges there are.
"""
from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwatch.config import DAY_US, DOCUMENTED, HOUR_US, ReportOptions
from shiftwatch.functions.timeofday import time_of_day_us
from shiftwatch.operators.matching import match_shifts
from shiftwatch.operators.segments import cap_shift_totals, observed_shift_totals
from shiftwatch.plans.report import localized_valid_polls, restrict_to_local_range
from shiftwatch.sources.tables import StoreTables

KINDS = ("hour", "day", "week")
RANGES_SCHEMA = "kind string, range_start timestamp_ntz, range_end timestamp_ntz"
PIECE = ["local_date", "from_us", "to_us"]


def pieces_of_ranges(ranges: DataFrame) -> DataFrame:
    """Each range once per local date it touches, with the microseconds of that date it covers."""
    start, end = F.col("range_start"), F.col("range_end")
    dates = F.sequence(F.to_date(start), F.to_date(end))
    each = ranges.where(start < end).withColumn("local_date", F.explode(dates))
    first, last = F.to_date(start) == F.col("local_date"), F.to_date(end) == F.col("local_date")
    return each.select(
        *ranges.columns, "local_date", F.when(first, time_of_day_us(start)).otherwise(0).alias("from_us"), F.when(last, time_of_day_us(end)).otherwise(DAY_US).alias("to_us")
    ).where("from_us < to_us")


def range_uptime_by_kind(tables: StoreTables, ranges: Iterable[tuple[str, datetime, datetime]], options: ReportOptions = DOCUMENTED) -> DataFrame:
    """(kind, range_start, range_end, store_id, uptime_us, downtime_us) for every range and store with a shift in it.

    Ranges are (kind, start, end) in local time, end excluded. Kind ``hour`` caps
    shift and store totals at one hour. Repeated ranges count once.
    """
    wanted = sorted(set(ranges))
    unknown = {kind for kind, _, _ in wanted} - set(KINDS)
    if unknown:
        raise ValueError(f"kinds must be among {KINDS}, not {sorted(unknown)}")
    pieces = pieces_of_ranges(tables.polls.sparkSession.createDataFrame(wanted, RANGES_SCHEMA))
    polls = localized_valid_polls(tables, options)
    if wanted:
        polls = restrict_to_local_range(polls, min(s for _, s, _ in wanted), max(e for _, _, e in wanted))
    inside = F.col("local_time_us").between(F.col("from_us"), F.col("to_us") - 1)
    in_pieces = polls.join(pieces.select(*PIECE).distinct(), "local_date").where(inside)
    totals = observed_shift_totals(match_shifts(in_pieces, tables.hours, options, distinct_intervals=False), options.slice_us, ["from_us", "to_us"])
    # A store's shifts of one piece first add up, in both forms, as many ranges may hold the piece.
    capped = cap_shift_totals(totals.withColumnsRenamed({"uptime_us": "up", "downtime_us": "down"}).withColumn("uptime_us", F.col("up")))
    by_store = capped.groupBy(*PIECE, "store_id").agg(*(F.sum(c).alias(c) for c in ("up", "down", "uptime_us", "downtime_us")))
    hourly, keys = F.col("kind") == "hour", ["kind", "range_start", "range_end", "store_id"]
    total = lambda whole, cut: F.when(hourly, F.least(F.sum(cut), F.lit(HOUR_US))).otherwise(F.sum(whole)).cast("long")
    return by_store.join(pieces, PIECE).groupBy(*keys).agg(total("up", "uptime_us").alias("uptime_us"), total("down", "downtime_us").alias("downtime_us"))
