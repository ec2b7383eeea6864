"""Shrinking the stored poll history without changing any day or week figure."""
from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwatch.config import DOCUMENTED, ReportOptions
from shiftwatch.operators.matching import SHIFT_KEY, match_shifts
from shiftwatch.operators.sequence import ordered_neighbours
from shiftwatch.plans.report import ZONE_MARGIN, localized_valid_polls
from shiftwatch.sources.tables import POLL_COLUMNS, StoreTables


def compact_poll_history(tables: StoreTables, cutoff: date, options: ReportOptions = DOCUMENTED) -> DataFrame:
    """The polls that are still needed, unchanged: all from local date ``cutoff`` on, and earlier ones that tell something new.

    An earlier poll is kept if, in any shift that contains it, it is the first poll
    or its status differs from the poll before it. The others repeat a status that
    already lasts, so every shift keeps its uptime and downtime. Compacting the
    result again changes nothing.
    """
    midnight, local = datetime.combine(cutoff, time()), localized_valid_polls(tables, options)
    # The bounds in UTC follow from those on the local date. Unlike these they prune the scans.
    recent = local.where((F.col("timestamp_utc") >= F.lit(midnight - ZONE_MARGIN)) & (F.col("local_date") >= F.lit(cutoff)))
    early = local.where((F.col("timestamp_utc") < F.lit(midnight + ZONE_MARGIN)) & (F.col("local_date") < F.lit(cutoff)))
    matched = match_shifts(early, tables.hours, options, distinct_intervals=False)
    seq = ordered_neighbours(
        matched.select(*dict.fromkeys((*SHIFT_KEY, *POLL_COLUMNS, "local_time_us"))), keys=SHIFT_KEY, order=["local_time_us", "poll_id"],
        slice_col=F.floor(F.col("local_time_us") / options.slice_us), payload=["status"], next=False, dedupe_on=["poll_id"],
    )
    news = seq.where(~F.col("status").eqNullSafe(F.col("prev_status")))
    return news.select(*POLL_COLUMNS).unionByName(recent.select(*POLL_COLUMNS)).dropDuplicates(["poll_id"])
