"""Outages that many stores share: how many are down at once, and when a whole zone is."""
from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwatch.config import DAY_US, DOCUMENTED, ReportOptions
from shiftwatch.functions.timeofday import add_us, diff_us
from shiftwatch.operators.polls import valid_polls
from shiftwatch.operators.segments import status_segments
from shiftwatch.operators.sequence import ordered_neighbours, utc_slice
from shiftwatch.plans.history import matched_polls
from shiftwatch.sources.tables import StoreTables

MINUTE_US = 60_000_000


def outage_steps(polls: DataFrame) -> DataFrame:
    """(timestamp_utc, step): by how many the number of stores that are down changes at an instant."""
    # Of several polls of a store at one instant, the one with the greatest id counts.
    instants = valid_polls(polls).groupBy("store_id", "timestamp_utc").agg((F.max_by("status", "poll_id") == "inactive").alias("down"))
    seq = ordered_neighbours(instants, keys=["store_id"], order=["timestamp_utc"], slice_col=utc_slice(), payload=["down"], next=False)
    changed = seq.where(F.col("down") != F.coalesce("prev_down", F.lit(False)))
    return changed.groupBy("timestamp_utc").agg(F.sum(F.when(F.col("down"), 1).otherwise(-1)).alias("step")).where("step != 0")


def peak_concurrent_outages(polls: DataFrame, first: date = date(2024, 3, 1), last: date = date(2024, 3, 14)) -> DataFrame:
    """Per UTC date from ``first`` to ``last``: the most stores down at any instant, when that began, and for how long in all.

    A running total over all instants, in two levels: steps first add up per
    minute, a window over the minutes gives the number each begins with, and
    within a minute a window of its own goes on from there. No task orders more
    than one minute's instants, or more minutes than the dates have.
    """
    start = F.lit(datetime.combine(first, time())).cast("timestamp_ntz")
    end = datetime.combine(last + timedelta(days=1), time())
    steps = outage_steps(polls.where(F.col("timestamp_utc") < F.lit(end)))
    since = diff_us(F.col("timestamp_utc"), start)
    steps = steps.select("step", since.alias("at"), F.greatest(F.floor(since / MINUTE_US), F.lit(-1)).alias("minute"))
    minutes = polls.sparkSession.range(-1, ((last - first).days + 1) * DAY_US // MINUTE_US).withColumnRenamed("id", "minute")
    totals = steps.groupBy("minute").agg(F.sum("step").alias("all"), F.min("at").alias("first_at"))
    so_far = F.sum(F.coalesce("all", F.lit(0))).over(Window.orderBy("minute")) - F.coalesce("all", F.lit(0))
    begun = minutes.join(totals, "minute", "left").withColumn("before", so_far).where("minute >= 0")
    minute_end = (F.col("minute") + 1) * MINUTE_US
    opening = begun.select((F.col("minute") * MINUTE_US).alias("at"), F.coalesce("first_at", minute_end).alias("until"), F.col("before").alias("stores"))
    within = Window.partitionBy("minute").orderBy("at")
    inside = steps.join(begun.select("minute", "before"), "minute").select(
        "at", F.coalesce(F.lead("at").over(within), minute_end).alias("until"), (F.col("before") + F.sum("step").over(within)).alias("stores")
    )
    stretches = opening.unionByName(inside).where("until > at").withColumn("day", F.floor(F.col("at") / DAY_US).cast("int"))
    levels = stretches.groupBy("day", "stores").agg(F.min("at").alias("at"), F.sum(F.col("until") - F.col("at")).alias("us"))
    peak = levels.groupBy("day").agg(F.max_by(F.struct("stores", "at", "us"), "stores").alias("peak"))
    return peak.select(
        F.date_add(F.lit(first), F.col("day")).alias("utc_date"), F.col("peak.stores").alias("peak_stores"),
        add_us(start, F.col("peak.at")).alias("peak_at"), F.col("peak.us").alias("peak_us"),
    )


def shared_outage_minutes(tables: StoreTables, options: ReportOptions = DOCUMENTED) -> DataFrame:
    """Per zone and local date: minutes with an open store that was polled, and those of them in which no store was up.

    A stretch of one status counts one up in its first minute and one down after
    its last. These steps add up per zone before any ordering, to 1,441 rows a date at most.
    """
    segments = status_segments(matched_polls(tables, options, distinct_intervals=False), options.slice_us, ["timezone_str"])
    first, after = F.floor(F.col("seg_start_us") / MINUTE_US), F.ceil(F.col("seg_end_us") / MINUTE_US)
    ends = F.array(F.struct(first.alias("minute"), F.lit(1).alias("step")), F.struct(after.alias("minute"), F.lit(-1).alias("step")))
    steps = segments.where("seg_end_us > seg_start_us").select("timezone_str", "local_date", "status", F.inline(ends))
    day = ["timezone_str", "local_date"]
    minutes = steps.groupBy(*day, "minute").agg(F.sum("step").alias("any"), F.sum(F.when(F.col("status") == "active", F.col("step")).otherwise(0)).alias("up"))
    order = Window.partitionBy(*day).orderBy("minute")
    width = F.lead("minute").over(order) - F.col("minute")
    runs = minutes.select(*day, width.alias("width"), F.sum("any").over(order).alias("any"), F.sum("up").over(order).alias("up")).where("any > 0")
    return runs.groupBy(*day).agg(
        F.sum("width").alias("observed_minutes"), F.sum(F.when(F.col("up") == 0, F.col("width")).otherwise(0)).alias("outage_minutes")
    )
