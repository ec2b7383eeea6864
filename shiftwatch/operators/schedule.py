"""Weekly opening hours: validation, intervals, unions, overlaps and summaries.

A valid hours row has ``day`` 0-6 (Monday 0) and two well-formed clock
times. It becomes the interval ``[start, end)`` on its day. Under the
documented rules a row whose end is before its start is split at midnight:
``[start, 24:00:00)`` on its day and ``[00:00:00, end)`` on the next day
(Sunday is followed by Monday). Equal intervals of one store and day count
once.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwatch.config import DAY_US, HOUR_US
from shiftwatch.functions.timeofday import clock_time_us, is_clock_time

INTERVAL_KEY = ["store_id", "day", "shift_start_us", "shift_end_us"]


def hours_rejection_reason():
    """First problem of a raw hours row, NULL when it is usable as it is."""
    start_ok = is_clock_time(F.col("start_time_local"))
    end_ok = is_clock_time(F.col("end_time_local"))
    return (
        F.when(F.col("day").isNull(), F.lit("null_day"))
        .when(~F.col("day").between(0, 6), F.lit("bad_day"))
        .when(~start_ok, F.lit("bad_start"))
        .when(~end_ok, F.lit("bad_end"))
        .when(clock_time_us(F.col("end_time_local")) < clock_time_us(F.col("start_time_local")), F.lit("overnight"))
    )


def validate_store_hours(hours: DataFrame) -> DataFrame:
    """Distinct hours rows that are malformed or overnight, with the reason."""
    return (
        hours.select("store_id", "day", "start_time_local", "end_time_local")
        .distinct()
        .withColumn("reason", hours_rejection_reason())
        .where(F.col("reason").isNotNull())
    )


def valid_hours_row():
    """True for an hours row the reports can use (day 0-6, two well-formed times)."""
    usable = (
        F.col("day").between(0, 6)
        & is_clock_time(F.col("start_time_local"))
        & is_clock_time(F.col("end_time_local"))
    )
    return F.coalesce(usable, F.lit(False))


def valid_hours_rows(hours: DataFrame, distinct: bool = True) -> DataFrame:
    """(store_id, day, start_us, end_us) of usable rows, exact repeats removed when ``distinct``."""
    rows = hours.where(valid_hours_row()).select(
        "store_id",
        "day",
        clock_time_us(F.col("start_time_local")).alias("start_us"),
        clock_time_us(F.col("end_time_local")).alias("end_us"),
    )
    return rows.distinct() if distinct else rows


def weekly_intervals(hours: DataFrame, split_overnight: bool = True, distinct: bool = True) -> DataFrame:
    """Opening intervals (store_id, day, shift_start_us, shift_end_us), distinct unless told otherwise.

    With ``split_overnight`` a reversed row yields its two pieces; otherwise it
    is kept as it is (start after end). Callers that drop repeated
    (poll, shift) pairs themselves pass ``distinct=False`` and save a shuffle.
    """
    rows = valid_hours_rows(hours, distinct=False)
    if not split_overnight:
        out = rows.select(
            "store_id", "day", F.col("start_us").alias("shift_start_us"), F.col("end_us").alias("shift_end_us")
        )
        return out.distinct() if distinct else out
    s, e, d = F.col("start_us"), F.col("end_us"), F.col("day")
    same_day = F.struct(d.alias("day"), s.alias("s"), F.when(e < s, F.lit(DAY_US)).otherwise(e).alias("e"))
    next_day = F.struct(((d + 1) % 7).alias("day"), F.lit(0).cast("long").alias("s"), e.alias("e"))
    pieces = F.when(e < s, F.array(same_day, next_day)).otherwise(F.array(same_day))
    out = rows.select("store_id", F.explode(pieces).alias("p")).select(
        "store_id",
        F.col("p.day").alias("day"),
        F.col("p.s").alias("shift_start_us"),
        F.col("p.e").alias("shift_end_us"),
    )
    return out.distinct() if distinct else out


def interval_buckets(intervals: DataFrame, bucket_us: int = HOUR_US) -> DataFrame:
    """List each interval under every time-of-day bucket it touches.

    This turns a join of intervals that overlap into an equi-join on
    (store_id, day, bucket). The list is several times as long as
    ``intervals``, which Spark doesn't see when it judges by size whether to
    broadcast it: join it with a hint that rules this out.
    """
    lo = F.least("shift_start_us", "shift_end_us")
    hi = F.greatest("shift_start_us", "shift_end_us")
    first = F.floor(lo / bucket_us)
    last = F.when(hi > lo, F.floor((hi - 1) / bucket_us)).otherwise(first)
    return intervals.withColumn("bucket", F.explode(F.sequence(first, last)))


def interval_union(intervals: DataFrame) -> DataFrame:
    """Maximal disjoint intervals per (store_id, day): (store_id, day, open_start_us, open_end_us).

    Zero-length intervals add nothing; touching intervals merge. Gaps-and-islands
    over the intervals of one store and day, a group bounded by that day's schedule.
    """
    pos = intervals.where(F.col("shift_end_us") > F.col("shift_start_us"))
    w = Window.partitionBy("store_id", "day").orderBy("shift_start_us", "shift_end_us")
    reach = F.max("shift_end_us").over(w.rowsBetween(Window.unboundedPreceding, -1))
    islands = pos.withColumn(
        "_new", F.when(reach.isNull() | (F.col("shift_start_us") > reach), 1).otherwise(0)
    ).withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return islands.groupBy("store_id", "day", "_island").agg(
        F.min("shift_start_us").alias("open_start_us"), F.max("shift_end_us").alias("open_end_us")
    ).drop("_island")


def schedule_interval_union(hours: DataFrame) -> DataFrame:
    """Each store's weekly schedule as disjoint opening intervals per weekday."""
    return interval_union(weekly_intervals(hours, split_overnight=True))


def store_schedule_summary(hours: DataFrame) -> DataFrame:
    """Per (store_id, day): interval count, listed time (overlaps in full) and real opening time."""
    iv = weekly_intervals(hours, split_overnight=True)
    listed = iv.groupBy("store_id", "day").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.sum(F.col("shift_end_us") - F.col("shift_start_us")).alias("scheduled_us"),
    )
    opened = interval_union(iv).groupBy("store_id", "day").agg(
        F.sum(F.col("open_end_us") - F.col("open_start_us")).alias("open_us")
    )
    return listed.join(opened, ["store_id", "day"], "left").select(
        "store_id", "day", "intervals", "scheduled_us", F.coalesce("open_us", F.lit(0)).cast("long").alias("open_us")
    )


def overlapping_shift_pairs(hours: DataFrame, bucket_us: int = HOUR_US) -> DataFrame:
    """Unordered pairs of intervals of one store and day that share a positive length.

    A bucketed range self-join: the shared part of a pair begins where its
    later interval starts, so that one is listed only under the time bucket of
    its start, and the earlier one under all buckets it touches. Each pair
    meets once.
    """
    iv = weekly_intervals(hours, split_overnight=True).where(F.col("shift_end_us") > F.col("shift_start_us"))
    a = interval_buckets(iv, bucket_us).select(
        "store_id", "day", "bucket", F.col("shift_start_us").alias("a_start_us"), F.col("shift_end_us").alias("a_end_us")
    )
    b = iv.select(
        "store_id", "day", F.floor(F.col("shift_start_us") / bucket_us).alias("bucket"),
        F.col("shift_start_us").alias("b_start_us"), F.col("shift_end_us").alias("b_end_us"),
    )
    overlap = F.least("a_end_us", "b_end_us") - F.col("b_start_us")
    first_is_a = (F.col("a_start_us") < F.col("b_start_us")) | (
        (F.col("a_start_us") == F.col("b_start_us")) & (F.col("a_end_us") < F.col("b_end_us"))
    )
    return (
        a.hint("merge").join(b, ["store_id", "day", "bucket"])
        .where(first_is_a & (overlap > 0))
        .select("store_id", "day", "a_start_us", "a_end_us", "b_start_us", "b_end_us", overlap.alias("overlap_us"))
    )
