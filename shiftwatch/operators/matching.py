"""Point-in-interval join of localized polls to opening shifts.

A poll joins each interval of its store for its local weekday that contains
its time of day or starts at it. A shift is (store_id, local_date,
shift_start_us, shift_end_us). Under the documented rules a store without any
valid hours row is open ``[0, 24:00)`` every day; a store with rows is closed
on days it does not list.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwatch.config import DAY_US, ReportOptions
from shiftwatch.operators.schedule import weekly_intervals

SHIFT_KEY = ["store_id", "local_date", "shift_start_us", "shift_end_us"]


def match_shifts(
    localized: DataFrame,
    hours: DataFrame,
    options: ReportOptions,
    distinct_intervals: bool = True,
) -> DataFrame:
    """Add ``shift_start_us``/``shift_end_us``: one row per (poll, containing interval).

    ``localized`` needs store_id, weekday, local_time_us and has_hours. The
    join is an equi-join on (store_id, day) that tests containment itself, so
    other intervals of the day give no rows. Both sides are shuffled: Spark
    would judge by the compressed size of the hours table whether to broadcast
    the schedule, which takes over twenty times as much of the driver's
    memory. Polls outside every interval give no row. With ``distinct_intervals``
    off, a repeated hours row repeats the match; the shift totals drop such
    repeats together with re-delivered polls.
    """
    iv = weekly_intervals(hours, options.split_overnight, distinct_intervals).select(
        F.col("store_id").alias("_sid"),
        F.col("day").alias("_day"),
        F.col("shift_start_us").alias("_s"),
        F.col("shift_end_us").alias("_e"),
    )
    t, lo, hi = F.col("local_time_us"), F.least("_s", "_e"), F.greatest("_s", "_e")
    inside = ((t >= lo) & (t < hi)) | (t == lo)
    joined = localized.join(iv.hint("merge"), (F.col("store_id") == F.col("_sid")) & (F.col("weekday") == F.col("_day")) & inside, "left")
    if options.unscheduled_open:
        open_all_day = ~F.col("has_hours")
    else:
        open_all_day = F.lit(False)
    return (
        joined.where(open_all_day | F.col("_s").isNotNull())
        .withColumn("shift_start_us", F.when(open_all_day, F.lit(0).cast("long")).otherwise(F.col("_s")))
        .withColumn("shift_end_us", F.when(open_all_day, F.lit(DAY_US)).otherwise(F.col("_e")))
        .drop("_sid", "_day", "_s", "_e")
    )
