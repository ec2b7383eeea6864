"""The interpolated status timeline and the totals built on it.

Within a shift, polls are ordered by local time, then ``poll_id``. Each
poll's status lasts until the next poll or the shift's end; the first poll's
status also covers the time since the shift's start. The segments of a shift
therefore cover it exactly, and a shift's uptime is the length of its active
segments.
"""
from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwatch.config import HOUR_US, SHIFT_SLICE_US
from shiftwatch.operators.matching import SHIFT_KEY
from shiftwatch.operators.sequence import ordered_neighbours

SEGMENT_COLUMNS = [*SHIFT_KEY, "poll_id", "status", "seg_start_us", "seg_end_us"]


def status_segments(matched: DataFrame, slice_us: int = SHIFT_SLICE_US, extra_keys: Sequence[str] = ()) -> DataFrame:
    """One segment per (shift, poll): ``seg_start_us``/``seg_end_us`` in microseconds since local midnight.

    ``matched`` rows are polls joined to shifts (see ``operators.matching``);
    re-delivered copies of a poll are dropped here, inside the shuffle that
    groups a shift's polls. Shifts are cut into ``slice_us`` slices of local
    time so that one busy store-day never becomes one window group.
    ``extra_keys`` (e.g. a range tag) are prepended to the shift key.
    """
    keys = [*extra_keys, *SHIFT_KEY]
    rows = matched.select(*keys, "poll_id", "status", "local_time_us")
    seq = ordered_neighbours(
        rows,
        keys=keys,
        order=["local_time_us", "poll_id"],
        slice_col=F.floor(F.col("local_time_us") / slice_us),
        payload=["local_time_us"],
        prev=True,
        next=True,
        dedupe_on=["poll_id"],
    )
    seg_start = F.when(F.col("prev_local_time_us").isNull(), F.col("shift_start_us")).otherwise(F.col("local_time_us"))
    seg_end = F.coalesce(F.col("next_local_time_us"), F.col("shift_end_us"))
    return seq.select(*keys, "poll_id", "status", seg_start.alias("seg_start_us"), seg_end.alias("seg_end_us"))


def _slice_summaries(matched: DataFrame, slice_us: int, keys: list[str]) -> DataFrame:
    """Per (shift, slice): poll count, active and inactive time between polls of
    the slice, and the slice's first and last poll (time and activity), plus
    the next slice's first poll time and whether the slice is the shift's first.

    Polls are shuffled and sorted once, on (shift, slice); copies are dropped
    there. Only
    the summaries (one row per non-empty slice) are shuffled again, by shift.
    """
    t = F.col("local_time_us")
    rows = (
        matched.select(*keys, "poll_id", "local_time_us", (F.col("status") == "active").cast("int").alias("_act"))
        .withColumn("_slice", F.floor(t / slice_us))
        .repartition(*keys, "_slice")
    )
    w = Window.partitionBy(*keys, "_slice").orderBy("local_time_us", "poll_id")
    # Copies of a poll (same time and id) are neighbours in this order; keep
    # the first, using the same sort as the windows below.
    rows = (
        rows.withColumn("_keep", F.coalesce(F.lag("poll_id").over(w) != F.col("poll_id"), F.lit(True)))
        .where("_keep")
        .drop("_keep")
    )
    rows = rows.withColumn("_next", F.lead(t).over(w)).withColumn("_rn", F.row_number().over(w))
    first, last = F.col("_rn") == 1, F.col("_next").isNull()
    gap = F.when(~last, F.col("_next") - t).otherwise(0)
    slices = rows.groupBy(*keys, "_slice").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(F.col("_act") == 1, gap).otherwise(0)).alias("_inner_up"),
        F.sum(F.when(F.col("_act") == 0, gap).otherwise(0)).alias("_inner_down"),
        F.max(F.when(first, t)).alias("_first_t"),
        F.max(F.when(first, F.col("_act"))).alias("_first_act"),
        F.max(F.when(last, t)).alias("_last_t"),
        F.max(F.when(last, F.col("_act"))).alias("_last_act"),
    )
    ws = Window.partitionBy(*keys).orderBy("_slice")
    return slices.withColumn("_next_first", F.lead("_first_t").over(ws)).withColumn(
        "_is_first", F.row_number().over(ws) == 1
    )


def observed_shift_totals(matched: DataFrame, slice_us: int = SHIFT_SLICE_US, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Per shift: polls, uptime_us and downtime_us, straight from matched polls.

    Equal to ``shift_totals(status_segments(matched))`` but moves the polls
    through one shuffle only:

    1. polls are shuffled on (shift, time slice); copies are dropped there;
    2. within a slice, ``lead`` gives each poll's next poll, so the active
       time between polls of one slice is summed on the spot;
    3. each slice is reduced to one summary row (first poll time and status,
       last poll time and status, inner active time, poll count), still on
       the same partitioning;
    4. only the summaries are shuffled by shift; ``lead`` over a shift's
       slices closes each slice's last segment at the next slice's first
       poll (or the shift end), and the first slice adds the time since the
       shift start.
    """
    keys = [*extra_keys, *SHIFT_KEY]
    slices = _slice_summaries(matched, slice_us, keys)
    closing = F.coalesce(F.col("_next_first"), F.col("shift_end_us")) - F.col("_last_t")
    opening = F.when(F.col("_is_first"), F.col("_first_t") - F.col("shift_start_us")).otherwise(0)
    up = (
        F.col("_inner_up")
        + F.when(F.col("_last_act") == 1, closing).otherwise(0)
        + F.when(F.col("_first_act") == 1, opening).otherwise(0)
    )
    return (
        slices.groupBy(*keys)
        .agg(F.sum("_n").alias("polls"), F.sum(up).cast("long").alias("uptime_us"))
        .withColumn("downtime_us", F.col("shift_end_us") - F.col("shift_start_us") - F.col("uptime_us"))
    )


def hour_summaries(matched: DataFrame, slice_us: int = SHIFT_SLICE_US) -> DataFrame:
    """Per shift and local clock hour with polls: their number, the first and last of them, and the active time between these.

    The summaries of a shift's hours add up to its totals (``totals_of_summaries``).
    """
    if HOUR_US % slice_us:
        raise ValueError("slice_us must divide one hour")
    keys, hour = list(SHIFT_KEY), F.floor(F.col("_first_t") / HOUR_US).cast("int")
    slices = _slice_summaries(matched, slice_us, keys).withColumn("hour", hour)
    same_hour = F.floor(F.col("_next_first") / HOUR_US) == F.col("hour")
    closing = F.when(same_hour & (F.col("_last_act") == 1), F.col("_next_first") - F.col("_last_t")).otherwise(0)
    status = lambda act: F.when(act == 1, F.lit("active")).otherwise(F.lit("inactive"))
    return slices.groupBy(*keys, "hour").agg(
        F.sum("_n").alias("polls"),
        F.min("_first_t").alias("first_us"), status(F.min_by("_first_act", "_first_t")).alias("first_status"),
        F.max("_last_t").alias("last_us"), status(F.max_by("_last_act", "_last_t")).alias("last_status"),
        F.sum(F.col("_inner_up") + closing).cast("long").alias("active_us"),
    )


def totals_of_summaries(summaries: DataFrame) -> DataFrame:
    """Polls, uptime and downtime of each shift from its ``hour_summaries`` alone."""
    order = Window.partitionBy(*SHIFT_KEY).orderBy("hour")  # 24 rows at most
    until = F.coalesce(F.lead("first_us").over(order), F.col("shift_end_us"))
    rows = summaries.withColumn("_after", until - F.col("last_us")).withColumn("_opens", F.lag("hour").over(order).isNull())
    up = (
        F.col("active_us")
        + F.when(F.col("last_status") == "active", F.col("_after")).otherwise(0)
        + F.when(F.col("_opens") & (F.col("first_status") == "active"), F.col("first_us") - F.col("shift_start_us")).otherwise(0)
    )
    totals = rows.groupBy(*SHIFT_KEY).agg(F.sum("polls").alias("polls"), F.sum(up).alias("uptime_us"))
    return totals.withColumn("downtime_us", F.col("shift_end_us") - F.col("shift_start_us") - F.col("uptime_us"))


def hourly_totals(matched: DataFrame, slice_us: int = SHIFT_SLICE_US) -> DataFrame:
    """Per (store_id, local_date, clock hour): active and inactive segment time clipped to the hour.

    Built from the slice summaries (``slice_us`` must divide an hour): time
    between polls of one slice lies in that slice's hour; each slice's
    closing segment and each shift's opening segment are clipped to the
    hours they span. Only hours sharing a positive length with some segment
    are kept.
    """
    if HOUR_US % slice_us:
        raise ValueError("slice_us must divide one hour")
    keys = list(SHIFT_KEY)
    slices = _slice_summaries(matched, slice_us, keys)
    inner = slices.select(
        "store_id", "local_date", F.floor(F.col("_slice") * slice_us / HOUR_US).alias("hour"),
        F.col("_inner_up").alias("up"), F.col("_inner_down").alias("down"),
    )
    closing = slices.select(
        "store_id", "local_date", F.col("_last_t").alias("a"),
        F.coalesce(F.col("_next_first"), F.col("shift_end_us")).alias("b"), F.col("_last_act").alias("act"),
    )
    opening = slices.where("_is_first").select(
        "store_id", "local_date", F.col("shift_start_us").alias("a"), F.col("_first_t").alias("b"),
        F.col("_first_act").alias("act"),
    )
    pieces = closing.unionByName(opening).where(F.col("b") > F.col("a"))
    a, b = F.col("a"), F.col("b")
    spans = pieces.withColumn("hour", F.explode(F.sequence(F.floor(a / HOUR_US), F.floor((b - 1) / HOUR_US))))
    h0 = F.col("hour") * HOUR_US
    shared = F.least(b, h0 + HOUR_US) - F.greatest(a, h0)
    clipped = spans.select(
        "store_id", "local_date", "hour",
        F.when(F.col("act") == 1, shared).otherwise(0).alias("up"),
        F.when(F.col("act") == 0, shared).otherwise(0).alias("down"),
    )
    return (
        inner.unionByName(clipped)
        .groupBy("store_id", "local_date", F.col("hour").cast("int").alias("hour"))
        .agg(F.sum("up").cast("long").alias("uptime_us"), F.sum("down").cast("long").alias("downtime_us"))
        .where(F.col("uptime_us") + F.col("downtime_us") > 0)
    )


def shift_totals(segments: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Per shift: polls, uptime_us (active segment time) and downtime_us (length minus uptime)."""
    keys = [*extra_keys, *SHIFT_KEY]
    active = F.when(F.col("status") == "active", F.col("seg_end_us") - F.col("seg_start_us")).otherwise(F.lit(0))
    return (
        segments.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("polls"), F.sum(active).cast("long").alias("uptime_us"))
        .withColumn("downtime_us", F.col("shift_end_us") - F.col("shift_start_us") - F.col("uptime_us"))
    )


def cap_shift_totals(totals: DataFrame, cap_us: int = HOUR_US) -> DataFrame:
    """The hour form of shift totals: uptime capped, downtime = capped length minus capped uptime."""
    up = F.least(F.col("uptime_us"), F.lit(cap_us))
    length = F.col("shift_end_us") - F.col("shift_start_us")
    return totals.withColumn("downtime_us", F.least(length, F.lit(cap_us)) - up).withColumn("uptime_us", up)


def store_totals(totals: DataFrame, cap_us: int | None = None, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Sum shift totals per store; with ``cap_us`` each sum is capped separately."""
    agg = totals.groupBy(*extra_keys, "store_id").agg(
        F.sum("uptime_us").cast("long").alias("uptime_us"), F.sum("downtime_us").cast("long").alias("downtime_us")
    )
    if cap_us is not None:
        agg = agg.select(
            *extra_keys,
            "store_id",
            F.least("uptime_us", F.lit(cap_us)).alias("uptime_us"),
            F.least("downtime_us", F.lit(cap_us)).alias("downtime_us"),
        )
    return agg
