"""Analyses of the raw poll feed: status changes, outage episodes, cadence,
lateness, quality and as-of status lookups.

These ignore opening hours and zones. Sequences of one store's polls in
``(timestamp_utc, poll_id)`` order are built with
``operators.sequence.ordered_neighbours`` on one-minute UTC slices, so a store
with a large share of all polls is still spread over many tasks.
"""
from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwatch.config import HOUR_US
from shiftwatch.functions.timeofday import diff_us, hour_start
from shiftwatch.operators.polls import dedupe_polls, is_valid_poll, valid_polls
from shiftwatch.operators.sequence import ordered_neighbours, utc_slice

POLL_ORDER = ["timestamp_utc", "poll_id"]


def poll_sequence(polls: DataFrame, payload=("poll_id", "status", "timestamp_utc"), prev=True, next=False, ordinal=False):
    """Clean polls of each store in time order with neighbour columns; copies are dropped in the same shuffle."""
    return ordered_neighbours(
        valid_polls(polls).select("poll_id", "store_id", "timestamp_utc", "status"),
        keys=["store_id"],
        order=POLL_ORDER,
        slice_col=utc_slice("timestamp_utc"),
        payload=list(payload),
        prev=prev,
        next=next,
        ordinal=ordinal,
        dedupe_on=["poll_id"],
    )


def status_changes(polls: DataFrame) -> DataFrame:
    """Every poll whose status differs from the store's previous poll."""
    seq = poll_sequence(polls)
    return seq.where(F.col("prev_status") != F.col("status")).select(
        "store_id",
        "poll_id",
        "timestamp_utc",
        F.col("prev_poll_id").alias("previous_poll_id"),
        F.col("prev_status").alias("from_status"),
        F.col("status").alias("to_status"),
    )


def outage_episodes(polls: DataFrame) -> DataFrame:
    """Maximal runs of consecutive inactive polls per store.

    Runs start at an inactive poll after an active one (or at a store's first
    poll) and end at the next active poll. Start and end points alternate, so
    a second, much smaller sequence over the boundary polls pairs each start
    with its end; positions in the store's sequence give the run length.
    """
    seq = poll_sequence(polls, payload=("status",), ordinal=True)
    first_of_run = (F.col("status") == "inactive") & F.coalesce(F.col("prev_status") != "inactive", F.lit(True))
    end_of_run = (F.col("status") == "active") & (F.col("prev_status") == "inactive")
    bounds = seq.where(first_of_run | end_of_run).select(
        "store_id", "poll_id", "timestamp_utc", "ordinal", "key_rows", first_of_run.alias("is_start")
    )
    paired = ordered_neighbours(
        bounds,
        keys=["store_id"],
        order=["ordinal"],
        slice_col=utc_slice("timestamp_utc"),
        payload=["timestamp_utc", "ordinal"],
        prev=False,
        next=True,
    ).where("is_start")
    ended = F.col("next_timestamp_utc")
    return paired.select(
        "store_id",
        F.col("poll_id").alias("start_poll_id"),
        F.col("timestamp_utc").alias("started_at"),
        ended.alias("ended_at"),
        (F.coalesce(F.col("next_ordinal"), F.col("key_rows") + 1) - F.col("ordinal")).cast("long").alias("inactive_polls"),
        F.when(ended.isNotNull(), diff_us(ended, F.col("timestamp_utc"))).alias("duration_us"),
    )


def longest_outage_per_store(polls: DataFrame) -> DataFrame:
    """Each store's longest finished outage; ties go to the earliest start, then the smallest poll id."""
    ep = outage_episodes(polls).where(F.col("duration_us").isNotNull())
    best = F.min_by(
        F.struct("start_poll_id", "started_at", "ended_at", "duration_us"),
        F.struct((-F.col("duration_us")).alias("d"), "started_at", "start_poll_id"),
    )
    return ep.groupBy("store_id").agg(best.alias("b")).select("store_id", "b.*")


def latest_poll_per_store(polls: DataFrame) -> DataFrame:
    """(store_id, poll_id, timestamp_utc, status) of each store's latest poll.

    A partial aggregate (``max_by``) per store: copies collapse and a hot store
    is reduced on the map side before the shuffle.
    """
    latest = F.max_by(F.struct("poll_id", "timestamp_utc", "status"), F.struct(*POLL_ORDER))
    return polls.groupBy("store_id").agg(latest.alias("p")).select("store_id", "p.*")


def store_status_at(polls: DataFrame, at: datetime = datetime(2024, 3, 10, 12, 0, 0)) -> DataFrame:
    """Each store's last known status at UTC instant ``at``, with the age of that poll."""
    before = valid_polls(polls).where(F.col("timestamp_utc") <= F.lit(at))
    return latest_poll_per_store(before).withColumn(
        "age_us", diff_us(F.lit(at).cast("timestamp_ntz"), F.col("timestamp_utc"))
    )


def fleet_availability_by_hour(
    polls: DataFrame,
    first: datetime = datetime(2024, 3, 1, 0, 0, 0),
    last: datetime = datetime(2024, 3, 14, 23, 0, 0),
) -> DataFrame:
    """For every UTC hour from ``first`` to ``last``: stores last seen active and inactive.

    Each store's latest poll per hour bucket (a partial aggregate) gives the
    hours where its status may change; it contributes +1 to its status from
    that hour until its next bucket. Summing these steps per hour and taking
    a running total over the (parameter-bounded) hour grid gives the counts.
    """
    p = valid_polls(polls).where(F.col("timestamp_utc") <= F.lit(last))
    ts = F.col("timestamp_utc")
    trunc = hour_start(ts)
    ceil_hour = F.when(trunc == ts, trunc).otherwise(trunc + F.expr("INTERVAL 1 HOURS"))
    bucket = F.greatest(ceil_hour, F.lit(first).cast("timestamp_ntz"))
    per_bucket = p.withColumn("hour_start", bucket).groupBy("store_id", "hour_start").agg(
        F.max_by("status", F.struct(*POLL_ORDER)).alias("status")
    )
    steps = ordered_neighbours(
        per_bucket,
        keys=["store_id"],
        order=["hour_start"],
        slice_col=F.datediff(F.to_date("hour_start"), F.lit("1970-01-01").cast("date")),
        payload=["hour_start"],
        prev=False,
        next=True,
    )
    plus = steps.select("hour_start", "status", F.lit(1).alias("delta"))
    minus = steps.where(F.col("next_hour_start").isNotNull()).select(
        F.col("next_hour_start").alias("hour_start"), "status", F.lit(-1).alias("delta")
    )
    deltas = plus.unionByName(minus).groupBy("hour_start").agg(
        F.sum(F.when(F.col("status") == "active", F.col("delta")).otherwise(0)).alias("d_active"),
        F.sum(F.when(F.col("status") == "inactive", F.col("delta")).otherwise(0)).alias("d_inactive"),
    )
    spark = polls.sparkSession
    grid = spark.range(1).select(
        F.explode(
            F.sequence(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz"), F.expr("INTERVAL 1 HOURS"))
        ).alias("hour_start")
    )
    w = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    return grid.join(deltas, "hour_start", "left").select(
        "hour_start",
        F.coalesce(F.sum("d_active").over(w), F.lit(0)).cast("long").alias("active_stores"),
        F.coalesce(F.sum("d_inactive").over(w), F.lit(0)).cast("long").alias("inactive_stores"),
    )


def poll_gaps(polls: DataFrame) -> DataFrame:
    """(store_id, gap_us) for every pair of consecutive clean polls of a store."""
    seq = poll_sequence(polls, payload=("timestamp_utc",))
    return seq.where(F.col("prev_timestamp_utc").isNotNull()).select(
        "store_id", diff_us(F.col("timestamp_utc"), F.col("prev_timestamp_utc")).alias("gap_us")
    )


def poll_gap_stats(polls: DataFrame) -> DataFrame:
    """Per store: polls, first and last poll, longest gap and mean spacing."""
    gap = diff_us(F.col("timestamp_utc"), F.col("prev_timestamp_utc"))
    per_store = poll_sequence(polls, payload=("timestamp_utc",)).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("polls"),
        F.min("timestamp_utc").alias("first_poll_at"),
        F.max("timestamp_utc").alias("last_poll_at"),
        F.max(gap).cast("long").alias("max_gap_us"),
    )
    span = diff_us(F.col("last_poll_at"), F.col("first_poll_at"))
    return per_store.withColumn("mean_gap_us", F.when(F.col("polls") > 1, span / (F.col("polls") - 1)))


def approx_poll_gap_quantiles(polls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per store: gap count and approximate 50th, 90th and 99th percentile gaps (rank error <= n / accuracy)."""
    q = F.percentile_approx("gap_us", [0.5, 0.9, 0.99], accuracy)
    return poll_gaps(polls).groupBy("store_id").agg(F.count(F.lit(1)).alias("gaps"), q.alias("q")).select(
        "store_id",
        "gaps",
        F.col("q")[0].alias("p50_gap_us"),
        F.col("q")[1].alias("p90_gap_us"),
        F.col("q")[2].alias("p99_gap_us"),
    )


def stale_stores(polls: DataFrame, limit_us: int = 6 * HOUR_US) -> DataFrame:
    """Stores whose latest poll is more than ``limit_us`` before the fleet's latest poll."""
    valid = valid_polls(polls)
    fleet_latest = valid.agg(F.max("timestamp_utc")).first()[0]
    if fleet_latest is None:
        return polls.sparkSession.createDataFrame(
            [], "store_id long, last_poll_at timestamp_ntz, last_status string, silence_us long"
        )
    latest = latest_poll_per_store(valid)
    silence = diff_us(F.lit(fleet_latest).cast("timestamp_ntz"), F.col("timestamp_utc"))
    return latest.select(
        "store_id", F.col("timestamp_utc").alias("last_poll_at"), F.col("status").alias("last_status"),
        silence.alias("silence_us"),
    ).where(F.col("silence_us") > limit_us)


def with_lag(clean: DataFrame) -> DataFrame:
    return clean.withColumn("lag_us", diff_us(F.col("received_at"), F.col("timestamp_utc")))


def late_poll_arrivals(polls: DataFrame, late_after_us: int = HOUR_US) -> DataFrame:
    """Per store and UTC poll date: polls delivered more than an hour late and the worst delay."""
    # Copies of a poll are equal, so the few late ones are picked before any shuffle.
    late = dedupe_polls(with_lag(polls).where(F.col("lag_us") > late_after_us).drop("lag_us"))
    late = with_lag(late)
    return late.groupBy("store_id", F.to_date("timestamp_utc").alias("poll_date")).agg(
        F.count(F.lit(1)).alias("late_polls"), F.max("lag_us").alias("max_lag_us")
    )


def conflicting_same_instant_polls(polls: DataFrame) -> DataFrame:
    """Instants at which one store reported both statuses, and the status that prevails after it."""
    clean = dedupe_polls(polls)
    g = clean.groupBy("store_id", "timestamp_utc").agg(
        F.count(F.lit(1)).alias("polls"),
        F.max((F.col("status") == "active").cast("int")).alias("_a"),
        F.max((F.col("status") == "inactive").cast("int")).alias("_i"),
        F.max_by("status", "poll_id").alias("prevailing_status"),
    )
    return g.where((F.col("_a") == 1) & (F.col("_i") == 1)).select(
        "store_id", "timestamp_utc", "polls", "prevailing_status"
    )


def poll_quality_summary(polls: DataFrame) -> DataFrame:
    """Per store in the raw feed: rows, distinct polls, copies, invalid polls, tie instants, late and early polls."""
    # Copies are equal: first each poll once, then each instant of a store, then the store.
    each = with_lag(
        polls.groupBy("store_id", "poll_id").agg(
            F.count(F.lit(1)).alias("rows"), *(F.max(c).alias(c) for c in ("timestamp_utc", "status", "received_at"))
        )
    ).withColumn("valid", is_valid_poll())
    valid = F.col("valid")
    instants = each.groupBy("store_id", F.when(valid, F.col("timestamp_utc")).alias("instant")).agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("polls"),
        F.count_if(~valid).alias("invalid"),
        F.count_if(valid & (F.col("lag_us") > HOUR_US)).alias("late"),
        F.count_if(valid & (F.col("lag_us") < 0)).alias("early"),
        F.min(F.when(valid, F.col("status"))).alias("one_status"),
        F.max(F.when(valid, F.col("status"))).alias("other_status"),
    )
    return instants.groupBy("store_id").agg(
        F.sum("rows").alias("total_rows"),
        F.sum("polls").alias("distinct_polls"),
        (F.sum("rows") - F.sum("polls")).alias("copies"),
        F.sum("invalid").alias("invalid_polls"),
        F.count_if(F.col("one_status") != F.col("other_status")).alias("tie_instants"),
        F.sum("late").alias("late_polls"),
        F.sum("early").alias("early_polls"),
    )


def approx_distinct_stores_per_day(polls: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC date: exact clean poll count and approximate distinct stores (HyperLogLog++)."""
    return dedupe_polls(polls).groupBy(F.to_date("timestamp_utc").alias("poll_date")).agg(
        F.count(F.lit(1)).alias("polls"), F.approx_count_distinct("store_id", rsd).alias("stores_approx")
    )


def approx_late_arrival_quantiles(polls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC arrival date: clean poll count and approximate median and 99th percentile delivery delay."""
    q = F.percentile_approx("lag_us", [0.5, 0.99], accuracy)
    return with_lag(dedupe_polls(polls)).groupBy(F.to_date("received_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("polls"), q.alias("q")
    ).select("arrival_date", "polls", F.col("q")[0].alias("p50_lag_us"), F.col("q")[1].alias("p99_lag_us"))
