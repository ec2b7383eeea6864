"""Forecast of each store's chance of downtime in its next business hour.

A two-state Markov model over the business hours in which a store was polled:
an hour is *down* when any of its polls found the store inactive. Hours without
a poll tell nothing and teach nothing. For each store, steps from a polled hour
to the next business hour are counted by state, where that was polled too; after
closing time, that is the first hour of the next opening. Rates are smoothed
toward the fleet's with a prior worth ``prior_hours`` steps, so stores with
little history get the fleet rate and busy stores their own. The forecast is the
smoothed P(down next | state of the store's last polled hour).

Everything is aggregation: the per-store window runs over hourly rows,
a group bounded by the length of the history.
"""
from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwatch.config import DOCUMENTED, HOUR_US, ReportOptions
from shiftwatch.functions.timeofday import hour_start
from shiftwatch.operators.schedule import weekly_intervals
from shiftwatch.plans.history import matched_polls
from shiftwatch.sources.tables import StoreTables

FIRST_MONDAY = date(1970, 1, 5)
WEEK_HOURS = 7 * 24


def weekly_open_hours(hours: DataFrame, options: ReportOptions = DOCUMENTED) -> DataFrame:
    """(store_id, open_hours): the hours of the week, from Monday's first as 0, that hold opening time."""
    intervals = weekly_intervals(hours, options.split_overnight, distinct=False)
    first = F.floor(F.least("shift_start_us", "shift_end_us") / HOUR_US)
    last = F.greatest(first, F.ceil(F.greatest("shift_start_us", "shift_end_us") / HOUR_US) - 1)
    each = intervals.select("store_id", F.explode(F.sequence(first, last)).alias("hour"), "day")
    return each.groupBy("store_id").agg(F.sort_array(F.collect_set(F.col("day") * 24 + F.col("hour"))).alias("open_hours"))


def hourly_states(tables: StoreTables, options: ReportOptions = DOCUMENTED, before: date | None = None) -> DataFrame:
    """(store_id, hour_ts, down, next_down) per polled business hour.

    next_down is the state of the next business hour; null where that has no poll.
    """
    polls = matched_polls(tables, options, distinct_intervals=False)
    if before is not None:
        polls = polls.where(F.col("local_date") < F.lit(before))
    states = polls.groupBy("store_id", hour_start(F.col("local_ts")).alias("hour_ts")).agg(
        F.bool_or(F.col("status") == "inactive").alias("down")
    )
    days = F.datediff("hour_ts", F.lit(FIRST_MONDAY))
    hour_of_week = F.pmod(days, F.lit(7)) * 24 + F.hour("hour_ts")
    # Business hours are numbered through all weeks, so the next one has the next number. Stores without hours never close.
    place = F.coalesce(F.array_position("open_hours", hour_of_week.cast("long")), hour_of_week + 1)
    number = F.floor(days / 7) * F.coalesce(F.size("open_hours"), F.lit(WEEK_HOURS)) + place
    numbered = states.join(weekly_open_hours(tables.hours, options), "store_id", "left").withColumn("number", number)
    w = Window.partitionBy("store_id").orderBy("hour_ts")
    is_next = F.lead("number").over(w) == F.col("number") + 1
    return numbered.select("store_id", "hour_ts", "down", F.when(is_next, F.lead("down").over(w)).alias("next_down"))


def transition_model(states: DataFrame, prior_hours: float = 24.0) -> DataFrame:
    """Per store: number of steps, last polled hour and smoothed P(down next | up) and P(down next | down)."""
    down, next_down = F.col("down"), F.col("next_down")
    per_store = states.groupBy("store_id").agg(
        F.count_if(~down & next_down.isNotNull()).alias("from_up"),
        F.count_if(~down & next_down).alias("up_down"),
        F.count_if(down & next_down.isNotNull()).alias("from_down"),
        F.count_if(down & next_down).alias("down_down"),
        F.max_by(F.struct("hour_ts", "down"), "hour_ts").alias("last"),
    )

    def fleet_rate(part: str, whole: str):
        return per_store.agg(F.coalesce(F.try_divide(F.sum(part), F.sum(whole)), F.lit(0.0))).scalar()

    def smoothed(part: str, whole: str):
        return (F.col(part) + prior_hours * fleet_rate(part, whole)) / (F.col(whole) + prior_hours)

    return per_store.select(
        "store_id",
        F.col("last.hour_ts").alias("last_observed_hour"),
        F.col("last.down").alias("last_hour_down"),
        (F.col("from_up") + F.col("from_down")).alias("transitions"),
        smoothed("up_down", "from_up").alias("p_up_down"),
        smoothed("down_down", "from_down").alias("p_down_down"),
    )


def store_outage_forecast(
    tables: StoreTables, options: ReportOptions = DOCUMENTED, before: date | None = None, prior_hours: float = 24.0
) -> DataFrame:
    """Per store: last polled business hour, its state and the chance that the next business hour has downtime."""
    model = transition_model(hourly_states(tables, options, before), prior_hours)
    p = F.when(F.col("last_hour_down"), F.col("p_down_down")).otherwise(F.col("p_up_down"))
    return model.select("store_id", "last_observed_hour", "last_hour_down", "transitions", p.alias("p_inactive_next_hour"))
