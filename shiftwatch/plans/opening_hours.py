"""Suggested opening hours for stores that have none, from when they are active."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwatch.config import DAY_US, DOCUMENTED, ReportOptions
from shiftwatch.operators.localize import localized_polls
from shiftwatch.operators.schedule import valid_hours_row
from shiftwatch.sources.tables import StoreTables

SLOT_US = DAY_US // 48


def best_stretch(scores):
    """(score, length, start) of the run of elements with the greatest sum; ties go to the longest, then the earliest.

    One pass: the best run that ends at an element is the element alone or added
    to the best run before it, if that doesn't lose.
    """
    run = "struct<score: bigint, length: int, back: int>"
    state = F.struct(F.lit(None).cast(run).alias("here"), F.lit(None).cast(run).alias("best"), F.lit(0).alias("at"))

    def step(s, score):
        longer = s["here"]["score"] >= 0
        total = score + F.when(longer, s["here"]["score"]).otherwise(0)
        length = 1 + F.when(longer, s["here"]["length"]).otherwise(0)
        # Greater is better in each field; "back" is the start's number below zero.
        here = F.struct(total.alias("score"), length.alias("length"), (length - 1 - s["at"]).alias("back")).cast(run)
        return F.struct(here.alias("here"), F.greatest(here, s["best"]).alias("best"), (s["at"] + 1).alias("at"))

    return F.aggregate(scores, state, step, lambda s: s["best"])


def inferred_opening_hours(tables: StoreTables, options: ReportOptions = DOCUMENTED) -> DataFrame:
    """(store_id, weekday, open_start_us, open_end_us, score) for stores without a valid hours row.

    Each half-hour of a weekday scores its active polls less its inactive ones.
    The best run of half-hours is suggested, if its score is above 0.
    """
    unlisted = tables.polls.join(tables.hours.where(valid_hours_row()).select("store_id").distinct(), "store_id", "left_anti")
    polls = localized_polls(unlisted, tables.zones, options)
    slots = polls.groupBy("store_id", "weekday", F.floor(F.col("local_time_us") / SLOT_US).cast("int").alias("slot")).agg(
        F.sum(F.when(F.col("status") == "active", 1).otherwise(-1)).alias("score")
    )
    known = F.map_from_entries(F.collect_list(F.struct("slot", "score")))
    scores = F.transform(F.sequence(F.lit(0), F.lit(47)), lambda slot: F.coalesce(F.try_element_at("known", slot), F.lit(0)))
    days = slots.groupBy("store_id", "weekday").agg(known.alias("known")).withColumn("best", best_stretch(scores))
    start, length = -F.col("best.back").cast("long"), F.col("best.length")
    return days.where("best.score > 0").select(
        "store_id", "weekday", (start * F.lit(SLOT_US)).alias("open_start_us"), ((start + length) * F.lit(SLOT_US)).alias("open_end_us"), "best.score"
    )
