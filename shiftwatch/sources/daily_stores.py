"""How many polls and different stores any range of days had, from one stored summary per date.

A date's summary holds its number of polls and a sketch of its stores. Sketches
merge, and a store in both counts once. So two merged stretches may overlap: a
range of any length is answered from two stretches of the greatest power of two that fits.
"""
from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftwatch.operators.polls import dedupe_polls, valid_polls
from shiftwatch.sources.history_parts import read_parts, write_parts

SUMMARY_SCHEMA = "utc_date date, polls long, stores binary"
RANGES_SCHEMA = "first_date date, last_date date"
#: 2 ** 13 registers. The standard error is 1.15 %, so that 5 % are more than four standard errors.
SKETCH_BITS = 13
DATES_AT_ONCE = 31


def summarise_dates(polls: DataFrame, root: str) -> None:
    """Write the summaries of all dates that have none yet; those of other dates stay as they are."""
    day = F.to_date("timestamp_utc")
    dates = [r[0] for r in valid_polls(polls).select(day).distinct().collect()]

    def compute(first: date, last: date) -> DataFrame:
        # The bounds are plain comparisons of the stored column, which prune the scan.
        near = polls.where((F.col("timestamp_utc") >= F.lit(first).cast("timestamp_ntz")) & (F.col("timestamp_utc") < F.date_add(F.lit(last), 1).cast("timestamp_ntz")))
        return dedupe_polls(near).groupBy(day.alias("utc_date")).agg(
            F.count(F.lit(1)).alias("polls"), F.hll_sketch_agg("store_id", F.lit(SKETCH_BITS)).alias("stores")
        )

    write_parts(polls.sparkSession, root, SUMMARY_SCHEMA, "utc_date", dates, compute, DATES_AT_ONCE)


def distinct_stores(spark: SparkSession, root: str, ranges: Iterable[tuple[date, date]]) -> DataFrame:
    """(first_date, last_date, polls, stores_approx) for each range of dates, both included, from the summaries under ``root``."""
    wanted = sorted({r for r in ranges if r[0] <= r[1]})
    if not wanted:
        return spark.createDataFrame([], f"{RANGES_SCHEMA}, polls long, stores_approx long")
    first, last = min(f for f, _ in wanted), max(e for _, e in wanted)
    days = spark.range((last - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("utc_date"))
    stored = read_parts(spark, root, SUMMARY_SCHEMA).where(F.col("utc_date").between(first, last))
    # One row per date, ordered in one task: stretches of 1, 2, 4, ... dates from each date on.
    order = Window.orderBy("utc_date")
    table = days.join(stored, "utc_date", "left").withColumn("until", F.sum(F.coalesce("polls", F.lit(0))).over(order)).withColumn("s0", F.col("stores"))
    levels = (last - first).days.bit_length() + 1
    for level in range(1, levels):
        ahead = F.lead(f"s{level - 1}", 2 ** (level - 1)).over(order)
        table = table.withColumn(f"s{level}", F.coalesce(F.hll_union(F.col(f"s{level - 1}"), ahead), F.col(f"s{level - 1}"), ahead))
    counts = table.select("utc_date", (F.col("until") - F.coalesce("polls", F.lit(0))).alias("before"), "until")
    stretches = table.select("utc_date", F.posexplode(F.array(*(F.col(f"s{n}") for n in range(levels)))).alias("level", "sketch"))

    rows = spark.createDataFrame(wanted, RANGES_SCHEMA)
    length = F.datediff("last_date", "first_date") + 1
    rows = rows.withColumn("level", F.floor(F.log2(length + F.lit(0.5))).cast("int"))
    left = stretches.select(F.col("utc_date").alias("first_date"), "level", F.col("sketch").alias("a"))
    right = stretches.select(F.col("utc_date").alias("second"), "level", F.col("sketch").alias("b"))
    rows = rows.withColumn("second", F.date_sub(F.date_add("last_date", 1), F.pow(F.lit(2), F.col("level")).cast("int")))
    rows = rows.join(left, ["first_date", "level"]).join(right, ["second", "level"])
    rows = rows.join(counts.select(F.col("utc_date").alias("first_date"), "before"), "first_date").join(counts.select(F.col("utc_date").alias("last_date"), "until"), "last_date")
    both = F.coalesce(F.hll_union("a", "b"), "a", "b")
    return rows.select("first_date", "last_date", (F.col("until") - F.col("before")).alias("polls"), F.coalesce(F.hll_sketch_estimate(both), F.lit(0)).alias("stores_approx"))
