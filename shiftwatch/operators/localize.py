"""Store profiles and poll localization.

A store profile carries what the uptime computation needs per store: the
resolved zone name (NULL for no or conflicting names) and whether the store
has any valid hours row. Polls take their profile through one many-to-one
join on ``store_id``. Spark broadcasts the profile where its measured size is
small. Otherwise both sides are shuffled, and a hot store is split over many tasks.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwatch.config import DOCUMENTED, ReportOptions
from shiftwatch.functions.timeofday import time_of_day_us
from shiftwatch.functions.zones import convertible_zone, is_known_zone
from shiftwatch.operators.schedule import valid_hours_row
from shiftwatch.operators.zones import store_zone_names

LOCALIZED_COLUMNS = [
    "poll_id", "store_id", "status", "timestamp_utc", "timezone_str",
    "local_ts", "local_date", "local_time_us", "weekday",
]


def store_profile(zones: DataFrame, hours: DataFrame) -> DataFrame:
    """(store_id, timezone_str, has_hours): one row per store named in zones or hours.

    Zone rows and hours rows are unioned and reduced by one aggregate (a
    single shuffle of two dimension tables): a store's zone is its known name
    when the least and greatest known names agree, NULL when they differ.
    """
    z = zones.select(
        "store_id",
        F.when(is_known_zone(F.col("timezone_str")), F.col("timezone_str")).alias("_zone"),
        F.lit(False).alias("_hours"),
    )
    h = hours.select("store_id", F.lit(None).cast("string").alias("_zone"), valid_hours_row().alias("_hours"))
    return z.unionByName(h).groupBy("store_id").agg(
        F.when(F.min("_zone") == F.max("_zone"), F.min("_zone")).alias("timezone_str"),
        F.max("_hours").alias("has_hours"),
    )


def local_time(ts: Column, zone: Column, options: ReportOptions) -> Column:
    """The wall-clock value the report computes in, as ``timestamp_ntz``."""
    zone = convertible_zone(zone)
    if options.local_to_utc:
        return F.convert_timezone(zone, F.lit("UTC"), ts)
    return F.convert_timezone(F.lit("UTC"), zone, ts)


def localize(polls: DataFrame, profile: DataFrame, options: ReportOptions = DOCUMENTED) -> DataFrame:
    """Add the effective zone, local timestamp, date, time of day and weekday.

    Keeps every input column; ``timezone_str`` becomes the effective zone and
    ``has_hours`` the store's schedule flag.
    """
    # Spark splits a busy key only if both sides come straight from a shuffle, not from an aggregate.
    joined = polls.join(profile.hint("rebalance"), "store_id", "left")
    zone = F.coalesce(F.col("timezone_str"), F.lit(options.default_zone))
    local_ts = local_time(F.col("timestamp_utc"), zone, options)
    return (
        joined.withColumn("timezone_str", zone)
        .withColumn("has_hours", F.coalesce("has_hours", F.lit(False)))
        .withColumn("local_ts", local_ts)
        .withColumn("local_date", F.to_date("local_ts"))
        .withColumn("local_time_us", time_of_day_us(F.col("local_ts")))
        .withColumn("weekday", F.weekday("local_ts"))
    )


def localized_polls(polls: DataFrame, zones: DataFrame, options: ReportOptions = DOCUMENTED) -> DataFrame:
    """Every clean poll with its effective zone and local wall-clock fields."""
    from shiftwatch.operators.polls import dedupe_polls

    named = store_zone_names(zones).select("store_id", "timezone_str")
    return localize(dedupe_polls(polls), named.withColumn("has_hours", F.lit(None).cast("boolean")), options).select(
        *LOCALIZED_COLUMNS
    )
