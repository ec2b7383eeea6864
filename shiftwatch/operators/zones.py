"""Resolving each store's effective time zone.

A store's zone is its only distinct known IANA name. With none, or with two
or more different known names, the store falls back to the default zone.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwatch.functions.zones import is_known_zone


def store_zone_names(zones: DataFrame) -> DataFrame:
    """(store_id, zone_names, timezone_str) for stores with at least one known name.

    ``timezone_str`` is NULL when the store has conflicting names. One row per
    store, built with a two-phase aggregate, so a store with many rows costs
    nothing extra.
    """
    known = zones.where(is_known_zone(F.col("timezone_str")))
    return known.groupBy("store_id").agg(
        F.countDistinct("timezone_str").alias("zone_names"),
        F.min("timezone_str").alias("_first"),
    ).select(
        "store_id",
        "zone_names",
        F.when(F.col("zone_names") == 1, F.col("_first")).alias("timezone_str"),
    )


def effective_zone(zone_col: str, default_zone: str):
    """The zone to compute in: the resolved name or the default."""
    return F.coalesce(F.col(zone_col), F.lit(default_zone))


def validate_store_zones(zones: DataFrame) -> DataFrame:
    """Rejected (store_id, timezone_str) pairs with a reason.

    'null_zone' for a missing name, 'unknown_zone' for a name outside the IANA
    database, 'conflict' for every known name of a store with two or more
    different known names.
    """
    pairs = zones.select("store_id", "timezone_str").distinct()
    conflicts = store_zone_names(zones).where(F.col("zone_names") > 1).select(
        "store_id", F.lit(True).alias("_conflict")
    )
    reason = (
        F.when(F.col("timezone_str").isNull(), F.lit("null_zone"))
        .when(~is_known_zone(F.col("timezone_str")), F.lit("unknown_zone"))
        .when(F.col("_conflict"), F.lit("conflict"))
    )
    return (
        pairs.join(conflicts, "store_id", "left")
        .select("store_id", "timezone_str", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
