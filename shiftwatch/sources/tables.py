"""Reading the three store tables.

``store_polls``  (poll_id, store_id, timestamp_utc, status, received_at)
``store_zones``  (store_id, timezone_str)
``store_hours``  (store_id, day, start_time_local, end_time_local)

Each is read from ``<base>/<name>.parquet`` (a file or a directory of parts,
possibly partitioned). Only the columns a plan selects are read, and filters on
``timestamp_utc`` reach the Parquet scan.
"""
from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POLL_COLUMNS = ("poll_id", "store_id", "timestamp_utc", "status", "received_at")
ZONE_COLUMNS = ("store_id", "timezone_str")
HOURS_COLUMNS = ("store_id", "day", "start_time_local", "end_time_local")

POLLS_SCHEMA = "poll_id long, store_id long, timestamp_utc timestamp_ntz, status string, received_at timestamp_ntz"
ZONES_SCHEMA = "store_id long, timezone_str string"
HOURS_SCHEMA = "store_id long, day int, start_time_local string, end_time_local string"


class StoreTables(NamedTuple):
    """The raw inputs of every uptime computation."""

    polls: DataFrame
    zones: DataFrame
    hours: DataFrame


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def _typed(df: DataFrame, schema: str) -> DataFrame:
    """Select the declared columns by name with their declared types."""
    cols = []
    for field in schema.split(","):
        name, dtype = field.strip().split(" ", 1)
        cols.append(F.col(name).cast(dtype).alias(name))
    return df.select(*cols)


def read_polls(spark: SparkSession, base: str, name: str = "store_polls") -> DataFrame:
    return _typed(read_table(spark, base, name), POLLS_SCHEMA)


def read_zones(spark: SparkSession, base: str) -> DataFrame:
    return _typed(read_table(spark, base, "store_zones"), ZONES_SCHEMA)


def read_hours(spark: SparkSession, base: str) -> DataFrame:
    return _typed(read_table(spark, base, "store_hours"), HOURS_SCHEMA)


def load_store_tables(spark: SparkSession, base: str, polls: str = "store_polls") -> StoreTables:
    """The three store tables under ``base``, with the polls from table ``polls``."""
    return StoreTables(read_polls(spark, base, polls), read_zones(spark, base), read_hours(spark, base))
