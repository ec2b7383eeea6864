"""Poll validity, de-duplication and quarantine listing.

A poll is valid when ``timestamp_utc`` is present and ``status`` is exactly
``'active'`` or ``'inactive'``. Rows that share a ``poll_id`` are re-delivered
copies, equal in every column, so any one of them stands for the poll.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwatch.config import VALID_STATUSES


def is_valid_poll(timestamp: str = "timestamp_utc", status: str = "status") -> Column:
    """True for a poll every report may read."""
    return F.coalesce(
        F.col(timestamp).isNotNull() & F.col(status).isin(*VALID_STATUSES), F.lit(False)
    )


def valid_polls(polls: DataFrame) -> DataFrame:
    """Valid rows, copies still included (filter only, no shuffle)."""
    return polls.where(is_valid_poll())


def dedupe_polls(polls: DataFrame) -> DataFrame:
    """The clean polls table: each valid poll once.

    ``dropDuplicates`` plans a partial aggregate before its shuffle, so a hot
    group of re-delivered copies collapses on the map side.
    """
    return valid_polls(polls).dropDuplicates(["poll_id"])


def poll_rejection_reason() -> Column:
    """First reason a raw poll is refused, NULL for a valid poll."""
    return (
        F.when(F.col("timestamp_utc").isNull(), F.lit("null_timestamp"))
        .when(F.col("status").isNull(), F.lit("null_status"))
        .when(~F.col("status").isin(*VALID_STATUSES), F.lit("bad_status"))
    )


def validate_polls(polls: DataFrame) -> DataFrame:
    """One row per distinct invalid ``poll_id`` with its reason: (poll_id, store_id, status, reason)."""
    return (
        polls.select("poll_id", "store_id", "status", poll_rejection_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["poll_id"])
    )
