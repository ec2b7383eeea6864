"""Small input tables built by the tests."""
from __future__ import annotations

from datetime import datetime

from shiftwatch.sources.tables import HOURS_SCHEMA, POLLS_SCHEMA, ZONES_SCHEMA, StoreTables


def ts(s: str) -> datetime:
    return datetime.fromisoformat(s)


def tables(spark, polls, zones=(), hours=()) -> StoreTables:
    """polls: (store_id, 'YYYY-MM-DD HH:MM:SS', status) in poll_id order; zones: (store_id, zone);
    hours: (store_id, day, start, end)."""
    prow = [
        (i + 1, sid, ts(t) if t else None, status, ts(t) if t else datetime(2024, 1, 1))
        for i, (sid, t, status) in enumerate(polls)
    ]
    return StoreTables(
        spark.createDataFrame(prow, POLLS_SCHEMA),
        spark.createDataFrame(list(zones), ZONES_SCHEMA),
        spark.createDataFrame(list(hours), HOURS_SCHEMA),
    )
