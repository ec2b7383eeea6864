"""Alerts for stores that stop sending polls, from the stream of polls.

The fleet's clock is the latest time of any accepted poll. Other stores' polls move
it on, so a store's silence is noticed without a poll of its own. Each micro-batch
looks again at the polls that a new one can stand next to, and at nothing older:

* A poll that was its store's last and had no alert yet is at most ``limit`` older than the clock was.
* A poll whose store was silent for longer has an alert, which names the poll.

Alerts are stored by the UTC date on which the silence began. A batch rewrites only dates whose alerts change.
"""
from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftwatch.config import HOUR_US
from shiftwatch.functions.timeofday import diff_us
from shiftwatch.operators.polls import is_valid_poll
from shiftwatch.operators.sequence import utc_slice
from shiftwatch.sources import history_parts
from shiftwatch.sources.tables import POLL_COLUMNS, POLLS_SCHEMA
from shiftwatch.streaming import snapshots
from shiftwatch.streaming.jobs import replace_dates, start_batches

SILENCE_SCHEMA = "store_id long, last_poll_id long, silent_since timestamp_ntz, resumed_at timestamp_ntz"
ALERTS_SCHEMA = f"{SILENCE_SCHEMA}, utc_date date"
CLOCK_SCHEMA = "clock timestamp_ntz"


def silences(polls: DataFrame, clock: datetime, limit: timedelta) -> DataFrame:
    """One row per poll after which its store was silent for longer than ``limit``, until its next poll or ``clock``.

    ``polls`` has store_id, poll_id and timestamp_utc. Time is cut into periods
    as long as ``limit``. Polls of one period are less than that apart, so only
    its last poll can begin a silence and only its first can end one: the polls
    are reduced to these two before they are shuffled.
    """
    limit_us = limit // timedelta(microseconds=1)
    periods = polls.where(F.col("store_id").isNotNull()).groupBy("store_id", utc_slice(width_us=max(limit_us, 1)).alias("_period")).agg(
        F.min("timestamp_utc").alias("_first"), F.max(F.struct("timestamp_utc", "poll_id")).alias("_last")
    )
    following = F.lead("_first").over(Window.partitionBy("store_id").orderBy("_period"))
    ends = periods.select("store_id", F.col("_last.poll_id").alias("last_poll_id"), F.col("_last.timestamp_utc").alias("silent_since"), following.alias("resumed_at"))
    silent = diff_us(F.coalesce("resumed_at", F.lit(clock).cast("timestamp_ntz")), F.col("silent_since"))
    return ends.where(silent > limit_us)


def start_silence_alerts(
    polls: DataFrame, out: str, checkpoint: str, limit: timedelta = timedelta(hours=6), tolerance_us: int = HOUR_US, processing_time: str | None = None
) -> StreamingQuery:
    """Alert when a store sends no poll for longer than ``limit``, and close the alert with its next poll.

    A poll is accepted if it was received within ``tolerance_us`` of its own
    time, before or after, so that one wrong clock can't make all stores look
    silent. A late poll withdraws or corrects the alert it falls into.
    """
    apart = F.abs(diff_us(F.col("received_at"), F.col("timestamp_utc")))
    accepted = polls.where(is_valid_poll() & (apart <= tolerance_us)).select(*POLL_COLUMNS)
    root = f"{out}/alerts"
    history_parts.create(polls.sparkSession, root, ALERTS_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = snapshots.append_new(batch, f"{out}/polls", batch_id, "poll_id", POLLS_SCHEMA)
        first, last = new.agg(F.min("timestamp_utc"), F.max("timestamp_utc")).first()
        if first is None:
            return
        before = snapshots.read_version(spark, f"{out}/clock", CLOCK_SCHEMA, before=batch_id).first()
        clock = max(last, before.clock) if before else last
        snapshots.commit_version(spark.createDataFrame([(clock,)], CLOCK_SCHEMA), f"{out}/clock", batch_id)

        since = F.lit((min(first, before.clock) if before else first) - limit).cast("timestamp_ntz")
        alerts = history_parts.read_parts(spark, root, ALERTS_SCHEMA)
        old = alerts.where(F.col("resumed_at").isNull() | (F.col("resumed_at") >= since)).drop("utc_date").persist()
        recent = snapshots.read_appended(spark, f"{out}/polls", POLLS_SCHEMA).where(F.col("timestamp_utc") >= since)
        anchors = old.where(F.col("silent_since") < since).select("store_id", F.col("last_poll_id").alias("poll_id"), F.col("silent_since").alias("timestamp_utc"))
        found = silences(recent.select("store_id", "poll_id", "timestamp_utc").unionByName(anchors), clock, limit).persist()
        date = F.to_date("silent_since").alias("utc_date")
        # An alert is new, withdrawn or corrected if it isn't in both sets with the same end.
        both = found.unionByName(old).groupBy("last_poll_id", "silent_since", "resumed_at").count()
        dates = [r.utc_date for r in both.where("count < 2").select(date).distinct().collect()]
        if dates:
            kept = history_parts.read_parts(spark, root, ALERTS_SCHEMA, dates).join(old, "last_poll_id", "left_anti")
            replace_dates(spark, root, ALERTS_SCHEMA, "utc_date", dates, kept.unionByName(found.select("*", date)))
        old.unpersist()
        found.unpersist()

    return start_batches(accepted, checkpoint, process, "append", processing_time)


def read_silence_alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts so far; ``resumed_at`` is NULL while a store is still silent."""
    return history_parts.read_parts(spark, f"{out}/alerts", ALERTS_SCHEMA).drop("utc_date")
