"""Joins with opening hours broadcast no schedule that has been multiplied."""
import re
from datetime import date

from builders import tables
from shiftwatch.config import DOCUMENTED
from shiftwatch.operators.matching import match_shifts
from shiftwatch.operators.schedule import overlapping_shift_pairs
from shiftwatch.plans.history import scheduled_shifts
from shiftwatch.sources.tables import HOURS_SCHEMA

OPEN = [(store, day, "08:00:00", "20:00:00") for store in range(40) for day in range(7)]


def plan_text(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def test_polls_meet_the_schedule_as_it_is(spark):
    hours = spark.createDataFrame(OPEN, HOURS_SCHEMA)
    polls = spark.range(400).selectExpr("id % 40 AS store_id", "cast(id % 7 AS int) AS weekday", "id % 24 * 3600000000 AS local_time_us", "true AS has_hours")
    matched = match_shifts(polls, hours, DOCUMENTED)
    assert len(matched.collect()) == sum(8 <= n % 24 < 20 for n in range(400))
    assert "explode(sequence" not in plan_text(matched)  # a broadcast schedule would be as many times as large


def test_overlapping_intervals_are_found_without_a_broadcast(spark):
    hours = spark.createDataFrame([*OPEN, (3, 2, "09:30:00", "21:00:00"), (3, 2, "08:00:00", "09:30:00")], HOURS_SCHEMA)
    pairs = overlapping_shift_pairs(hours)
    hour = 3_600_000_000
    assert sorted(tuple(r) for r in pairs.collect()) == [
        (3, 2, 8 * hour, 19 * hour // 2, 8 * hour, 20 * hour, 3 * hour // 2),
        (3, 2, 8 * hour, 20 * hour, 19 * hour // 2, 21 * hour, 21 * hour // 2),
    ]
    assert "BroadcastExchange" not in plan_text(pairs)


def test_no_schedule_is_broadcast(spark):
    """Its compressed files look small enough, but it takes many times as much memory."""
    hours = spark.createDataFrame(OPEN, HOURS_SCHEMA)
    polls = spark.range(40).selectExpr("id AS store_id", "1 AS weekday", "36000000000 AS local_time_us", "true AS has_hours")
    matched = match_shifts(polls, hours, DOCUMENTED)
    assert matched.count() == 40
    assert "BroadcastExchange" not in plan_text(matched)
    listed = scheduled_shifts(tables(spark, [(1, "2024-03-04 12:00:00", "active")], hours=OPEN), date(2024, 3, 4), date(2024, 3, 10))
    assert listed.count() == 7
    assert not re.search(r"BroadcastHashJoin \[store_id#\d+L, day#", plan_text(listed))
