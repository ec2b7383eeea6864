"""Validation of raw inputs on odd values built by the tests (all rows made up for the test)."""
from datetime import datetime

from shiftwatch.operators.polls import dedupe_polls, validate_polls
from shiftwatch.operators.schedule import validate_store_hours, weekly_intervals
from shiftwatch.operators.zones import store_zone_names, validate_store_zones
from shiftwatch.sources.tables import HOURS_SCHEMA, POLLS_SCHEMA, ZONES_SCHEMA

T = datetime(2024, 3, 5, 10, 0, 0)
LONG_ERROR = "error: probe timed out; " * 12  # made-up error text


def test_poll_reasons(spark):
    rows = [
        (1, 1, T, "active", T), (1, 1, T, "active", T),  # a re-delivered copy
        (2, 1, None, "active", T), (3, 1, T, None, T), (4, 1, T, "ACTIVE", T), (5, 1, T, " active", T),
        (6, 1, T, "", T), (7, 1, T, LONG_ERROR, T), (8, 1, T, "unknown", T), (9, 1, None, None, T),
        (10, 1, datetime(1970, 1, 1, 3), "inactive", T),
    ]
    polls = spark.createDataFrame(rows, POLLS_SCHEMA)
    got = {r.poll_id: r.reason for r in validate_polls(polls).collect()}
    assert got == {2: "null_timestamp", 3: "null_status", 4: "bad_status", 5: "bad_status", 6: "bad_status",
                   7: "bad_status", 8: "bad_status", 9: "null_timestamp"}
    assert sorted(r.poll_id for r in dedupe_polls(polls).collect()) == [1, 10]


def test_hours_reasons(spark):
    rows = [
        (1, 0, "09:00:00", "17:00:00"), (1, 0, "09:00:00", "17:00:00"), (1, None, "09:00:00", "17:00:00"),
        (1, 7, "09:00:00", "17:00:00"), (1, -1, "09:00:00", "17:00:00"), (1, 1, "9:00", "17:00:00"),
        (1, 1, "25:00:00", "17:00:00"), (1, 1, "12:60:00", "17:00:00"), (1, 1, "09:00:00", "24:00:01"),
        (1, 1, "09:00:00", "7:30 PM"), (1, 1, "09:00:00 ", "17:00:00"), (1, 1, "", "17:00:00"),
        (1, 1, None, "17:00:00"), (1, 2, "20:00:00", "03:00:00"), (1, 3, "10:00:00", "10:00:00"),
        (1, 4, "00:00:00", "24:00:00"),
    ]
    hours = spark.createDataFrame(rows, HOURS_SCHEMA)
    got = {(r.day, r.start_time_local, r.end_time_local): r.reason for r in validate_store_hours(hours).collect()}
    assert got == {
        (None, "09:00:00", "17:00:00"): "null_day", (7, "09:00:00", "17:00:00"): "bad_day",
        (-1, "09:00:00", "17:00:00"): "bad_day", (1, "9:00", "17:00:00"): "bad_start",
        (1, "25:00:00", "17:00:00"): "bad_start", (1, "12:60:00", "17:00:00"): "bad_start",
        (1, "09:00:00", "24:00:01"): "bad_end", (1, "09:00:00", "7:30 PM"): "bad_end",
        (1, "09:00:00 ", "17:00:00"): "bad_start", (1, "", "17:00:00"): "bad_start",
        (1, None, "17:00:00"): "bad_start", (2, "20:00:00", "03:00:00"): "overnight",
    }
    iv = sorted(tuple(r) for r in weekly_intervals(hours).collect())
    hour = 3_600_000_000
    assert iv == sorted([
        (1, 0, 9 * hour, 17 * hour), (1, 2, 20 * hour, 24 * hour), (1, 3, 0, 3 * hour),
        (1, 3, 10 * hour, 10 * hour), (1, 4, 0, 24 * hour),
    ])


def test_zone_reasons(spark):
    rows = [
        (1, "America/New_York"), (1, "America/New_York"), (2, None), (2, "Asia/Kathmandu"),
        (3, "america/chicago"), (4, "Europe/London"), (4, "Australia/Adelaide"), (4, "Mars/Base"),
    ]
    zones = spark.createDataFrame(rows, ZONES_SCHEMA)
    got = {(r.store_id, r.timezone_str): r.reason for r in validate_store_zones(zones).collect()}
    assert got == {(2, None): "null_zone", (3, "america/chicago"): "unknown_zone", (4, "Europe/London"): "conflict",
                   (4, "Australia/Adelaide"): "conflict", (4, "Mars/Base"): "unknown_zone"}
    names = {r.store_id: (r.zone_names, r.timezone_str) for r in store_zone_names(zones).collect()}
    assert names == {1: (1, "America/New_York"), 2: (1, "Asia/Kathmandu"), 4: (2, None)}
