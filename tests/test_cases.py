"""Hand-derived cases of the uptime rules, under both presets."""
from datetime import datetime

import pytest

from builders import tables
from shiftwatch.config import AS_CODED, DOCUMENTED, HOUR_US
from shiftwatch.plans.report import range_uptime, uptime_report, uptime_report_for

S = 1_000_000
MON = "2024-01-15"
A, I = "active", "inactive"


def polls(*items, store=1, day=MON):
    return [(store, f"{day} {t}", s) for t, s in items]


def day_result(spark, options, p, hours=(), zones=((1, "UTC"),), day=datetime(2024, 1, 15)):
    t = tables(spark, p, zones, hours)
    rows = range_uptime(t, day, day.replace(day=day.day + 1), options).collect()
    return {r.store_id: (r.uptime_us // S, r.downtime_us // S) for r in rows}


DAY_CASES = [
    # id, hours, polls, documented, as_coded
    ("carry", [(1, 0, "09:00:00", "17:00:00")], [("10:00:00", A), ("12:00:00", I), ("15:00:00", A)], (18000, 10800), (18000, 10800)),
    ("first_inactive", [(1, 0, "09:00:00", "17:00:00")], [("11:00:00", I), ("13:00:00", A)], (14400, 14400), (14400, 14400)),
    ("one_poll", [(1, 0, "09:00:00", "17:00:00")], [("16:00:00", A)], (28800, 0), (28800, 0)),
    ("edges", [(1, 0, "09:00:00", "17:00:00")], [("08:59:59", A), ("09:00:00", I), ("17:00:00", A)], (0, 28800), (0, 28800)),
    ("only_at_close", [(1, 0, "09:00:00", "17:00:00")], [("17:00:00", A)], None, None),
    ("split", [(1, 0, "09:00:00", "12:00:00"), (1, 0, "14:00:00", "18:00:00")],
     [("10:00:00", A), ("13:00:00", A), ("15:00:00", I)], (10800, 14400), (10800, 14400)),
    ("unobserved", [(1, 0, "09:00:00", "12:00:00"), (1, 0, "14:00:00", "18:00:00")], [("10:00:00", A)], (10800, 0), (10800, 0)),
    ("no_schedule", [], [("06:00:00", A), ("18:00:00", I)], (64800, 21600), None),
    ("tuesday_only", [(1, 1, "09:00:00", "17:00:00")], [("10:00:00", A)], None, None),
    ("overnight", [(1, 0, "22:00:00", "02:00:00")], [("12:00:00", A), ("23:00:00", I)], (0, 7200), (-72000, 0)),
    ("zero_length", [(1, 0, "09:00:00", "09:00:00")], [("09:00:00", A)], (0, 0), (0, 0)),
    ("overlap", [(1, 0, "09:00:00", "13:00:00"), (1, 0, "11:00:00", "17:00:00")], [("12:00:00", A)], (36000, 0), (36000, 0)),
    ("repeated_row", [(1, 0, "09:00:00", "17:00:00"), (1, 0, "09:00:00", "17:00:00")],
     [("10:00:00", A), ("12:00:00", I), ("15:00:00", A)], (18000, 10800), (18000, 10800)),
    ("tie", [(1, 0, "09:00:00", "17:00:00")], [("10:00:00", A), ("10:00:00", I)], (3600, 25200), (3600, 25200)),
    ("almost_all_day", [(1, 0, "00:00:00", "23:59:59")], [("12:00:00", A)], (86399, 0), (86399, 0)),
    ("end_of_day", [(1, 0, "20:00:00", "24:00:00")], [("21:00:00", I), ("22:00:00", A)], (7200, 7200), (7200, 7200)),
]


@pytest.mark.parametrize("case", DAY_CASES, ids=[c[0] for c in DAY_CASES])
@pytest.mark.parametrize("options", [DOCUMENTED, AS_CODED], ids=["documented", "as_coded"])
def test_day_case(spark, case, options):
    _, hours, p, documented, as_coded = case
    expected = documented if options is DOCUMENTED else as_coded
    got = day_result(spark, options, polls(*p), hours)
    assert got == ({1: expected} if expected is not None else {})


def test_missing_zone_uses_chicago(spark):
    p = polls(("10:00:00", I), ("16:00:00", A))
    hours = [(1, 0, "09:00:00", "17:00:00")]
    assert day_result(spark, DOCUMENTED, p, hours, zones=()) == {1: (28800, 0)}
    assert day_result(spark, AS_CODED, p, hours, zones=()) == {1: (0, 28800)}


def test_daylight_saving_day(spark):
    # Chicago switches to daylight time on 2024-03-10 (a Sunday, day 6).
    p = polls(("07:00:00", A), day="2024-03-10")
    hours = [(1, 6, "00:00:00", "06:00:00")]
    got = day_result(spark, DOCUMENTED, p, hours, zones=((1, "America/Chicago"),), day=datetime(2024, 3, 10))
    assert got == {1: (21600, 0)}
    got = day_result(spark, AS_CODED, p, hours, zones=((1, "America/Chicago"),), day=datetime(2024, 3, 10))
    assert got == {}


HOUR_CASES = [
    ("leak", [(1, 0, "09:00:00", "17:00:00")], [("10:00:00", A), ("15:10:00", I)], (0, 3600), (3600, 0)),
    ("capped", [(1, 0, "09:00:00", "17:00:00")], [("15:10:00", A), ("15:20:00", I)], (3600, 0), (3600, 0)),
    ("both_capped", [(1, 0, "09:00:00", "12:00:00"), (1, 0, "14:00:00", "18:00:00")],
     [("10:00:00", A), ("15:10:00", I)], (0, 3600), (3600, 3600)),
    ("short_shift", [(1, 0, "15:00:00", "15:30:00")], [("15:10:00", A), ("15:20:00", I)], (1200, 600), (1200, 600)),
]


@pytest.mark.parametrize("case", HOUR_CASES, ids=[c[0] for c in HOUR_CASES])
@pytest.mark.parametrize("options", [DOCUMENTED, AS_CODED], ids=["documented", "as_coded"])
def test_hour_case(spark, case, options):
    _, hours, p, documented, as_coded = case
    expected = documented if options is DOCUMENTED else as_coded
    t = tables(spark, polls(*p), [(1, "UTC")], hours)
    rows = uptime_report_for(t, datetime(2024, 1, 15, 16, 30), options, "r").collect()
    assert [(r.uptime_last_hour // S, r.downtime_last_hour // S) for r in rows] == [expected]


END_TO_END_POLLS = [
    (1, "2024-01-15 10:00:00", A), (1, "2024-01-15 12:00:00", I), (1, "2024-01-15 15:00:00", A),
    (1, "2024-01-16 09:30:00", A), (1, "2024-01-16 11:15:00", I), (1, "2024-01-16 12:30:00", A),
    (2, "2024-01-15 06:00:00", A), (2, "2024-01-15 18:00:00", I), (3, "2024-01-10 16:00:00", A),
]
END_TO_END_ZONES = [(1, "UTC"), (2, "UTC"), (3, "UTC")]
END_TO_END_HOURS = [(1, 0, "09:00:00", "17:00:00"), (1, 1, "09:00:00", "17:00:00"), (3, 2, "09:00:00", "17:00:00")]


def report_rows(spark, options):
    t = tables(spark, END_TO_END_POLLS, END_TO_END_ZONES, END_TO_END_HOURS)
    out = {}
    for r in uptime_report(t, options, "run").collect():
        assert r.report_id == "run"
        out[r.store_id] = tuple(
            None if v is None else v // (60 * S if "hour" in k else 3600 * S)
            for k, v in r.asDict().items() if k not in ("report_id", "store_id")
        )
    return out


def test_end_to_end_documented(spark):
    assert report_rows(spark, DOCUMENTED) == {
        1: (0, 5, 5, 60, 3, 3),
        2: (None, 18, 18, None, 6, 6),
        3: (None, None, 8, None, None, 0),
    }


def test_end_to_end_as_coded(spark):
    assert report_rows(spark, AS_CODED) == {1: (60, 5, 5, 0, 3, 3), 3: (None, None, 8, None, None, 0)}


def test_no_valid_polls_gives_empty_report(spark):
    # invalid statuses only, made up for the test
    t = tables(spark, [(1, "2024-01-15 10:00:00", "ACTIVE"), (1, None, "active")], END_TO_END_ZONES, END_TO_END_HOURS)
    df = uptime_report(t)
    assert df.count() == 0
    assert df.columns[:2] == ["report_id", "store_id"]


def test_hour_values_within_one_hour(spark, data_dir):
    from shiftwatch import jobs

    for r in jobs.uptime_report(spark, f"{data_dir}/sf0.001").collect():
        for v in (r.uptime_last_hour, r.downtime_last_hour):
            assert v is None or 0 <= v <= HOUR_US
