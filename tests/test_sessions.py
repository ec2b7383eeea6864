"""Results do not depend on the session time zone, and the preset diff agrees with the two reports."""
from datetime import datetime

import pytest

from builders import tables
from shiftwatch.config import AS_CODED, DOCUMENTED
from shiftwatch.plans.report import range_uptime, uptime_report
from shiftwatch.plans.report_views import MEASURES, report_preset_diff
from shiftwatch.sources.tables import load_store_tables

POLLS = [
    (1, "2024-03-10 07:00:00", "active"), (1, "2024-03-10 09:30:00", "inactive"),
    (1, "2024-03-10 13:15:00.250000", "active"), (2, "2024-03-09 23:59:59.999999", "inactive"),
    (2, "2024-03-10 10:00:00", "active"),
]
ZONES = [(1, "America/Chicago"), (2, "Asia/Kathmandu")]
HOURS = [(1, 6, "00:00:00", "06:00:00"), (1, 6, "08:00:00", "20:00:00")]


@pytest.fixture
def chicago_session(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", old)


def results(spark):
    t = tables(spark, POLLS, ZONES, HOURS)
    out = []
    for options in (DOCUMENTED, AS_CODED):
        out.append(sorted(tuple(r) for r in range_uptime(t, datetime(2024, 3, 9), datetime(2024, 3, 12), options).collect()))
        out.append(sorted(tuple(r)[1:] for r in uptime_report(t, options, "r").collect()))
    return out


def test_same_results_in_another_session_zone(spark, chicago_session):
    in_chicago = results(chicago_session)
    chicago_session.conf.set("spark.sql.session.timeZone", "UTC")
    assert results(chicago_session) == in_chicago


def test_preset_diff_agrees_with_reports(spark, data_dir):
    t = load_store_tables(spark, f"{data_dir}/sf0.001")
    doc = {r.store_id: r for r in uptime_report(t, DOCUMENTED, "d").collect()}
    cod = {r.store_id: r for r in uptime_report(t, AS_CODED, "c").collect()}
    expected = set()
    for s in set(doc) | set(cod):
        for m in MEASURES:
            a = getattr(doc[s], m) if s in doc else None
            b = getattr(cod[s], m) if s in cod else None
            if a != b:
                expected.add((s, m, a, b))
    got = {tuple(r) for r in report_preset_diff(t).collect()}
    assert got == expected


def test_skipped_hour_uses_offset_before_the_change(spark):
    from pyspark.sql import functions as F

    from shiftwatch.operators.localize import local_time

    df = spark.createDataFrame([(datetime(2024, 3, 10, 2, 30),)], "ts timestamp_ntz")
    got = df.select(local_time(F.col("ts"), F.lit("America/Chicago"), AS_CODED).alias("t")).first().t
    assert got == datetime(2024, 3, 10, 8, 30)
