"""Approximate queries stay within their stated error against exact answers."""
import math

import pytest

from compare import duckdb_over
from shiftwatch import jobs


def within_rank(values, v, q, n):
    target = math.ceil(q * n)
    positions = [i + 1 for i, x in enumerate(sorted(values)) if x == v]
    return any(abs(p - target) <= 0.01 * n for p in positions)


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_distinct_stores_per_day(spark, folder):
    con = duckdb_over(folder)
    exact = dict(con.execute(
        "SELECT CAST(timestamp_utc AS DATE), count(DISTINCT store_id) FROM store_polls "
        "WHERE timestamp_utc IS NOT NULL AND status IN ('active','inactive') GROUP BY 1"
    ).fetchall())
    rows = jobs.approx_distinct_stores_per_day(spark, folder).collect()
    assert len(rows) == len(exact)
    for r in rows:
        assert abs(r.stores_approx - exact[r.poll_date]) <= 0.05 * exact[r.poll_date]


def test_poll_gap_quantiles(spark, folder):
    from shiftwatch.plans.feed import poll_gaps
    from shiftwatch.sources.tables import read_polls

    gaps = {}
    for r in poll_gaps(read_polls(spark, folder)).collect():
        gaps.setdefault(r.store_id, []).append(r.gap_us)
    for r in jobs.approx_poll_gap_quantiles(spark, folder).collect():
        g = gaps[r.store_id]
        assert r.gaps == len(g)
        for q, v in ((0.5, r.p50_gap_us), (0.9, r.p90_gap_us), (0.99, r.p99_gap_us)):
            assert within_rank(g, v, q, len(g))


def test_late_arrival_quantiles(spark, folder):
    from shiftwatch.operators.polls import dedupe_polls
    from shiftwatch.plans.feed import with_lag
    from shiftwatch.sources.tables import read_polls
    from pyspark.sql import functions as F

    lags = {}
    for r in with_lag(dedupe_polls(read_polls(spark, folder))).select(F.to_date("received_at").alias("d"), "lag_us").collect():
        lags.setdefault(r.d, []).append(r.lag_us)
    for r in jobs.approx_late_arrival_quantiles(spark, folder).collect():
        g = lags[r.arrival_date]
        assert r.polls == len(g)
        assert within_rank(g, r.p50_lag_us, 0.5, len(g)) and within_rank(g, r.p99_lag_us, 0.99, len(g))


def test_fleet_uptime_quantiles(spark, folder):
    from shiftwatch.plans.report_views import week_ratios

    report = jobs.uptime_report(spark, folder)
    ratios = [r.week_ratio for r in week_ratios(report).collect()]
    rows = jobs.approx_fleet_uptime_quantiles(spark, folder).collect()
    assert [r.q for r in rows] == [0.1, 0.5, 0.9, 0.99]
    for r in rows:
        assert r.stores == len(ratios)
        assert within_rank(ratios, r.ratio, r.q, len(ratios))
