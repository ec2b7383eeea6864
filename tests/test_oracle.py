"""Every plan with a DuckDB statement returns exactly the statement's rows."""
import os

import pytest

from compare import diff, duckdb_over
from shiftwatch import jobs
from shiftwatch.plans import sql as plan_sql

NAMES = plan_sql.available()


@pytest.fixture(scope="module", params=["odd"])
def folder(request, data_dir):
    path = f"{data_dir}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


@pytest.mark.parametrize("name", NAMES)
def test_matches_statement(spark, folder, name):
    con = duckdb_over(folder)
    n_spark, n_oracle, bad = diff(getattr(jobs, name)(spark, folder), con, plan_sql.statement(name))
    assert not bad, bad
    assert n_spark == n_oracle


def test_report_matches_statement_without_run_id(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    con = duckdb_over(folder)
    sql = plan_sql.statement("_uptime_report")
    report = jobs.uptime_report(spark, folder)
    assert report.select("report_id").distinct().count() == 1
    n_spark, n_oracle, bad = diff(report, con, sql, ignore=("report_id",))
    assert not bad, bad
