"""Ready-to-run jobs: each takes a SparkSession and the folder holding the
store tables (``store_polls``, ``store_zones``, ``store_hours`` as Parquet)
and returns the job's result as a DataFrame, with default parameters.

The functions behind them take DataFrames and parameters and can be
composed freely. Reports are stored as runs and returned from there; clean
and rejected rows are written to tables. All results go to new folders in the
session's shared folder (``session.shared_folder``).
"""
from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwatch.config import AS_CODED, DOCUMENTED
from shiftwatch.operators import polls as polls_ops
from shiftwatch.operators import schedule as schedule_ops
from shiftwatch.operators import zones as zones_ops
from shiftwatch.operators.localize import localized_polls as _localized_polls
from shiftwatch.plans import backfill, change_points, compaction, feed, history, opening_hours, outages, ranges, report, report_views, restatements
from shiftwatch.session import new_folder
from shiftwatch.sources import daily_stores, report_store
from shiftwatch.sources.tables import load_store_tables, read_hours, read_polls, read_zones

# Local range of the stand-alone range jobs: the week of 2024-03-04, which
# includes the US daylight-saving change.
RANGE_START = datetime(2024, 3, 4)
RANGE_END = datetime(2024, 3, 11)
# Local range of the stand-alone hour job.
HOUR_RANGE_START = datetime(2024, 3, 8, 12)
HOUR_RANGE_END = datetime(2024, 3, 8, 13)
# Default anchor of the as-of report.
AS_OF_ANCHOR = datetime(2024, 3, 10, 12)
# Ranges of the job that takes many: a week, its last two days and an hour.
KIND_RANGES = (
    ("week", RANGE_START, RANGE_END),
    ("day", datetime(2024, 3, 9), datetime(2024, 3, 10)),
    ("day", datetime(2024, 3, 10), RANGE_END),
    ("hour", HOUR_RANGE_START, HOUR_RANGE_END),
)
# The published report that is compared with later knowledge: its anchor, and the same instant in UTC.
PUBLISHED_ANCHOR = datetime(2024, 3, 12)
PUBLISHED_AT = datetime(2024, 3, 12, 5)
# Dates of the autumn's polls, whose ranges are all counted.
AUTUMN = (date(2024, 9, 9), date(2024, 11, 6))
# First local date whose polls are all kept when the history is compacted.
COMPACT_BEFORE = date(2024, 3, 13)


# --- report -----------------------------------------------------------------

def _stored_run(spark: SparkSession, compute: Callable[[str], DataFrame]) -> tuple[str, str]:
    """Record, compute and publish one run; returns the store's folder and the run's id."""
    root = new_folder(spark, "reports")
    report_id, published = report_store.trigger(spark, root, compute)
    published.result()
    return root, report_id


def uptime_report(spark: SparkSession, base: str) -> DataFrame:
    tables = load_store_tables(spark, base)
    return report_store.read_run(spark, *_stored_run(spark, lambda run: report.uptime_report(tables, DOCUMENTED, run)))


def uptime_report_as_coded(spark: SparkSession, base: str) -> DataFrame:
    tables = load_store_tables(spark, base)
    return report_store.read_run(spark, *_stored_run(spark, lambda run: report.uptime_report(tables, AS_CODED, run)))


def uptime_report_as_of(spark: SparkSession, base: str) -> DataFrame:
    tables = load_store_tables(spark, base)
    return report_store.read_run(spark, *_stored_run(spark, lambda run: report.uptime_report_for(tables, AS_OF_ANCHOR, DOCUMENTED, run)))


def stored_run_export(spark: SparkSession, base: str) -> DataFrame:
    """A stored report run, exported by its id as CSV and read back as text."""
    tables = load_store_tables(spark, base)
    root, report_id = _stored_run(spark, lambda run: report.uptime_report(tables, DOCUMENTED, run))
    path = f"{root}/export-{report_id}"
    report_store.export_csv(report_store.read_run(spark, root, report_id), path)
    return spark.read.option("header", True).csv(path)


def report_anchor(spark: SparkSession, base: str) -> DataFrame:
    return report.report_anchor(load_store_tables(spark, base), DOCUMENTED)


def range_uptime(spark: SparkSession, base: str) -> DataFrame:
    return report.range_uptime(load_store_tables(spark, base), RANGE_START, RANGE_END, DOCUMENTED)


def range_uptime_hour(spark: SparkSession, base: str) -> DataFrame:
    return report.range_uptime(load_store_tables(spark, base), HOUR_RANGE_START, HOUR_RANGE_END, DOCUMENTED, capped=True)


def range_uptime_by_kind(spark: SparkSession, base: str) -> DataFrame:
    return ranges.range_uptime_by_kind(load_store_tables(spark, base), KIND_RANGES)


def report_restatements(spark: SparkSession, base: str) -> DataFrame:
    return restatements.report_restatements(load_store_tables(spark, base), PUBLISHED_ANCHOR, PUBLISHED_AT)


def report_preset_diff(spark: SparkSession, base: str) -> DataFrame:
    return report_views.report_preset_diff(load_store_tables(spark, base))


def uptime_by_zone(spark: SparkSession, base: str) -> DataFrame:
    return report_views.uptime_by_zone(load_store_tables(spark, base))


def lowest_uptime_stores(spark: SparkSession, base: str) -> DataFrame:
    return report_views.lowest_uptime_stores(load_store_tables(spark, base))


def sla_breach_stores(spark: SparkSession, base: str) -> DataFrame:
    return report_views.sla_breach_stores(load_store_tables(spark, base))


def approx_fleet_uptime_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return report_views.approx_fleet_uptime_quantiles(load_store_tables(spark, base))


def week_over_week_uptime_change(spark: SparkSession, base: str) -> DataFrame:
    return report_views.week_over_week_uptime_change(load_store_tables(spark, base))


def uptime_by_weekday_zone_rollup(spark: SparkSession, base: str) -> DataFrame:
    return report_views.uptime_by_weekday_zone_rollup(load_store_tables(spark, base))


def last_hour_backfill(spark: SparkSession, base: str) -> DataFrame:
    """The stored hourly table of last-hour figures, a part per hour."""
    return backfill.store_last_hours(load_store_tables(spark, base), new_folder(spark, "last-hours"))


def daily_report_backfill(spark: SparkSession, base: str) -> DataFrame:
    """The stored history of as-of reports, a part per anchor date."""
    return backfill.store_daily_reports(load_store_tables(spark, base), new_folder(spark, "daily-reports"))


# --- whole history -----------------------------------------------------------

def localized_polls(spark: SparkSession, base: str) -> DataFrame:
    return _localized_polls(read_polls(spark, base), read_zones(spark, base))


def polls_in_business_hours(spark: SparkSession, base: str) -> DataFrame:
    return history.polls_in_business_hours(load_store_tables(spark, base))


def shift_status_segments(spark: SparkSession, base: str) -> DataFrame:
    return history.shift_status_segments(load_store_tables(spark, base))


def shift_totals(spark: SparkSession, base: str) -> DataFrame:
    return history.history_shift_totals(load_store_tables(spark, base))


def daily_uptime_by_store(spark: SparkSession, base: str) -> DataFrame:
    return history.daily_uptime_by_store(load_store_tables(spark, base))


def weekly_uptime_by_store(spark: SparkSession, base: str) -> DataFrame:
    return history.weekly_uptime_by_store(load_store_tables(spark, base))


def hourly_uptime_series(spark: SparkSession, base: str) -> DataFrame:
    return history.hourly_uptime_series(load_store_tables(spark, base))


def store_uptime_sla_history(spark: SparkSession, base: str) -> DataFrame:
    """Weeks below target in the autumn's polls."""
    return history.store_uptime_sla_history(load_store_tables(spark, base, "store_polls_autumn"))


def uptime_change_points(spark: SparkSession, base: str) -> DataFrame:
    """Periods of steady uptime in the autumn's polls."""
    return change_points.uptime_change_points(load_store_tables(spark, base, "store_polls_autumn"))


def uptime_evidence(spark: SparkSession, base: str) -> DataFrame:
    return history.uptime_evidence(load_store_tables(spark, base))


def shared_outage_minutes(spark: SparkSession, base: str) -> DataFrame:
    return outages.shared_outage_minutes(load_store_tables(spark, base))


def uptime_trend_by_store(spark: SparkSession, base: str) -> DataFrame:
    return history.uptime_trend_by_store(load_store_tables(spark, base))


def downtime_spike_days(spark: SparkSession, base: str) -> DataFrame:
    return history.downtime_spike_days(load_store_tables(spark, base))


def unobserved_shifts(spark: SparkSession, base: str) -> DataFrame:
    return history.unobserved_shifts(load_store_tables(spark, base))


def observed_shift_share(spark: SparkSession, base: str) -> DataFrame:
    return history.observed_shift_share(load_store_tables(spark, base))


def store_metadata_coverage(spark: SparkSession, base: str) -> DataFrame:
    return history.store_metadata_coverage(load_store_tables(spark, base))


def orphan_store_metadata(spark: SparkSession, base: str) -> DataFrame:
    return history.orphan_store_metadata(load_store_tables(spark, base))


# --- schedules ---------------------------------------------------------------

def inferred_opening_hours(spark: SparkSession, base: str) -> DataFrame:
    return opening_hours.inferred_opening_hours(load_store_tables(spark, base))


def store_schedule_summary(spark: SparkSession, base: str) -> DataFrame:
    return schedule_ops.store_schedule_summary(read_hours(spark, base))


def schedule_interval_union(spark: SparkSession, base: str) -> DataFrame:
    return schedule_ops.schedule_interval_union(read_hours(spark, base))


def overlapping_shift_pairs(spark: SparkSession, base: str) -> DataFrame:
    return schedule_ops.overlapping_shift_pairs(read_hours(spark, base))


# --- validation ----------------------------------------------------------------

def _written(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a new folder and return what it holds."""
    path = new_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def dedupe_polls(spark: SparkSession, base: str) -> DataFrame:
    """The clean polls table, partitioned by UTC date."""
    path = new_folder(spark, "clean-polls")
    clean = polls_ops.dedupe_polls(read_polls(spark, base))
    by_date = clean.withColumn("poll_date", F.to_date("timestamp_utc"))
    # One group of tasks per date keeps the number of files down; a hint, so that large dates stay split.
    by_date.hint("rebalance", "poll_date").write.partitionBy("poll_date").parquet(path)
    return spark.read.schema(clean.schema).parquet(path).select(*clean.columns)


def compact_poll_history(spark: SparkSession, base: str) -> DataFrame:
    """The compacted history, written as a table of its own."""
    return _written(compaction.compact_poll_history(load_store_tables(spark, base), COMPACT_BEFORE), "compact-polls")


def validate_polls(spark: SparkSession, base: str) -> DataFrame:
    return _written(polls_ops.validate_polls(read_polls(spark, base)), "rejected-polls")


def validate_store_hours(spark: SparkSession, base: str) -> DataFrame:
    return _written(schedule_ops.validate_store_hours(read_hours(spark, base)), "rejected-hours")


def validate_store_zones(spark: SparkSession, base: str) -> DataFrame:
    return _written(zones_ops.validate_store_zones(read_zones(spark, base)), "rejected-zones")


# --- poll feed -------------------------------------------------------------------

def status_changes(spark: SparkSession, base: str) -> DataFrame:
    return feed.status_changes(read_polls(spark, base))


def outage_episodes(spark: SparkSession, base: str) -> DataFrame:
    return feed.outage_episodes(read_polls(spark, base))


def longest_outage_per_store(spark: SparkSession, base: str) -> DataFrame:
    return feed.longest_outage_per_store(read_polls(spark, base))


def store_status_at(spark: SparkSession, base: str) -> DataFrame:
    return feed.store_status_at(read_polls(spark, base))


def fleet_availability_by_hour(spark: SparkSession, base: str) -> DataFrame:
    return feed.fleet_availability_by_hour(read_polls(spark, base))


def peak_concurrent_outages(spark: SparkSession, base: str) -> DataFrame:
    return outages.peak_concurrent_outages(read_polls(spark, base))


def poll_gap_stats(spark: SparkSession, base: str) -> DataFrame:
    return feed.poll_gap_stats(read_polls(spark, base))


def approx_poll_gap_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return feed.approx_poll_gap_quantiles(read_polls(spark, base))


def stale_stores(spark: SparkSession, base: str) -> DataFrame:
    return feed.stale_stores(read_polls(spark, base))


def late_poll_arrivals(spark: SparkSession, base: str) -> DataFrame:
    return feed.late_poll_arrivals(read_polls(spark, base))


def poll_quality_summary(spark: SparkSession, base: str) -> DataFrame:
    return feed.poll_quality_summary(read_polls(spark, base))


def conflicting_same_instant_polls(spark: SparkSession, base: str) -> DataFrame:
    return feed.conflicting_same_instant_polls(read_polls(spark, base))


def approx_distinct_stores_per_day(spark: SparkSession, base: str) -> DataFrame:
    return feed.approx_distinct_stores_per_day(read_polls(spark, base))


def distinct_stores_any_range(spark: SparkSession, base: str) -> DataFrame:
    """Polls and different stores in every range of the autumn's dates, from stored daily summaries."""
    root = new_folder(spark, "daily-stores")
    daily_stores.summarise_dates(read_polls(spark, base, "store_polls_autumn"), root)
    dates = [AUTUMN[0] + timedelta(days=n) for n in range((AUTUMN[1] - AUTUMN[0]).days + 1)]
    return daily_stores.distinct_stores(spark, root, [(first, last) for first in dates for last in dates if first <= last])


def approx_late_arrival_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return feed.approx_late_arrival_quantiles(read_polls(spark, base))


# --- forecast ----------------------------------------------------------------------

def store_outage_forecast(spark: SparkSession, base: str) -> DataFrame:
    from shiftwatch.plans.forecast import store_outage_forecast as forecast

    return forecast(load_store_tables(spark, base))


def report_export(spark: SparkSession, base: str) -> DataFrame:
    """The flagship report as delivered to users: whole minutes (hour) or hours (day, week)."""
    return report_store.format_report(report.uptime_report(load_store_tables(spark, base), DOCUMENTED))


def report_export_as_coded(spark: SparkSession, base: str) -> DataFrame:
    """The as-coded report as older consumers get it: whole units under their labels."""
    return report_store.format_report_as_coded(report.uptime_report(load_store_tables(spark, base), AS_CODED))
