"""Views over the uptime report: fleet rollups, rankings, SLA breaches,
quantiles, week-over-week change and the difference between presets."""
from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwatch.config import AS_CODED, DEFAULT_ZONE, DOCUMENTED, ReportOptions
from shiftwatch.operators.matching import match_shifts
from shiftwatch.operators.segments import observed_shift_totals
from shiftwatch.operators.zones import store_zone_names
from shiftwatch.plans.history import daily_uptime_by_store
from shiftwatch.plans.report import (
    REPORT_COLUMNS,
    localized_valid_polls,
    restrict_to_local_range,
    uptime_report,
)
from shiftwatch.sources.tables import StoreTables

MEASURES = REPORT_COLUMNS[2:]


def ratio(up: str, down: str):
    """up / (up + down) when both are present and the sum is positive, else NULL."""
    total = F.col(up) + F.col(down)
    return F.when(F.col(up).isNotNull() & F.col(down).isNotNull() & (total > 0), F.col(up) / total)


def with_effective_zone(df: DataFrame, zones: DataFrame) -> DataFrame:
    named = store_zone_names(zones).select("store_id", "timezone_str")
    return df.join(named, "store_id", "left").withColumn(
        "timezone_str", F.coalesce("timezone_str", F.lit(DEFAULT_ZONE))
    )


def uptime_by_zone(tables: StoreTables, report: DataFrame | None = None) -> DataFrame:
    """Report rows rolled up by the effective zone of each store."""
    report = report if report is not None else uptime_report(tables)
    r = with_effective_zone(report, tables.zones)

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    return r.groupBy("timezone_str").agg(
        F.count(F.lit(1)).alias("stores"),
        F.count(F.when(F.col("uptime_last_week").isNotNull() & F.col("downtime_last_week").isNotNull(), 1)).alias(
            "week_stores"
        ),
        total("uptime_last_week").alias("uptime_week_us"),
        total("downtime_last_week").alias("downtime_week_us"),
        total("uptime_last_day").alias("uptime_day_us"),
        total("downtime_last_day").alias("downtime_day_us"),
    )


def week_ratios(report: DataFrame) -> DataFrame:
    return report.withColumn("week_ratio", ratio("uptime_last_week", "downtime_last_week")).where(
        F.col("week_ratio").isNotNull()
    )


def lowest_uptime_stores(tables: StoreTables, n: int = 100, report: DataFrame | None = None) -> DataFrame:
    """The ``n`` stores with the lowest last-week uptime share (ties by store id).

    ``orderBy().limit()`` plans a per-partition top-n followed by one merge of
    at most ``n`` rows per partition.
    """
    report = report if report is not None else uptime_report(tables)
    top = week_ratios(report).orderBy("week_ratio", "store_id").limit(n)
    w = Window.orderBy("week_ratio", "store_id")
    return top.select(
        F.row_number().over(w).alias("rank"), "store_id", "week_ratio", "uptime_last_week", "downtime_last_week"
    )


def sla_breach_stores(tables: StoreTables, target: float = 0.95, report: DataFrame | None = None) -> DataFrame:
    """Stores whose last-week uptime share is below ``target``, with their last-day share."""
    report = report if report is not None else uptime_report(tables)
    return week_ratios(report).where(F.col("week_ratio") < target).select(
        "store_id", "week_ratio", ratio("uptime_last_day", "downtime_last_day").alias("day_ratio")
    )


def approx_fleet_uptime_quantiles(
    tables: StoreTables, qs=(0.1, 0.5, 0.9, 0.99), accuracy: int = 10_000, report: DataFrame | None = None
) -> DataFrame:
    """Approximate quantiles of the stores' last-week uptime share, with the exact store count."""
    report = report if report is not None else uptime_report(tables)
    agg = week_ratios(report).agg(
        F.count(F.lit(1)).alias("stores"), F.percentile_approx("week_ratio", list(qs), accuracy).alias("v")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("ratio"))
    return agg.where(F.col("stores") > 0).select("stores", F.inline(pairs)).select("q", "stores", "ratio")


def week_over_week_uptime_change(
    tables: StoreTables, anchor_date: date = date(2024, 3, 15), options: ReportOptions = DOCUMENTED
) -> DataFrame:
    """Change of each store's uptime share between the week before ``anchor_date`` and the week before that.

    Both weeks come from one pass: shifts never cross local midnight, so the
    shift totals over the two weeks split cleanly by local date.
    """
    end = datetime(anchor_date.year, anchor_date.month, anchor_date.day)
    mid, start = end - timedelta(days=7), end - timedelta(days=14)
    polls = restrict_to_local_range(localized_valid_polls(tables, options), start, end)
    totals = observed_shift_totals(match_shifts(polls, tables.hours, options, distinct_intervals=False), options.slice_us)
    current = F.col("local_date") >= F.lit(mid.date())
    weeks = totals.groupBy("store_id").agg(
        F.sum(F.when(current, F.col("uptime_us"))).alias("up_c"),
        F.sum(F.when(current, F.col("downtime_us"))).alias("down_c"),
        F.sum(F.when(~current, F.col("uptime_us"))).alias("up_p"),
        F.sum(F.when(~current, F.col("downtime_us"))).alias("down_p"),
    )
    return (
        weeks.select("store_id", ratio("up_p", "down_p").alias("ratio_previous"), ratio("up_c", "down_c").alias("ratio_current"))
        .where(F.col("ratio_previous").isNotNull() & F.col("ratio_current").isNotNull())
        .withColumn("ratio_change", F.col("ratio_current") - F.col("ratio_previous"))
    )


def report_preset_diff(tables: StoreTables) -> DataFrame:
    """Figures on which the documented and the as-coded report disagree (NULL counts as a value)."""
    doc = uptime_report(tables, DOCUMENTED).select("store_id", *[F.col(m).alias(f"d_{m}") for m in MEASURES])
    cod = uptime_report(tables, AS_CODED).select("store_id", *[F.col(m).alias(f"c_{m}") for m in MEASURES])
    both = doc.join(cod, "store_id", "full")
    figures = F.array(
        *[
            F.struct(F.lit(m).alias("measure"), F.col(f"d_{m}").alias("documented"), F.col(f"c_{m}").alias("as_coded"))
            for m in MEASURES
        ]
    )
    return (
        both.select("store_id", F.inline(figures))
        .where(~F.col("documented").eqNullSafe(F.col("as_coded")))
    )


def uptime_by_weekday_zone_rollup(tables: StoreTables, options: ReportOptions = DOCUMENTED) -> DataFrame:
    """Daily totals rolled up by (zone, weekday), by zone, and overall."""
    daily = with_effective_zone(daily_uptime_by_store(tables, options), tables.zones).withColumn(
        "weekday", F.weekday("local_date")
    )
    g = daily.rollup("timezone_str", "weekday").agg(
        F.count(F.lit(1)).alias("store_days"),
        F.sum("uptime_us").cast("long").alias("uptime_us"),
        F.sum("downtime_us").cast("long").alias("downtime_us"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "zone_weekday").when(F.col("_gid") == 1, "zone").otherwise("all")
    return g.select(level.alias("level"), "timezone_str", "weekday", "store_days", "uptime_us", "downtime_us")
