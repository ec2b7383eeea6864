"""Whole-history uptime: matched polls, the status timeline, shift, day, week
and hour totals, trends and spikes.

All of these rest on one computation: valid polls localized to their store's
zone, matched to the store's opening shifts and interpolated into status
segments. None applies a range filter or a cap.
"""
from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwatch.config import DAY_US, DOCUMENTED, ReportOptions
from shiftwatch.operators.localize import localize, store_profile
from shiftwatch.operators.matching import SHIFT_KEY, match_shifts
from shiftwatch.operators.polls import dedupe_polls, valid_polls
from shiftwatch.operators.schedule import weekly_intervals
from shiftwatch.operators.segments import SEGMENT_COLUMNS, hourly_totals, observed_shift_totals, status_segments
from shiftwatch.operators.sequence import ordered_neighbours
from shiftwatch.operators.zones import store_zone_names
from shiftwatch.plans.report import localized_valid_polls, restrict_to_local_range
from shiftwatch.sources.tables import StoreTables

MATCHED_COLUMNS = ["poll_id", "store_id", "status", "local_date", "local_time_us", "shift_start_us", "shift_end_us"]


def matched_polls(
    tables: StoreTables, options: ReportOptions = DOCUMENTED, dedupe: bool = False, distinct_intervals: bool = True
) -> DataFrame:
    """Valid polls joined to every shift that contains them (copies kept unless ``dedupe``)."""
    polls = dedupe_polls(tables.polls) if dedupe else valid_polls(tables.polls)
    localized = localize(polls, store_profile(tables.zones, tables.hours), options)
    return match_shifts(localized, tables.hours, options, distinct_intervals=distinct_intervals)


def polls_in_business_hours(tables: StoreTables, options: ReportOptions = DOCUMENTED) -> DataFrame:
    """One row per (clean poll, interval of its store and weekday containing it)."""
    return matched_polls(tables, options, dedupe=True).select(*MATCHED_COLUMNS)


def shift_status_segments(tables: StoreTables, options: ReportOptions = DOCUMENTED) -> DataFrame:
    """The status timeline of every observed shift: one segment per (shift, poll)."""
    return status_segments(matched_polls(tables, options), options.slice_us).select(*SEGMENT_COLUMNS)


def history_shift_totals(tables: StoreTables, options: ReportOptions = DOCUMENTED) -> DataFrame:
    """Uptime and downtime of every observed shift of the whole history."""
    return observed_shift_totals(matched_polls(tables, options, distinct_intervals=False), options.slice_us).select(
        *SHIFT_KEY, "polls", "uptime_us", "downtime_us"
    )


def daily_from_shifts(totals: DataFrame) -> DataFrame:
    return totals.groupBy("store_id", "local_date").agg(
        F.count(F.lit(1)).alias("shifts"),
        F.sum("uptime_us").cast("long").alias("uptime_us"),
        F.sum("downtime_us").cast("long").alias("downtime_us"),
    )


def daily_uptime_by_store(tables: StoreTables, options: ReportOptions = DOCUMENTED) -> DataFrame:
    """Per (store_id, local_date): observed shifts and their summed uptime and downtime."""
    return daily_from_shifts(history_shift_totals(tables, options))


def weekly_uptime_by_store(tables: StoreTables, options: ReportOptions = DOCUMENTED) -> DataFrame:
    """Per store and local calendar week (starting Monday): days, uptime and downtime."""
    daily = daily_uptime_by_store(tables, options)
    return (
        daily.withColumn("week_start", F.date_sub(F.col("local_date"), F.weekday("local_date")))
        .groupBy("store_id", "week_start")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.sum("uptime_us").cast("long").alias("uptime_us"),
            F.sum("downtime_us").cast("long").alias("downtime_us"),
        )
    )


def hourly_uptime_series(tables: StoreTables, options: ReportOptions = DOCUMENTED) -> DataFrame:
    """Per store, local date and clock hour: active and inactive segment time clipped to the hour."""
    return hourly_totals(matched_polls(tables, options, distinct_intervals=False), options.slice_us)


def store_uptime_sla_history(tables: StoreTables, target: float = 0.95, options: ReportOptions = DOCUMENTED) -> DataFrame:
    """Per store and measured week: whether uptime missed ``target``, and the share of weeks so far that did.

    The window spans one store's weeks. A later week never changes an earlier row.
    """
    total = F.col("uptime_us") + F.col("downtime_us")
    weeks = weekly_uptime_by_store(tables, options).where(total > 0).withColumn("ratio", F.col("uptime_us") / total)
    so_far = Window.partitionBy("store_id").orderBy("week_start")
    below = F.col("ratio") < target
    return weeks.select(
        "store_id", "week_start", "ratio", below.alias("below_target"),
        F.count(F.lit(1)).over(so_far).alias("weeks"), F.count_if(below).over(so_far).alias("weeks_below"),
    ).withColumn("share_below", F.col("weeks_below") / F.col("weeks"))


def uptime_evidence(tables: StoreTables, options: ReportOptions = DOCUMENTED) -> DataFrame:
    """Per store and local date: opening time that polls prove up or down, and time that is only assumed.

    Time between two polls is proven when both say the same. Between polls that
    differ, before a shift's first poll and after its last it is assumed.
    """
    matched = matched_polls(tables, options, distinct_intervals=False).select(*SHIFT_KEY, "poll_id", "status", "local_time_us")
    seq = ordered_neighbours(
        matched, keys=SHIFT_KEY, order=["local_time_us", "poll_id"], slice_col=F.floor(F.col("local_time_us") / options.slice_us),
        payload=["local_time_us", "status"], prev=False, next=True, dedupe_on=["poll_id"],
    )
    stretch = F.when(F.col("status") == F.col("next_status"), F.col("next_local_time_us") - F.col("local_time_us"))
    proven = lambda status: F.coalesce(F.sum(F.when(F.col("status") == status, stretch)), F.lit(0))
    shifts = seq.groupBy(*SHIFT_KEY).agg(proven("active").alias("up"), proven("inactive").alias("down"))
    length = F.col("shift_end_us") - F.col("shift_start_us")
    return shifts.groupBy("store_id", "local_date").agg(
        F.sum("up").alias("proven_up_us"), F.sum("down").alias("proven_down_us"), F.sum(length - F.col("up") - F.col("down")).alias("assumed_us")
    )


def uptime_trend_by_store(tables: StoreTables, options: ReportOptions = DOCUMENTED) -> DataFrame:
    """Daily uptime ratio per store with the mean ratio of its trailing seven local dates.

    The window spans one store's daily rows, a group bounded by the length of
    the history, not by poll volume.
    """
    daily = daily_uptime_by_store(tables, options)
    total = F.col("uptime_us") + F.col("downtime_us")
    ratio = F.when(total != 0, F.col("uptime_us") / total)
    day_no = F.datediff(F.col("local_date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("store_id").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select("store_id", "local_date", ratio.alias("ratio")).withColumn(
        "trailing_7d_ratio", F.avg("ratio").over(w)
    )


def downtime_spike_days(tables: StoreTables, options: ReportOptions = DOCUMENTED) -> DataFrame:
    """Daily rows whose downtime exceeds the store's median by more than three median absolute deviations."""
    daily = daily_uptime_by_store(tables, options).select("store_id", "local_date", "downtime_us")
    med = daily.groupBy("store_id").agg(F.median("downtime_us").alias("median_us"))
    with_med = daily.join(med, "store_id")
    mad = with_med.groupBy("store_id").agg(F.median(F.abs(F.col("downtime_us") - F.col("median_us"))).alias("mad_us"))
    return (
        with_med.join(mad, "store_id")
        .where((F.col("mad_us") > 0) & (F.col("downtime_us") > F.col("median_us") + 3 * F.col("mad_us")))
        .select("store_id", "local_date", "downtime_us", F.col("median_us").cast("double"), F.col("mad_us").cast("double"))
    )


def scheduled_shifts(
    tables: StoreTables, first: date, last: date, options: ReportOptions = DOCUMENTED
) -> DataFrame:
    """Every shift of every store with a valid poll, on each local date from ``first`` to ``last``.

    Dates come from ``sequence`` on each store row (no cross join); a store
    without valid hours rows has the single shift ``[0, 24:00)`` per date.
    """
    profile = store_profile(tables.zones, tables.hours)
    stores = (
        valid_polls(tables.polls).select("store_id").distinct()
        .join(profile.select("store_id", "has_hours"), "store_id", "left")
        .select("store_id", F.coalesce("has_hours", F.lit(False)).alias("has_hours"))
    )
    days = stores.withColumn(
        "local_date", F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
    ).withColumn("day", F.weekday("local_date"))
    iv = weekly_intervals(tables.hours, options.split_overnight)
    # Never broadcast: the schedule is many times as large in memory as in its files.
    listed = days.where("has_hours").join(iv.hint("merge"), ["store_id", "day"])
    default = days.where(~F.col("has_hours") & F.lit(options.unscheduled_open)).select(
        "store_id", "local_date", F.lit(0).cast("long").alias("shift_start_us"), F.lit(DAY_US).alias("shift_end_us")
    )
    return listed.select(*SHIFT_KEY).unionByName(default)


def observed_shift_keys(tables: StoreTables, first: date, last: date, options: ReportOptions = DOCUMENTED) -> DataFrame:
    """The shifts on local dates from ``first`` to ``last`` that hold a poll; polls of other dates aren't read."""
    start, end = (datetime.combine(day, time()) for day in (first, last + timedelta(days=1)))
    polls = restrict_to_local_range(localized_valid_polls(tables, options), start, end)
    return match_shifts(polls, tables.hours, options).select(*SHIFT_KEY).distinct()


def unobserved_shifts(
    tables: StoreTables, first: date = date(2024, 2, 29), last: date = date(2024, 3, 15),
    options: ReportOptions = DOCUMENTED,
) -> DataFrame:
    """Scheduled shifts without any poll, which reports count as neither up nor down."""
    return scheduled_shifts(tables, first, last, options).join(
        observed_shift_keys(tables, first, last, options), SHIFT_KEY, "left_anti"
    )


def observed_shift_share(
    tables: StoreTables, first: date = date(2024, 2, 29), last: date = date(2024, 3, 15),
    options: ReportOptions = DOCUMENTED,
) -> DataFrame:
    """Per polled store: scheduled shifts, observed shifts and their share."""
    sched = scheduled_shifts(tables, first, last, options)
    seen = observed_shift_keys(tables, first, last, options).withColumn("_seen", F.lit(1))
    per_store = sched.join(seen, SHIFT_KEY, "left").groupBy("store_id").agg(
        F.count(F.lit(1)).alias("scheduled_shifts"), F.count("_seen").alias("observed_shifts")
    )
    stores = valid_polls(tables.polls).select("store_id").distinct()
    return stores.join(per_store, "store_id", "left").select(
        "store_id",
        F.coalesce("scheduled_shifts", F.lit(0)).cast("long").alias("scheduled_shifts"),
        F.coalesce("observed_shifts", F.lit(0)).cast("long").alias("observed_shifts"),
        F.when(F.col("scheduled_shifts") > 0, F.col("observed_shifts") / F.col("scheduled_shifts")).alias("share"),
    )


def store_metadata_coverage(tables: StoreTables) -> DataFrame:
    """For every polled store: known zone names, effective zone, valid hours rows, open-all-week flag."""
    from shiftwatch.config import DEFAULT_ZONE
    from shiftwatch.operators.schedule import hours_rejection_reason

    stores = tables.polls.select("store_id").distinct()
    zones = store_zone_names(tables.zones)
    ok = hours_rejection_reason()
    usable = tables.hours.select("store_id", "day", "start_time_local", "end_time_local").distinct().where(
        ok.isNull() | (ok == "overnight")
    )
    rows = usable.groupBy("store_id").agg(F.count(F.lit(1)).alias("hours_rows"))
    return (
        stores.join(zones, "store_id", "left")
        .join(rows, "store_id", "left")
        .select(
            "store_id",
            F.coalesce("zone_names", F.lit(0)).cast("long").alias("zone_names"),
            F.coalesce("timezone_str", F.lit(DEFAULT_ZONE)).alias("effective_zone"),
            F.coalesce("hours_rows", F.lit(0)).cast("long").alias("hours_rows"),
            F.coalesce(F.col("hours_rows"), F.lit(0)).__eq__(0).alias("open_all_week"),
        )
    )


def orphan_store_metadata(tables: StoreTables) -> DataFrame:
    """Stores with zone or hours rows that never sent a poll."""
    z = tables.zones.select("store_id").distinct().withColumn("in_zones", F.lit(True))
    h = tables.hours.select("store_id").distinct().withColumn("in_hours", F.lit(True))
    meta = z.join(h, "store_id", "full")
    return meta.join(tables.polls.select("store_id").distinct(), "store_id", "left_anti").select(
        "store_id",
        F.coalesce("in_zones", F.lit(False)).alias("in_zones"),
        F.coalesce("in_hours", F.lit(False)).alias("in_hours"),
    )
