"""Physical plans keep the work inside Spark and prune the scan."""
from datetime import date, datetime

from shiftwatch.config import DOCUMENTED
from shiftwatch.plans.history import observed_shift_keys
from shiftwatch.plans.report import range_uptime, uptime_report_for
from shiftwatch.sources.tables import load_store_tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_filter_reaches_the_scan(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    t = load_store_tables(spark, f"{data_dir}/sf0.001")
    plan = plan_text(range_uptime(t, datetime(2024, 3, 4), datetime(2024, 3, 11)))
    scan = [line for line in plan.splitlines() if "store_polls" in line and "PushedFilters" in line]
    assert scan and "GreaterThanOrEqual(timestamp_utc" in scan[0] and "LessThan(timestamp_utc" in scan[0]


def test_observed_shifts_read_only_their_dates(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    tables = load_store_tables(spark, f"{data_dir}/sf0.001")
    plan = plan_text(observed_shift_keys(tables, date(2024, 3, 4), date(2024, 3, 5)))
    filters = [line for line in plan.splitlines() if "PushedFilters" in line and "timestamp_utc" in line]
    assert filters and all("GreaterThanOrEqual(timestamp_utc,2024-03-02" in line and "LessThan(timestamp_utc,2024-03-08" in line for line in filters)


def test_no_python_in_the_report(spark, data_dir):
    t = load_store_tables(spark, f"{data_dir}/sf0.001")
    plan = plan_text(uptime_report_for(t, datetime(2024, 3, 10, 12), DOCUMENTED, "r"))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_report_shuffles_the_polls_once(spark, data_dir):
    t = load_store_tables(spark, f"{data_dir}/sf0.001")
    plan = plan_text(uptime_report_for(t, datetime(2024, 3, 10, 12), DOCUMENTED, "r"))
    assert plan.count("REPARTITION_BY_COL") == 1
    assert plan.count("store_polls.parquet") == 1


def test_sequence_scans_its_input_once(spark, data_dir):
    from shiftwatch.plans.feed import status_changes
    from shiftwatch.sources.tables import read_polls

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(status_changes(read_polls(spark, f"{data_dir}/sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("store_polls.parquet") == 1
    assert "ReusedExchange" in plan


def test_building_a_range_report_starts_no_job(spark, data_dir):
    t = load_store_tables(spark, f"{data_dir}/sf0.001")
    spark.sparkContext.setJobGroup("building", "range report")
    try:
        range_uptime(t, datetime(2024, 3, 4), datetime(2024, 3, 11))
        assert list(spark.sparkContext.statusTracker().getJobIdsForGroup("building")) == []
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_orphans_compare_distinct_stores(spark, data_dir):
    from shiftwatch.plans.history import orphan_store_metadata

    plan = plan_text(orphan_store_metadata(load_store_tables(spark, f"{data_dir}/sf0.001")))
    assert plan.count("HashAggregate") >= 6  # zones, hours and polls each reduce to their stores


def test_feed_summaries_scan_the_polls_once(spark, data_dir):
    from shiftwatch.plans.feed import poll_quality_summary
    from shiftwatch.sources.tables import read_polls

    plan = plan_text(poll_quality_summary(read_polls(spark, f"{data_dir}/sf0.001")))
    assert plan.count("store_polls.parquet") == 1


def test_a_busy_store_is_split_where_its_zone_is_not_broadcast(spark, tmp_path):
    from pyspark.sql import functions as F
    from shiftwatch.operators.localize import localize, store_profile
    from shiftwatch.sources.tables import HOURS_SCHEMA

    busy = F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id") % 500).cast("long").alias("store_id")
    at = F.lit("2024-03-04 10:00:00").cast("timestamp_ntz").alias("timestamp_utc")
    spark.range(400_000).select(busy, at, F.rand(1).alias("noise")).repartition(8).write.parquet(f"{tmp_path}/polls")
    zones = spark.range(500).select(F.col("id").alias("store_id"), F.lit("UTC").alias("timezone_str"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "300k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        local = localize(spark.read.parquet(f"{tmp_path}/polls"), store_profile(zones, spark.createDataFrame([], HOURS_SCHEMA)))
        tasks = local.groupBy(F.spark_partition_id()).agg(F.count("*").alias("rows"), F.max("local_ts"), F.max("noise")).collect()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert max(r.rows for r in tasks) < 100_000  # the busy store has 200,000
