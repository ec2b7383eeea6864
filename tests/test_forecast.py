"""The outage forecast learns from polled hours only and beats simple guesses on later ones."""
from datetime import date

from pyspark.sql import functions as F

from shiftwatch.plans.forecast import hourly_states, store_outage_forecast, transition_model
from shiftwatch.sources.tables import load_store_tables
from tests.builders import tables

CUTOFF = date(2024, 3, 11)


def test_steps_join_polled_business_hours(spark):
    # Open on Mondays 9:30 to 11:00 and on Tuesdays from 9:00 to 10:00; 2024-03-04 was a Monday.
    hours = [(1, 0, "09:30:00", "11:00:00"), (1, 1, "09:00:00", "10:00:00")]
    polls = [
        *((1, f"2024-03-{at}:00", status) for at, status in (
            ("04 09:40", "active"), ("04 10:10", "active"), ("04 10:20", "inactive"), ("04 12:00", "active"),
            ("05 09:10", "active"), ("11 10:10", "inactive"), ("12 09:10", "inactive"),
        )),
        (2, "2024-03-10 23:50:00", "active"), (2, "2024-03-11 00:10:00", "inactive"), (2, "2024-03-11 02:10:00", "active"),
    ]
    states = hourly_states(tables(spark, polls, [(1, "UTC"), (2, "UTC")], hours)).orderBy("store_id", "hour_ts").collect()
    # No step leads over the unpolled hour of the second Monday, nor over one of the store that never closes.
    assert [(r.store_id, f"{r.hour_ts:%d %H}", r.down, r.next_down) for r in states] == [
        (1, "04 09", False, True), (1, "04 10", True, False), (1, "05 09", False, None), (1, "11 10", True, True), (1, "12 09", True, None),
        (2, "10 23", False, True), (2, "11 00", True, None), (2, "11 02", False, None),
    ]


def test_forecast_beats_simple_guesses_on_later_hours(spark, data_dir):
    t = load_store_tables(spark, f"{data_dir}/sf0.01")
    model = transition_model(hourly_states(t, before=CUTOFF))
    later = hourly_states(t).where(
        (F.col("hour_ts") >= F.lit(CUTOFF).cast("timestamp_ntz")) & F.col("next_down").isNotNull()
    )
    train = hourly_states(t, before=CUTOFF).where(F.col("next_down").isNotNull())
    base = train.agg(F.avg(F.col("next_down").cast("double"))).first()[0]
    scored = later.join(model, "store_id").select(
        F.col("next_down").cast("double").alias("y"),
        F.col("down").cast("double").alias("last"),
        F.when(F.col("down"), F.col("p_down_down")).otherwise(F.col("p_up_down")).alias("p"),
    )
    r = scored.agg(
        F.avg((F.col("p") - F.col("y")) ** 2).alias("model"),
        F.avg((F.lit(base) - F.col("y")) ** 2).alias("base"),
        F.avg((F.col("last") - F.col("y")) ** 2).alias("last"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert r.n > 1000
    assert r.model < r.base, r
    assert r.model < r.last, r


def test_forecast_shape(spark, data_dir):
    t = load_store_tables(spark, f"{data_dir}/sf0.001")
    rows = store_outage_forecast(t).collect()
    assert rows
    assert all(0.0 <= r.p_inactive_next_hour <= 1.0 for r in rows)
    assert len({r.store_id for r in rows}) == len(rows)
