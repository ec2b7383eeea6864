"""Stored histories: a stop costs only unfinished parts, and replacing a part touches no other."""
from datetime import date

import pytest

from shiftwatch.plans import backfill
from tests.builders import tables

POLLS = [(1, f"2024-03-0{d} 18:{m}:00", s) for d in (4, 5, 7) for m, s in (("10", "active"), ("40", "inactive"))]


def all_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_restart_goes_on_where_a_stopped_run_ended(spark, tmp_path, monkeypatch):
    t, root = tables(spark, POLLS), str(tmp_path)
    monkeypatch.setattr(backfill, "DATES_AT_ONCE", 1)
    compute, asked = backfill.daily_report_backfill, []

    def stops_at_third(tables, options, within):
        asked.append(within[1].date())
        if len(asked) == 3:
            raise RuntimeError("stopped")
        return compute(tables, options, within)

    monkeypatch.setattr(backfill, "daily_report_backfill", stops_at_third)
    with pytest.raises(RuntimeError, match="stopped"):
        backfill.store_daily_reports(t, root)
    stored = backfill.store_daily_reports(t, root)
    assert asked == [date(2024, 3, 5), date(2024, 3, 6), date(2024, 3, 8), date(2024, 3, 8)]
    assert all_rows(stored) == all_rows(compute(t))


def test_replacing_a_date_leaves_the_others(spark, tmp_path):
    root = str(tmp_path)
    before = all_rows(backfill.store_daily_reports(tables(spark, POLLS), root))
    changed = tables(spark, [(store, at, "active") for store, at, _ in POLLS])
    assert all_rows(backfill.store_daily_reports(changed, root)) == before
    after = all_rows(backfill.store_daily_reports(changed, root, replace=[date(2024, 3, 6)]))
    assert [a[0] for a, b in zip(after, before, strict=True) if a != b] == [date(2024, 3, 6)]


def test_hours_are_stored_once(spark, tmp_path):
    t = tables(spark, POLLS)
    first, again = (all_rows(backfill.store_last_hours(t, str(tmp_path))) for _ in range(2))
    assert first == again == all_rows(backfill.last_hour_backfill(t))
