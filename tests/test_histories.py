"""Compacted polls, many ranges, change points, stored summaries and counts of stores on small made-up polls."""
import random
from datetime import date, datetime, timedelta
from itertools import combinations

import pytest

from builders import tables
from shiftwatch.plans.change_points import best_periods
from shiftwatch.plans.compaction import compact_poll_history
from shiftwatch.plans.history import history_shift_totals
from shiftwatch.plans.ranges import range_uptime_by_kind
from shiftwatch.plans.report import range_uptime, uptime_report_for
from shiftwatch.plans.restatements import report_restatements
from shiftwatch.sources import daily_stores

START = datetime(2024, 10, 30)  # clocks go back on 2024-11-03


@pytest.fixture(scope="module")
def some(spark):
    rng = random.Random(1)
    polls = [(rng.randrange(1, 5), str(START + timedelta(minutes=rng.randrange(8 * 1440))), rng.choice(["active", "active", "inactive"])) for _ in range(900)]
    hours = [(1, d, "09:00:00", "17:00:00") for d in range(7)] + [(1, 6, "00:30:00", "03:00:00"), (2, 3, "20:00:00", "04:00:00"), (2, 3, "22:00:00", "23:00:00")]
    found = tables(spark, polls, [(3, "Asia/Kathmandu")], hours)
    return found._replace(polls=found.polls.unionByName(found.polls.where("poll_id < 50")))


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_compaction_keeps_all_totals_and_happens_once(spark, some, tmp_path):
    compact_poll_history(some, date(2024, 11, 5)).write.parquet(f"{tmp_path}/polls")
    less = some._replace(polls=spark.read.parquet(f"{tmp_path}/polls"))
    assert less.polls.count() < 0.9 * some.polls.select("poll_id").distinct().count()
    assert rows(history_shift_totals(less).drop("polls")) == rows(history_shift_totals(some).drop("polls"))
    anchor = datetime(2024, 11, 6, 12)
    assert rows(uptime_report_for(less, anchor, report_id="r")) == rows(uptime_report_for(some, anchor, report_id="r"))
    assert rows(compact_poll_history(less, date(2024, 11, 5))) == rows(less.polls)


def test_each_of_many_ranges_equals_a_report_of_its_own(some):
    at = lambda day, hour=0, minute=0: datetime(2024, 11, day, hour, minute)
    wanted = [("week", at(1), at(6)), ("day", at(3), at(4)), ("day", at(3, 10), at(4, 13, 30)), ("hour", at(3, 1), at(3, 2)), ("hour", at(3), at(5)), ("day", at(5), at(5))]
    found = rows(range_uptime_by_kind(some, [*wanted, wanted[0]]))
    assert found == sorted(((kind, s, e, *r) for kind, s, e in wanted for r in range_uptime(some, s, e, capped=kind == "hour").collect()), key=str)
    assert range_uptime_by_kind(some, []).count() == 0
    with pytest.raises(ValueError):
        range_uptime_by_kind(some, [("month", at(1), at(2))])


def test_nothing_is_restated_once_all_polls_are_known(some):
    assert report_restatements(some, datetime(2024, 11, 6), datetime(2024, 12, 1)).count() == 0
    known = report_restatements(some, datetime(2024, 11, 6), datetime(2024, 11, 2)).collect()
    assert known and all(r.published != r.restated for r in known)


def test_best_periods_equal_trying_every_cut():
    rng = random.Random(2)

    def cost(levels):
        return sum(abs(x - sorted(levels)[(len(levels) - 1) // 2]) for x in levels)

    for _ in range(400):
        levels = [rng.choice((0, 300, 500, 1000)) for _ in range(rng.randrange(1, 9))]
        penalty = rng.choice((0, 200, 1000))
        cuts = [(0, *inner, len(levels)) for n in range(len(levels)) for inner in combinations(range(1, len(levels)), n)]
        best = min(cuts, key=lambda c: (sum(cost(levels[a:b]) + penalty for a, b in zip(c, c[1:])), len(c), c))
        assert [(s, e) for s, e, _ in best_periods(levels, penalty)] == list(zip(best, best[1:]))


def test_stores_in_any_range_of_dates(spark, some, tmp_path):
    dates = [date(2024, 10, 28) + timedelta(days=n) for n in range(14)]
    wanted = [(a, b) for a in dates for b in dates]
    daily_stores.summarise_dates(some.polls.where("timestamp_utc < '2024-11-02'"), str(tmp_path))
    before = spark.read.json(f"{tmp_path}/finished").count()
    daily_stores.summarise_dates(some.polls.where("timestamp_utc < '2024-11-02' or timestamp_utc >= '2024-11-03'"), str(tmp_path))
    assert spark.read.json(f"{tmp_path}/finished").count() == before + 4  # older dates keep their summaries
    polls = {(r.poll_id, r.store_id, r.timestamp_utc.date()) for r in some.polls.collect() if r.timestamp_utc.date() != date(2024, 11, 2)}
    expected = {(a, b): (sum(a <= d <= b for _, _, d in polls), len({s for _, s, d in polls if a <= d <= b})) for a, b in wanted if a <= b}
    assert {(r[0], r[1]): (r[2], r[3]) for r in daily_stores.distinct_stores(spark, str(tmp_path), wanted).collect()} == expected
