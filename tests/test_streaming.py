"""Streaming jobs on small made-up polls."""
import random
from datetime import datetime, timedelta

from shiftwatch.plans.feed import status_changes
from shiftwatch.streaming.silence import silences


def test_silences_are_found_from_the_ends_of_periods(spark):
    rng, start, limit = random.Random(4), datetime(2024, 3, 4), timedelta(hours=6)
    polls = [(rng.randrange(6), n, start + timedelta(minutes=30 * rng.randrange(400))) for n in range(240)]  # many lie exactly six hours apart
    clock = max(at for _, _, at in polls)
    expected = []
    for store in range(6):
        own = sorted((at, poll) for s, poll, at in polls if s == store)
        for (at, poll), following in zip(own, [at for at, _ in own[1:]] + [None]):
            if (following or clock) - at > limit:
                expected.append((store, poll, at, following))
    found = silences(spark.createDataFrame(polls, "store_id long, poll_id long, timestamp_utc timestamp_ntz"), clock, limit)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()  # polls are reduced, not matched with each other
