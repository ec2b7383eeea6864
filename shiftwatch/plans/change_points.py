"""When a store's uptime changed for good: its days cut into periods of steady uptime."""
from __future__ import annotations

from bisect import insort

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwatch.config import DOCUMENTED, ReportOptions
from shiftwatch.plans.history import daily_uptime_by_store
from shiftwatch.sources.tables import StoreTables

PERIODS_SCHEMA = "store_id long, first_date date, last_date date, days long, median_level long"


def best_periods(levels: list[int], period_cost: int) -> list[tuple[int, int, int]]:
    """(start, end, median) of the cheapest cut of ``levels`` into periods, end excluded.

    A period costs the distances of its levels from their median, plus ``period_cost``.
    Ties go to fewer periods, then to the earliest starts. From the last day back,
    the best cut of the days from each on is the best first period with the best cut of what follows it.
    """
    cuts = [(0, 0, len(levels), 0)]  # cost, periods, end of the first period, its median; for no days
    for start in range(len(levels) - 1, -1, -1):
        ordered, distance, best = [], 0, None
        for end in range(start + 1, len(levels) + 1):
            # Every level adds its distance from the old median; with an even number of levels that is any value between the middle two.
            if ordered:
                low, high = ordered[(len(ordered) - 1) // 2], ordered[len(ordered) // 2]
                distance += max(low - levels[end - 1], levels[end - 1] - high, 0)
            insort(ordered, levels[end - 1])
            cost, periods, *_ = cuts[len(levels) - end]
            cut = (distance + period_cost + cost, periods + 1, end, ordered[(len(ordered) - 1) // 2])
            best = cut if best is None or cut < best else best
        cuts.append(best)
    found, start = [], 0
    while start < len(levels):
        _, _, end, median = cuts[len(levels) - start]
        found.append((start, end, median))
        start = end
    return found


def uptime_change_points(tables: StoreTables, period_cost: int = 1000, options: ReportOptions = DOCUMENTED) -> DataFrame:
    """(store_id, first_date, last_date, days, median_level): periods of steady daily uptime of each store.

    A day's level is its uptime in thousandths, rounded down; days without opening
    time are skipped. A group holds one store's days, however many polls they had.
    """
    total = F.col("uptime_us") + F.col("downtime_us")
    days = daily_uptime_by_store(tables, options).where(total > 0)
    days = days.select("store_id", "local_date", F.call_function("div", 1000 * F.col("uptime_us"), total).alias("level"))

    def cut(store: pd.DataFrame) -> pd.DataFrame:
        store = store.sort_values("local_date")
        dates, periods = store["local_date"].tolist(), best_periods(store["level"].tolist(), period_cost)
        rows = [(store["store_id"].iloc[0], dates[start], dates[end - 1], end - start, median) for start, end, median in periods]
        return pd.DataFrame(rows, columns=["store_id", "first_date", "last_date", "days", "median_level"])

    return days.groupBy("store_id").applyInPandas(cut, PERIODS_SCHEMA)
