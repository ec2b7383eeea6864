"""What late polls changed in a report that was already published."""
from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwatch.config import DOCUMENTED, ReportOptions
from shiftwatch.plans.report import REPORT_COLUMNS, localized_valid_polls, polls_of_report, report_figures, report_ranges
from shiftwatch.sources.tables import StoreTables

MEASURES = REPORT_COLUMNS[2:]


def report_restatements(tables: StoreTables, anchor: datetime, known_until: datetime, options: ReportOptions = DOCUMENTED) -> DataFrame:
    """(store_id, measure, published, restated): figures of the report for ``anchor`` that late polls changed.

    ``published`` is the figure from the polls received by ``known_until`` (UTC),
    ``restated`` the one from all polls. Both come from one scan and one shuffle
    of the polls: a poll known in time counts in both versions, a late one in the second.
    """
    ranges = report_ranges(anchor, options)
    polls = polls_of_report(localized_valid_polls(tables, options), ranges)
    in_time = F.when(F.col("received_at") <= F.lit(known_until), F.lit("published"))
    versions = polls.withColumn("version", F.explode(F.array_compact(F.array(in_time, F.lit("restated")))))
    figures = report_figures(versions, tables.hours, ranges, options, ["version"])
    of = lambda version, measure: F.max(F.when(F.col("version") == version, F.col(measure)))
    both = [F.struct(F.lit(m).alias("measure"), of("published", m).alias("published"), of("restated", m).alias("restated")) for m in MEASURES]
    rows = figures.groupBy("store_id").agg(F.array(*both).alias("figures")).select("store_id", F.inline("figures"))
    return rows.where(~F.col("published").eqNullSafe(F.col("restated")))
