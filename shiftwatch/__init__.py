"""shiftwatch: business-hours availability analytics on Spark.

From irregular ``active``/``inactive`` status polls, each store's time zone and
its weekly opening hours, the library localizes polls, matches them to opening
shifts, interpolates the status between polls and reports uptime and downtime
per store, shift, day, week or hour. Every operator is a function from
DataFrames to a DataFrame built on Spark's own functions.
"""
from shiftwatch.config import AS_CODED, DOCUMENTED, ReportOptions

__all__ = ["AS_CODED", "DOCUMENTED", "ReportOptions"]
