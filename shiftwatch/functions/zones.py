"""IANA time-zone names.

Zone validity is checked against the IANA database shipped with Python
(``zoneinfo``). The list is a bounded constant (about 600 names), so it is
inlined into the plan as an ``IN`` set rather than joined.
"""
from __future__ import annotations

import zoneinfo
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Entries of the zone database directory that are not zones a store can use.
NOT_ZONES = frozenset({"Factory", "localtime", "posixrules"})


@lru_cache(maxsize=1)
def known_zone_names() -> tuple[str, ...]:
    """Sorted names of the IANA zones, case-sensitive."""
    return tuple(sorted(zoneinfo.available_timezones() - NOT_ZONES))


def is_known_zone(c: Column) -> Column:
    """True when ``c`` exactly names an IANA zone; False for NULL."""
    return F.coalesce(c.isin(list(known_zone_names())), F.lit(False))


def convertible_zone(c: Column) -> Column:
    """The name under which Spark converts times of zone ``c``: it lacks ``ROC``, an alias of Asia/Taipei."""
    return F.when(c == "ROC", F.lit("Asia/Taipei")).otherwise(c)
