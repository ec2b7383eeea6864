"""Shared constants and the two report presets.

Times of day and durations are carried as microseconds in ``long`` columns so
that every comparison and sum stays an integer operation inside whole-stage
codegen.
"""
from __future__ import annotations

from dataclasses import dataclass, replace

HOUR_US = 3_600_000_000
DAY_US = 86_400_000_000

# Zone used for a store with no usable time-zone row.
DEFAULT_ZONE = "America/Chicago"

# The only status values a poll may carry, compared exactly (case and blanks matter).
VALID_STATUSES = ("active", "inactive")

# Width of the time slices that cut one shift into bounded window groups: a
# group holds at most 10 seconds of one store's polls, and a shift has at most
# 8,640 slices, whatever the poll volume.
SHIFT_SLICE_US = 10_000_000

# Width of the slices that cut one store's whole poll history: a group holds
# at most one minute of one store's polls; a store has 1,440 slices per day
# of history.
HISTORY_SLICE_US = 60_000_000

# Greatest distance between a UTC instant and its wall-clock time in any zone,
# rounded up generously; used to turn a local-time range into a UTC range that
# the Parquet scan can prune on.
MAX_ZONE_OFFSET_US = 2 * DAY_US


@dataclass(frozen=True)
class ReportOptions:
    """How the uptime computation reads polls, zones and opening hours.

    ``documented`` (the default) follows the service's stated rules.
    ``as_coded`` reproduces what the original report statement computes.

    Attributes:
        name: preset name.
        local_to_utc: False converts UTC polls to store wall-clock time; True
            reads ``timestamp_utc`` as store wall-clock time and converts it to UTC.
        unscheduled_open: a store without valid hours rows is open all day
            (True) or has no shifts at all (False).
        hour_from_midnight: the last-hour range starts at ``D - 1 hour``
            (True) instead of ``H - 1 hour``.
        split_overnight: a row whose end is before its start is split at
            midnight (True), or kept with swapped matching bounds and negative
            length (False).
        default_zone: zone of a store without a usable zone row.
        slice_us: width of the time slices that split one shift or one store
            history into bounded window groups (see ``operators.sequence``).
    """

    name: str
    local_to_utc: bool
    unscheduled_open: bool
    hour_from_midnight: bool
    split_overnight: bool
    default_zone: str = DEFAULT_ZONE
    slice_us: int = SHIFT_SLICE_US

    def with_(self, **changes) -> "ReportOptions":
        return replace(self, **changes)


DOCUMENTED = ReportOptions(
    name="documented",
    local_to_utc=False,
    unscheduled_open=True,
    hour_from_midnight=False,
    split_overnight=True,
)

AS_CODED = ReportOptions(
    name="as_coded",
    local_to_utc=True,
    unscheduled_open=False,
    hour_from_midnight=True,
    split_overnight=False,
)

PRESETS = {"documented": DOCUMENTED, "as_coded": AS_CODED}
