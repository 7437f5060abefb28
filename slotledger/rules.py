"""Business constants and user-configurable run options."""

from dataclasses import dataclass
from datetime import date
from enum import StrEnum

# Channel names: the prefix shared by all mobile channels, and the mobile sub-channel marker.
MOBILE_CHANNEL = "无线端"
MOBILE_SUBCHANNEL = "无线端-"
# Inventory type assigned to traffic that was delivered without a booking.
RESIDUAL = "余量"

# Missed placements are backfilled from this date onward.
FILL_START_DATE = date(2018, 1, 1)
# Projects with this id or higher take their costs only from adjustments and the current schedule.
RESET_MIN_PROJECT_ID = 1000
# Status codes of active projects, and stop marks that mean "not stopped" (case-insensitive).
ACTIVE_STATUSES = (1, 1.4, 1.5, 1.9, 2)
UNSET_STOP_MARKS = ("", "0", "false")


class OverlapPolicy(StrEnum):
    """How to handle a feed that starts on or before the last date in history."""

    KEEP = "keep"
    REPLACE = "replace"
    CANCEL = "cancel"


class GapPolicy(StrEnum):
    """How to handle missing days between history and a feed."""

    CONTINUE = "continue"
    CANCEL = "cancel"


@dataclass(frozen=True)
class RunOptions:
    """Options for a daily run. Policies may be strings; unknown values raise ``ValueError``.

    Attributes:
        on_overlap: Keep the stored days, replace them, or cancel the run.
        on_gap: Continue despite missing days, or cancel the run.
        strict: Fail on an unparseable estimate instead of reporting it and treating it as null.
        fill_from: First date for which missed placements are backfilled.
        reset_from: Minimum project id whose stored costs are reset before restatement.
        active_statuses: Status codes of the projects included in the report.
        schedule_columns: Extra schedule columns, such as the slot name, to add to the extract.
    """

    on_overlap: OverlapPolicy | str = OverlapPolicy.CANCEL
    on_gap: GapPolicy | str = GapPolicy.CANCEL
    strict: bool = False
    fill_from: date = FILL_START_DATE
    reset_from: int = RESET_MIN_PROJECT_ID
    active_statuses: tuple[float, ...] = ACTIVE_STATUSES
    schedule_columns: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        object.__setattr__(self, "on_overlap", OverlapPolicy(self.on_overlap))
        object.__setattr__(self, "on_gap", GapPolicy(self.on_gap))
