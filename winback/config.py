"""Run parameters shared by every job."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime


@dataclass(frozen=True)
class RecoveryConfig:
    """Phase boundaries, scoring date and planning limits.

    crisis_start: orders strictly before this instant are Pre-Crisis.
    crisis_end: orders strictly after this instant are Recovery; the ones in
        between (both bounds included) are Crisis.  The default is midnight at
        the start of 30 June, so the rest of that day already counts as Recovery.
    as_of: the day recency is measured to.  Fixed rather than "today" so that a
        rerun gives the same features.
    grain: 'line' aggregates customer features over order lines (an order with
        three lines counts three times); 'order' counts each order once.
    """

    crisis_start: datetime = datetime(2025, 6, 1)
    crisis_end: datetime = datetime(2025, 6, 30)
    as_of: date = date(2025, 10, 1)
    grain: str = "line"

    def __post_init__(self) -> None:
        if self.grain not in ("line", "order"):
            raise ValueError(f"grain must be 'line' or 'order', not {self.grain!r}")
        if self.crisis_end < self.crisis_start:
            raise ValueError("crisis_end is before crisis_start")


DEFAULT_CONFIG = RecoveryConfig()
