"""The trading span the analyses cover, and selections within it."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class TradingSpan:
    """An inclusive range of sale dates.

    Sales outside the span (for example receipts stamped 2000-01-01 by a
    till whose clock was reset) are not sales lines of any analysis.
    """

    start: dt.date
    end: dt.date

    def __post_init__(self):
        if self.start > self.end:
            raise ValueError(f"span starts after it ends: {self.start} > {self.end}")

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1


@dataclass(frozen=True)
class Selection:
    """What a reader chose in a dashboard's slicers: inclusive dates and trimmed region names; None leaves a choice open."""

    start: dt.date | None = None
    end: dt.date | None = None
    regions: tuple[str, ...] | None = None


# The chain's trading span: November 2025 to May 2026, both months whole.
DEFAULT_SPAN = TradingSpan(dt.date(2025, 11, 1), dt.date(2026, 5, 31))
