"""Default business dates and date ranges for jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the range starts on {self.first}, after its end on {self.last}"
            )

    def __str__(self) -> str:
        return f"{self.first}/{self.last}"

    @classmethod
    def parse(cls, text: str) -> DateRange:
        """Parse a range from its string representation, e.g. '2010-01-01/2025-12-31'."""
        start, end = text.split("/")
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    @classmethod
    def of_years(cls, start_year: int, end_year: int) -> DateRange:
        """Return the range covering the calendar years ``start_year`` to ``end_year``, inclusive."""
        return cls(date(start_year, 1, 1), date(end_year, 12, 31))

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1


CALENDAR = DateRange(date(2010, 1, 1), date(2025, 12, 31))
"""The warehouse's reporting date range. Source rows dated outside it are not loaded."""

RUN_DATE = date(2025, 8, 31)
"""The as-of date of the current source tables."""

BASELINE_DATE = date(2024, 12, 31)
"""The date of the last source snapshot, from which incremental jobs start."""

LAST_FULL_YEAR = 2024
"""The most recent complete year, used to backtest models."""
