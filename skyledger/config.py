"""Shared job settings: the date window and the valid ranges for readings."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DateWindow:
    """An inclusive range of calendar dates."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the window starts on {self.start}, after its end on {self.end}"
            )

    def contains(self, column: str) -> Column:
        """Return true where the date in `column` is within the window."""
        return F.col(column).between(self._literal(self.start), self._literal(self.end))

    def months(self) -> Column:
        """Return an array with the first day of each month that overlaps the window."""
        first_month = self._literal(self.start.replace(day=1))
        return F.sequence(
            first_month, self._literal(self.end), F.expr("interval 1 month")
        )

    def month_starts(self) -> set[date]:
        """Return the same dates as `months` as a Python set, for partition pruning."""
        first, last = (12 * day.year + day.month - 1 for day in (self.start, self.end))
        return {
            date(month // 12, month % 12 + 1, 1) for month in range(first, last + 1)
        }

    def whole_years(self) -> list[int]:
        """Return the calendar years fully contained in the window."""
        years = range(self.start.year, self.end.year + 1)
        return [
            y
            for y in years
            if self.start <= date(y, 1, 1) and date(y, 12, 31) <= self.end
        ]

    @staticmethod
    def _literal(day: date) -> Column:
        return F.lit(day.isoformat()).cast("date")


@dataclass(frozen=True)
class ValueBounds:
    """Inclusive bounds for physically plausible readings."""

    lowest_temperature_c: float = -80.0
    highest_temperature_c: float = 60.0
    least_precipitation_mm: float = 0.0


ALL_DATES = DateWindow(date.min, date.max)
DEFAULT_WINDOW = DateWindow(date(2024, 1, 1), date(2025, 12, 31))
DEFAULT_BOUNDS = ValueBounds()
DEFAULT_BASE_URL = "https://archive.example/daily"
DEFAULT_BATCH_SIZE = 100
