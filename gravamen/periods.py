"""Date ranges made up of complete calendar months."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date


def shift_month(day: date, months: int) -> date:
    """Shift ``day`` by ``months`` and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class CompleteMonths:
    """The last ``count`` complete calendar months before ``run_date``."""

    run_date: date
    count: int = 12

    def __post_init__(self) -> None:
        if self.count < 1:
            raise ValueError("a period needs at least one month")

    @property
    def start(self) -> date:
        """The start date of the period (inclusive)."""
        return shift_month(self.run_date, -self.count)

    @property
    def end(self) -> date:
        """The end date of the period (exclusive)."""
        return shift_month(self.run_date, 0)

    @property
    def month_starts(self) -> list[date]:
        return [shift_month(self.start, offset) for offset in range(self.count)]
