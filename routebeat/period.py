"""Date ranges for the warehouse window and report filters."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta


def _as_date(value: date | str | None, field_name: str) -> date:
    try:
        return date.fromisoformat(str(value))
    except ValueError:
        raise ValueError(
            f"The period's {field_name} must be a date such as 2025-06-01, not {value!r}"
        ) from None


def _next_month(day: date) -> date:
    return (day.replace(day=1) + timedelta(days=31)).replace(day=1)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `start` to `end`. Either bound may be an ISO date string."""

    start: date
    end: date

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", _as_date(self.start, "start"))
        object.__setattr__(self, "end", _as_date(self.end, "end"))
        if self.end < self.start:
            raise ValueError(
                f"The period ends on {self.end}, before its start on {self.start}"
            )

    @classmethod
    def optional(
        cls, start: date | str | None, end: date | str | None
    ) -> Period | None:
        """Return the period for a report filter, or None if either bound is missing."""
        return None if start is None or end is None else cls(start, end)

    @classmethod
    def required(cls, period: Period | None) -> Period:
        """Return `period`, raising `ValueError` if it is not a `Period`."""
        if not isinstance(period, cls):
            raise ValueError(
                f"A period with a start and an end is required, not {period!r}"
            )
        return period

    @property
    def n_days(self) -> int:
        return (self.end - self.start).days + 1

    def holds(self, column: str = "data") -> str:
        """Return a SQL predicate that tests whether a date column falls within the period."""
        return f"{column} BETWEEN DATE '{self.start}' AND DATE '{self.end}'"

    def narrowed_to(self, other: Period | None) -> Period:
        """Return the intersection with `other`, or this period unchanged if `other` is None or doesn't overlap."""
        if other is None or other.end < self.start or self.end < other.start:
            return self
        return Period(max(self.start, other.start), min(self.end, other.end))

    def months(self) -> list[Period]:
        """Split the period at calendar month boundaries."""
        months, start = [], self.start
        while start <= self.end:
            months.append(
                Period(start, min(self.end, _next_month(start) - timedelta(days=1)))
            )
            start = _next_month(start)
        return months

    def rolled(self) -> Period:
        """Return the period rolled forward: its first calendar month dropped and the month after its last added."""
        return Period(
            _next_month(self.start),
            _next_month(_next_month(self.end)) - timedelta(days=1),
        )


DEFAULT_WINDOW = Period(date(2025, 6, 1), date(2026, 5, 31))
