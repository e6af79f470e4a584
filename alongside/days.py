"""UTC date ranges that select the days a job processes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from alongside.functions.times import DAY, EPOCH, utc_day


@dataclass(frozen=True)
class DateRange:
    """Dates from `first` to `last` inclusive, optionally restricted to those in `only`. Unbounded by default."""

    first: date = date.min
    last: date = date.max
    only: frozenset[date] | None = None

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the first day {self.first} is after the last day {self.last}"
            )

    @classmethod
    def single(cls, day: date) -> DateRange:
        return cls(day, day)

    @classmethod
    def of(cls, days: Iterable[date]) -> DateRange:
        """Build a range containing exactly the given days. `days` must not be empty."""
        unique_days = frozenset(days)
        first, last = min(unique_days), max(unique_days)
        return cls(
            first,
            last,
            None if len(unique_days) == (last - first).days + 1 else unique_days,
        )

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last and (
            self.only is None or day in self.only
        )

    def __iter__(self) -> Iterator[date]:
        all_days = (
            self.first + timedelta(offset)
            for offset in range((self.last - self.first).days + 1)
        )
        return (day for day in all_days if day in self)

    def hold(self, timestamp_col: str) -> Column:
        """Build a filter for timestamps in this range. Bounds use the raw column to allow predicate pushdown."""
        predicate = F.col(timestamp_col).isNotNull()
        if self.first > date.min:
            predicate &= F.col(timestamp_col) >= F.timestamp_micros(
                F.lit((self.first - EPOCH).days * DAY)
            )
        if self.last < date.max:
            predicate &= F.col(timestamp_col) < F.timestamp_micros(
                F.lit(((self.last - EPOCH).days + 1) * DAY)
            )
        if self.only is not None:
            predicate &= utc_day(timestamp_col).isin(sorted(self.only))
        return predicate

    def touch(self, month: str) -> bool:
        """Return whether this range overlaps the given 'yyyy-MM' month."""
        if self.only is not None:
            return any(day.isoformat().startswith(month) for day in self.only)
        return self.first.isoformat()[:7] <= month <= self.last.isoformat()[:7]

    def describe(self) -> dict:
        """Return the range as a JSON-serializable dict for run metadata."""
        metadata = {"first": self.first.isoformat(), "last": self.last.isoformat()}
        if self.only is not None:
            metadata["only"] = sorted(day.isoformat() for day in self.only)
        return metadata


ALL_TIME = DateRange()
