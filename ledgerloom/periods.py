"""Inclusive date ranges."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ONE_DAY = timedelta(days=1)
PERIOD_COLUMNS = ("from_date", "to_date")


@dataclass(frozen=True)
class Period:
    """The date range from `start` to `end`, inclusive."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"period ends on {self.end}, before its start on {self.start}"
            )

    @classmethod
    def day(cls, day: date) -> Period:
        return cls(day, day)

    @classmethod
    def reported_on(cls, report_date: date) -> Period:
        """Return the month ending the day before `report_date`, e.g. January for 1 February.

        It starts on the same day of the previous month, clamped to that month's last day.
        """
        previous_month_end = report_date.replace(day=1) - ONE_DAY
        start = previous_month_end.replace(
            day=min(report_date.day, previous_month_end.day)
        )
        return cls(start, report_date - ONE_DAY)

    @property
    def eve(self) -> date:
        """The day before the period. Its closing balances are the period's opening balances."""
        return self.start - ONE_DAY

    def days(self) -> list[date]:
        return [
            self.start + ONE_DAY * n for n in range((self.end - self.start).days + 1)
        ]

    def months(self) -> list[Period]:
        """Split the period at calendar month boundaries."""
        months = (
            list(days) for _, days in groupby(self.days(), key=lambda day: day.month)
        )
        return [Period(days[0], days[-1]) for days in months]

    def report_dates(self) -> list[date]:
        """Return the report date for each of the period's months: the day after it ends."""
        return [month.end + ONE_DAY for month in self.months()]

    def chunks(self, length: int) -> list[Period]:
        """Split the period into chunks of `length` days; the last may be shorter."""
        if length < 1:
            raise ValueError(f"a chunk needs at least one day, not {length}")
        return [
            Period(start, min(start + ONE_DAY * (length - 1), self.end))
            for start in self.days()[::length]
        ]

    def contains(self, date_col: str) -> Column:
        return F.col(date_col).between(self.start, self.end)


def collect_distinct_days(df: DataFrame, date_col: str) -> list[date]:
    """Collect the sorted distinct dates in a column. The result is bounded at any row count."""
    return sorted(df.agg(F.collect_set(date_col)).first()[0])


def get_month_starts(days: Iterable[date]) -> list[date]:
    """Return the first day of each distinct month in `days`, sorted."""
    return sorted({day.replace(day=1) for day in days})


def explode_days(days: Iterable[date]) -> Column:
    """Return a generator expression that emits one row per date in `days`."""
    date_literals = ", ".join(f"'{day}'" for day in days)
    return F.explode(F.expr(f"CAST(array({date_literals}) AS array<date>)"))


def explode_periods(periods: Iterable[Period]) -> Column:
    """Return a generator expression that emits one (`from_date`, `to_date`) row per period."""
    bounds = (
        f"(DATE '{p.start}' AS from_date, DATE '{p.end}' AS to_date)" for p in periods
    )
    return F.inline(F.array(*map(F.expr, bounds)))
