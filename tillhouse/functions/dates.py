"""The company calendar and week arithmetic. Nothing here depends on the session's time zone."""

from calendar import FRIDAY
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    datediff,
    expr,
    floor,
    weekday,
    when,
)

FIRST_MONDAY = date(1970, 1, 5)


@dataclass(frozen=True)
class Calendar:
    """The warehouse's reporting date range and fiscal year start month."""

    start: date = date(2020, 1, 1)
    end: date = date(2030, 12, 31)
    end_inclusive: bool = False
    fiscal_start_month: int = 2

    def __post_init__(self) -> None:
        if self.last_day < self.start:
            raise ValueError(
                f"The calendar from {self.start} to {self.end} has no days."
            )
        if not 1 <= self.fiscal_start_month <= 12:
            raise ValueError(f"{self.fiscal_start_month} is not a month.")

    @property
    def last_day(self) -> date:
        """The last date included in the calendar."""
        return self.end if self.end_inclusive else self.end - timedelta(days=1)

    def covers(self, date_col: str) -> Column:
        """Return whether the date falls within the calendar's range."""
        return col(date_col).between(
            date_literal(self.start), date_literal(self.last_day)
        )

    def date_key(self, date_col: str) -> Column:
        """Return the date dimension key, or null if out of range. The calendar has no gaps, so no join is needed."""
        return when(self.covers(date_col), col(date_col))

    def fiscal_year(self, date_col: str) -> Column:
        """Return the fiscal year, labeled by the calendar year in which it starts."""
        return F.year(self._fiscal_date(date_col))

    def fiscal_month(self, date_col: str) -> Column:
        """Return the month of the fiscal year (1-12)."""
        return F.month(self._fiscal_date(date_col))

    def _fiscal_date(self, date_col: str) -> Column:
        return add_months(date_col, 1 - self.fiscal_start_month)


COMPANY_CALENDAR = Calendar()


def date_literal(day: date) -> Column:
    """Return a DATE literal."""
    return expr(f"DATE '{day.isoformat()}'")


def time_literal(time: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal."""
    return expr(f"TIMESTAMP_NTZ '{time.isoformat()}'")


def is_weekend(date_col: str) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return weekday(date_col) >= 5


def week_number(date_col: str) -> Column:
    """Return a sequential Monday-to-Sunday week index that does not reset at year boundaries."""
    return floor(datediff(date_col, date_literal(FIRST_MONDAY)) / 7).cast("int")


def week_start(week_col: str) -> Column:
    """Return the Monday of a week indexed by `week_number`."""
    return date_add(date_literal(FIRST_MONDAY), col(week_col) * 7)


def last_week_end(day: date) -> date:
    """Return the end date of the latest sales week: the Friday on or before `day`."""
    return day - timedelta(days=(day.weekday() - FRIDAY) % 7)


def quarter_starts(start_date: date, end_date: date) -> list[date]:
    """Return all quarter start dates between `start_date` and `end_date`, inclusive."""
    days = (
        date(year, month, 1)
        for year in range(start_date.year, end_date.year + 1)
        for month in (1, 4, 7, 10)
    )
    return [day for day in days if start_date <= day <= end_date]
