"""The trading calendar: the reporting date range and its date IDs in the star schema."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, date_add, datediff, lit, trunc, when


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range. Date IDs are day offsets from ``first_day``, so no lookup join is needed."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.first_day > self.last_day:
            raise ValueError(
                f"The calendar starts on {self.first_day}, after its last day {self.last_day}"
            )

    @property
    def n_days(self) -> int:
        """The number of days in the range, including both endpoints."""
        return (self.last_day - self.first_day).days + 1

    def month_ends(self) -> list[date]:
        """Return the month-end dates in the range."""
        days = (self.first_day + timedelta(offset) for offset in range(self.n_days))
        return [day for day in days if (day + timedelta(1)).day == 1]

    def covers(self, date_col: str) -> Column:
        """Return whether ``date_col`` is in the range. Supports Parquet predicate pushdown."""
        return col(date_col).between(self.first_day, self.last_day)

    def id_of(self, date_col: str) -> Column:
        """Convert ``date_col`` to a date ID, or null if it is out of range."""
        return when(
            self.covers(date_col), datediff(date_col, lit(self.first_day)).cast("long")
        )

    def day_of(self, date_id_col: str) -> Column:
        """Convert ``date_id_col`` back to a date."""
        return date_add(lit(self.first_day), col(date_id_col).cast("int"))


TRADING_YEAR = Calendar(date(2016, 1, 1), date(2016, 12, 31))


def month_start(date_col: str) -> Column:
    """Truncate ``date_col`` to the first day of its month, aliased as ``month_start``."""
    return trunc(date_col, "month").alias("month_start")


def week_start(date_col: str) -> Column:
    """Truncate ``date_col`` to the Monday of its week, aliased as ``week_start``."""
    return trunc(date_col, "week").alias("week_start")
