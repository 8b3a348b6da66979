"""Date spine for cumulative and time-based metrics."""

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EARLIEST_DAY = date(2000, 1, 1)
LATEST_DAY = date(2029, 12, 31)
YEARS_BACK = 10
YEARS_AHEAD = 1


@dataclass(frozen=True)
class Spine:
    """A contiguous, inclusive date range. It is empty if ``last_day`` is before ``first_day``."""

    first_day: date
    last_day: date

    @classmethod
    def around(cls, run_date: date) -> "Spine":
        """Create a spine covering ten years before ``run_date`` and one year from it, clamped to 2000-2029."""
        return cls(
            max(_add_years(run_date, -YEARS_BACK), EARLIEST_DAY),
            min(_add_years(run_date, YEARS_AHEAD) - timedelta(days=1), LATEST_DAY),
        )

    def __len__(self) -> int:
        return max((self.last_day - self.first_day).days + 1, 0)

    def season_dates(self) -> list[date]:
        """Return 1 January of every year that overlaps the spine."""
        return (
            [
                date(year, 1, 1)
                for year in range(self.first_day.year, self.last_day.year + 1)
            ]
            if self
            else []
        )

    def days(self, spark: SparkSession) -> DataFrame:
        """Return one row per day in a ``date_day`` column (at most about 4,000 rows)."""
        offsets = spark.range(len(self), numPartitions=1)
        return offsets.select(
            F.date_add(F.lit(self.first_day), F.col("id").cast("int")).alias("date_day")
        )


def _add_years(base_date: date, years: int) -> date:
    year = base_date.year + years
    return date(
        year, base_date.month, min(base_date.day, monthrange(year, base_date.month)[1])
    )
