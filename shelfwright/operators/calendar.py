"""Calendar of the feed dates in an archive."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FeedCalendar:
    """Feed dates in ascending order, numbered from 1, so that gaps between feeds do not matter.

    There is at most one feed per day regardless of data volume, so the dates are inlined in the query plan as literals.
    """

    dates: tuple[date, ...]

    @classmethod
    def of(cls, history: DataFrame) -> FeedCalendar:
        """Build a calendar from the distinct values of ``feed_date``."""
        return cls(
            tuple(
                sorted(
                    row["feed_date"]
                    for row in history.select("feed_date").distinct().collect()
                )
            )
        )

    @classmethod
    def parse(cls, iso_dates: list[str]) -> FeedCalendar:
        """Parse the ISO date strings produced by :meth:`as_text`."""
        return cls(tuple(map(date.fromisoformat, iso_dates)))

    def as_text(self) -> list[str]:
        """Return the dates as ISO strings, as stored in version metadata."""
        return [day.isoformat() for day in self.dates]

    def __len__(self) -> int:
        return len(self.dates)

    def __or__(self, other: FeedCalendar) -> FeedCalendar:
        return FeedCalendar(tuple(sorted({*self.dates, *other.dates})))

    def __sub__(self, other: FeedCalendar) -> FeedCalendar:
        return FeedCalendar(tuple(sorted({*self.dates} - {*other.dates})))

    def in_groups_of(self, size: int) -> list[FeedCalendar]:
        """Split the calendar into consecutive batches of at most ``size`` feeds."""
        return [FeedCalendar(dates) for dates in batched(self.dates, size)]

    @property
    def sql(self) -> str:
        """The dates as a SQL array expression."""
        return f"cast(array({', '.join(map(repr, self.as_text()))}) as array<date>)"

    def holds_feed(self) -> Column:
        """Return a predicate that is true when ``feed_date`` is in this calendar."""
        return F.col("feed_date").isin(*self.dates)

    def feed_no(self) -> Column:
        """Return the 1-based position of ``feed_date`` in this calendar."""
        return F.expr(f"int(array_position({self.sql}, feed_date))")

    def date_of(self, feed_no: str) -> Column:
        """Return the feed date for the SQL expression ``feed_no``, or null if it is out of range."""
        return F.expr(f"get({self.sql}, int({feed_no}) - 1)")

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of ``feed_no`` and ``feed_date`` with one row per feed."""
        return spark.sql(
            f"select pos + 1 as feed_no, col as feed_date from posexplode({self.sql})"
        )
