"""Time ranges for filtering payments."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Period:
    """Half-open time range ``[start, end)``. ``None`` means unbounded, and a date means midnight.

    Like payment timestamps, both bounds are wall-clock times without a time zone.
    """

    start: date | None = None
    end: date | None = None

    def __post_init__(self) -> None:
        if any(bound and bound.tzinfo for bound in self._bounds):
            raise ValueError(
                "the bounds of a period are wall-clock times, without a time zone"
            )

    def holds(self) -> Column:
        """Return a predicate matching payments whose ``txn_time`` is within the period."""
        comparisons = zip((">=", "<"), self._bounds, strict=True)
        predicates = [
            f"txn_time {op} TIMESTAMP_NTZ '{bound}'"
            for op, bound in comparisons
            if bound
        ]
        return expr(" AND ".join(predicates) or "true")

    def touches(self, year: int, month: int) -> bool:
        """Return whether the period overlaps the given calendar month."""
        start, end = self._bounds
        if start and end and start >= end:
            return False
        inclusive_end = end and end - timedelta.resolution
        starts_later = start and (start.year, start.month) > (year, month)
        ends_earlier = inclusive_end and (inclusive_end.year, inclusive_end.month) < (
            year,
            month,
        )
        return not starts_later and not ends_earlier

    def covers(self, year: int, month: int) -> bool:
        """Return whether the period fully contains the given calendar month."""
        start, end = self._bounds
        truncated_at_start = start and Period(end=start).touches(year, month)
        truncated_at_end = end and Period(start=end).touches(year, month)
        return not truncated_at_start and not truncated_at_end

    @property
    def _bounds(self) -> list[datetime | None]:
        return [
            datetime.combine(bound, time()) if type(bound) is date else bound
            for bound in (self.start, self.end)
        ]


ALL_TIME = Period()


def build_period_function_sql(payments_table: str, columns: Sequence[str]) -> str:
    """Build the SQL after ``CREATE FUNCTION`` for the table function ``txns_between(since, until)``.

    The function filters ``payments_table`` like a ``Period``, with NULL meaning unbounded. Spark
    inlines the call, so the ``month`` bounds become constants that prune all other months' files.
    """
    return f"""txns_between(since TIMESTAMP_NTZ, until TIMESTAMP_NTZ) RETURNS TABLE RETURN
        SELECT {", ".join(columns)} FROM {payments_table}
        WHERE (since IS NULL OR txn_time >= since AND month >= trunc(CAST(since AS DATE), 'month'))
          AND (until IS NULL OR txn_time < until AND CAST(month AS TIMESTAMP_NTZ) < until)
          AND (since < until) IS NOT FALSE"""
