"""Time buckets and arithmetic for wall-clock timestamps.

Several built-ins, such as ``date_format``, ``date_trunc`` and ``timestampdiff``, convert through
the session time zone and shift timestamps that fall in a daylight-saving gap. These helpers do not.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor

from payrel.functions.measures import as_column

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
HOURS = range(24)
HOURS_PER_BLOCK = 3

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_WEEKDAY_NAMES = ", ".join(f"'{name}'" for name in WEEKDAYS)

# Time buckets derived from ``txn_time``, available by name to any breakdown.
TIME_BUCKETS = {
    "hour": "hour(txn_time)",
    "hour_block": f"hour(txn_time) - hour(txn_time) % {HOURS_PER_BLOCK}",
    "hour_start": (
        "CAST(CAST(txn_time AS DATE) AS TIMESTAMP_NTZ) + INTERVAL 1 HOUR * hour(txn_time)"
    ),
    "weekday": f"elt(weekday(CAST(txn_time AS DATE)) + 1, {_WEEKDAY_NAMES})",
    "day": "CAST(txn_time AS DATE)",
    "month": "trunc(CAST(txn_time AS DATE), 'month')",
}


def bucket(name: str) -> Column:
    """Return the ``TIME_BUCKETS`` expression for ``name``, aliased to that name."""
    return expr(f"{TIME_BUCKETS[name]} AS {name}")


def buckets(*names: str) -> dict[str, Column]:
    """Return the named ``TIME_BUCKETS`` expressions as a mapping for ``withColumns``."""
    return {name: expr(TIME_BUCKETS[name]) for name in names}


def weekday_order(weekday: str = "weekday") -> Column:
    """Return a sort key that orders weekdays from Mon to Sun."""
    return expr(f"array_position(array({_WEEKDAY_NAMES}), {weekday})")


def seconds_interval(seconds: int) -> Column:
    """Return an interval of the given number of seconds."""
    return expr(f"INTERVAL {seconds} SECOND")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, rounded toward negative infinity."""
    return floor((as_column(end) - as_column(start)).cast("decimal(18,6)")).cast(
        "bigint"
    )


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a wall-clock timestamp to whole seconds since 1970-01-01."""
    return seconds_between(expr(_EPOCH), timestamp)


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert seconds since 1970-01-01 to a wall-clock timestamp, inverting ``epoch_seconds``."""
    return expr(_EPOCH) + seconds_interval(1) * as_column(seconds)
