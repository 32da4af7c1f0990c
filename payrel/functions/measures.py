"""Failure flags, exact percentages and exact monetary sums."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, try_divide

from payrel.schema import FAILED, SUCCESS

MONEY_TYPE = "decimal(22,2)"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``, returning expressions unchanged."""
    return col(column) if isinstance(column, str) else column


def is_failed() -> Column:
    """Return whether ``status`` is exactly FAILED. Null-safe: a null status gives false."""
    return expr(f"status <=> '{FAILED}'")


def is_success() -> Column:
    """Return whether ``status`` is exactly SUCCESS. Null-safe: a null status gives false."""
    return expr(f"status <=> '{SUCCESS}'")


def percent(numerator: str, denominator: str, places: int = 2) -> Column:
    """Compute a percentage from two SQL count expressions, or null if ``denominator`` is 0.

    Rounds half up using integer arithmetic, which handles ties that floating point would miss:
    23 of 4,000 is 0.58.
    """
    scaled_sql = f"(({numerator}) * {200 * 10**places} + ({denominator})) DIV (2 * nullif({denominator}, 0))"
    return expr(
        f"CAST({scaled_sql} * 1E-{places}BD AS DECIMAL({3 + places}, {places}))"
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def as_decimal(count: Column | str) -> Column:
    """Cast a count to decimal so that the product of two counts cannot overflow."""
    return as_column(count).cast("decimal(18,0)")


def sum_amounts(amount: str = "amount") -> Column:
    """Return the exact sum of a decimal(12,2) SQL expression, or 0 if there are no values.

    Spark sums wide decimals as heap objects, which takes more than twice as long as the rest of
    a scan. Two 64-bit sums, of whole hundreds of rupees and of the remaining paise, give the
    same result and only overflow after decimal(22,2) would.
    """
    paise_sql = f"CAST(({amount}) * 100 AS BIGINT)"
    total_sql = (
        f"sum({paise_sql} DIV 10000) * 100BD + sum({paise_sql} % 10000) * 0.01BD"
    )
    return expr(f"CAST(coalesce({total_sql}, 0) AS {MONEY_TYPE})")


def sum_failed_amounts() -> Column:
    """Return the exact sum of failed payment amounts, or 0 if none failed."""
    return sum_amounts(f"IF(status = '{FAILED}', amount, NULL)")


def sum_subtotals(subtotal: str) -> Column:
    """Return the exact sum of a monetary subtotal SQL expression, or 0 if there are no values."""
    return expr(f"CAST(coalesce(sum({subtotal}), 0) AS {MONEY_TYPE})")
