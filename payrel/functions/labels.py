"""Locale-independent formatting of display labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    format_number,
    lit,
    lpad,
    replace,
    substring,
    when,
)

from payrel.functions.measures import as_column

LAKH = 1e5
CRORE = 1e7


def device_label() -> Column:
    """Concatenate ``device_type`` and ``os_version`` with a space, skipping nulls."""
    return expr(
        "IF(device_type IS NULL AND os_version IS NULL, NULL,"
        " concat_ws(' ', device_type, os_version))"
    )


def hour_label(hour: Column | str = "hour") -> Column:
    """Format an hour as '00' to '23'."""
    return lpad(as_column(hour).cast("string"), 2, "0")


def month_label(month: Column | str = "month") -> Column:
    """Format a date as year and month, e.g. '2025-03'."""
    return substring(as_column(month).cast("string"), 1, 7)


def count_label(count: Column | str) -> Column:
    """Format a count with thousands separators, e.g. '1,234,567'."""
    return format_number(count, 0)


def percent_label(value: Column | str) -> Column:
    """Format a percentage to one decimal place, e.g. '12.3%'."""
    return concat(_format_fixed_point(as_column(value).cast("double"), 1), lit("%"))


def rupee_label(amount: Column | str) -> Column:
    """Format an amount as '₹1.23 Cr', '₹1.23 L' or '₹12,345'.

    The unit is chosen before rounding.
    """
    rupees = as_column(amount).cast("double")
    formatted = (
        when(
            rupees >= CRORE, concat(_format_fixed_point(rupees / CRORE, 2), lit(" Cr"))
        )
        .when(rupees >= LAKH, concat(_format_fixed_point(rupees / LAKH, 2), lit(" L")))
        .otherwise(format_number(rupees, 0))
    )
    return concat(lit("₹"), formatted)


def _format_fixed_point(value: Column, places: int) -> Column:
    # format_number rounds a double's exact binary value, ties to even; format_string does not.
    return replace(format_number(value, places), lit(","))
