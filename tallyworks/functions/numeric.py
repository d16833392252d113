"""Ratios that handle division by zero, and monetary arithmetic without implicit rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide

from tallyworks.functions.columns import ColumnOrName, as_column

MONEY_TOTAL_TYPE = "decimal(22,2)"


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a double is finite. Spark orders NaN above infinity, so NaN also returns false."""
    number = as_column(value)
    return (number > float("-inf")) & (number < float("inf"))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is zero."""
    return ratio(as_column(part).cast("double") * 100, total)


def percent_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percentage change from `previous` to `current`, or null if `previous` is zero."""
    return percent(as_column(current) - as_column(previous), previous)


def money_total(amount: ColumnOrName) -> Column:
    """Aggregate two-decimal amounts into an exact sum, or zero if there are no non-null values."""
    return or_zero(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def money_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient of two-decimal amounts as a double, or null if the denominator is zero.

    Both operands are scaled to whole cents first. Division is then the only rounding step, so equivalent
    fractions produce the same double and compare equal in rankings and threshold checks.
    """
    return ratio(as_column(numerator) * 100, as_column(denominator) * 100)


def money_percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Compute `percent` for two-decimal amounts with the same precision as `money_ratio`."""
    return money_ratio(as_column(part) * 100, total)


def decimal_mean(value: ColumnOrName) -> Column:
    """Aggregate a two-decimal column into its mean as a double. Spark's `avg` would round to six decimal places."""
    return money_ratio(F.sum(value), count(value))
