"""Exact money arithmetic.

Amounts are stored as doubles and interpreted as their printed decimal values. A *total* is a struct
that preserves this decimal, at scale 18, across any number of aggregations, so results do not
depend on partitioning. It is cast to double only after rounding, which is always to 2 decimal
places with ties away from zero (HALF_UP).

Values of 1e19 or more overflow the decimal type. Such amounts are unrealistic but valid and must
not fail a job, so a total also holds a double (``rough``) as a fallback for when its decimal
(``exact``) is null.
"""

from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_if,
    lit,
    nullif,
    shiftright,
    sign,
    struct,
    try_sum,
    when,
    zeroifnull,
)

# One digit below Spark's maximum precision, so that subtraction does not reduce the scale.
_DECIMAL = "decimal(37,18)"
TOTAL_TYPE = f"struct<exact: {_DECIMAL}, rough: double>"
# At this magnitude a double cannot represent hundredths, and counting them risks 64-bit overflow.
_INTEGER_QUOTIENT_THRESHOLD = 1e16


def _make_total(exact: Column, approx: Column) -> Column:
    return struct(
        exact.try_cast(_DECIMAL).alias("exact"), approx.cast("double").alias("rough")
    )


def as_total(amount: Column) -> Column:
    """Wrap a numeric value in a total struct."""
    return _make_total(amount, amount)


def negate_total(total: Column) -> Column:
    """Negate a total."""
    return _make_total(-total["exact"], -total["rough"])


def total_sum(
    totals: Column, where: Column | None = None, over: WindowSpec | None = None
) -> Column:
    """Sum ``totals`` over the rows matching ``where``; 0 if no rows match."""

    def aggregate(agg_fn, field_name: str) -> Column:
        result = agg_fn(
            totals[field_name] if where is None else when(where, totals[field_name])
        )
        return result.over(over) if over else result

    n_values = aggregate(F.count, "rough")
    n_exact = aggregate(F.count, "exact")
    exact = when(n_values == 0, 0).when(
        n_exact == n_values, aggregate(try_sum, "exact")
    )
    return _make_total(exact, zeroifnull(aggregate(F.sum, "rough")))


def money_sum(column: str, where: Column | None = None) -> Column:
    """Sum an amount column into a total over the rows matching ``where``; 0 if no rows match."""
    return total_sum(as_total(col(column)), where)


def net_sum(where: Column | None = None) -> Column:
    """Return the sum of amounts minus discounts, as a total."""
    amounts = money_sum("amount", where)
    discounts = money_sum("discount", where)
    return _make_total(
        amounts["exact"] - discounts["exact"], amounts["rough"] - discounts["rough"]
    )


def total_to_double(total: Column) -> Column:
    """Convert a total to the nearest double."""
    return coalesce(total["exact"].cast("double"), total["rough"])


def round_total(total: Column) -> Column:
    """Round a total to 2 decimal places and return it as a double."""
    return coalesce(
        F.round(total["exact"], 2).cast("double"), F.round(total["rough"], 2)
    )


def rounded_mean(total: Column, count: Column, times: int = 1) -> Column:
    """Return ``total / count * times``, rounded; null unless ``count > 0``.

    ``times`` must be a power of ten. Decimal division can reduce the scale to six, and rounding
    that result again would turn 0.0049996 into 0.01. Integer division into half-hundredths avoids
    this double rounding.
    """
    divisor = count.try_cast("decimal(29,10)") * lit(Decimal("0.005") / times)
    half_hundredths = call_function(
        "div", F.abs(total["exact"]), nullif(divisor, lit(0))
    )
    hundredths = sign(total["exact"]).cast("int") * shiftright(half_hundredths + 1, 1)
    approx = total["rough"] / count * times
    exact = when(
        F.abs(approx) < _INTEGER_QUOTIENT_THRESHOLD,
        (hundredths * Decimal("0.01")).cast("double"),
    )
    return when(count > 0, coalesce(exact, F.round(approx, 2)))


def rounded_ratio(numerator: Column, denominator: Column, times: int = 1) -> Column:
    """Apply ``rounded_mean`` to a numeric column instead of a total."""
    return rounded_mean(as_total(numerator), denominator, times)


def percentage(part: Column, whole: Column) -> Column:
    """Return ``part`` as a rounded percentage of ``whole``; null if ``whole`` is 0."""
    return rounded_ratio(part, whole, times=100)


def percentage_change(current: Column, previous: Column) -> Column:
    """Return the exact difference ``current - previous`` as a rounded percentage of the latter."""
    change = _make_total(
        current.try_cast(_DECIMAL) - previous.try_cast(_DECIMAL), current - previous
    )
    return rounded_mean(change, previous, times=100)


def percentage_of_rows(condition: Column) -> Column:
    """Return an aggregate for the rounded percentage of rows matching ``condition``."""
    return percentage(count_if(condition), F.count("*"))
