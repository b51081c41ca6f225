"""Predicates and measures on typed sales records, shared across reports."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col

from salesmart.functions.money import money_sum, percentage_of_rows
from salesmart.functions.periods import period_index, sale_month_index

# Inclusive bounds for a plausible sale date.
PLAUSIBLE_DATE_RANGE = (date(2020, 1, 1), date(2030, 12, 31))


def is_completed() -> Column:
    """Match completed sales, the only ones that count as revenue."""
    return col("status") == "completed"


def is_cancelled() -> Column:
    """Match cancelled sales. Refunded sales are not included."""
    return col("status") == "cancelled"


def is_late_arriving() -> Column:
    """Match sales dated outside their source file's reporting month."""
    return sale_month_index() != period_index()


def is_implausibly_dated() -> Column:
    """Match sales dated outside ``PLAUSIBLE_DATE_RANGE``, which suggests a mistyped year."""
    return ~col("sale_date").between(*PLAUSIBLE_DATE_RANGE)


def completed_revenue() -> Column:
    """Return an aggregate for the exact total of completed sale amounts, before discounts."""
    return money_sum("amount", is_completed())


def cancelled_percentage() -> Column:
    """Return an aggregate for the rounded percentage of cancelled sales."""
    return percentage_of_rows(is_cancelled())
