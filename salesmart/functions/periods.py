"""Calendar arithmetic on months, independent of the session time zone.

A month index counts months since January of year 0, so differences work across year boundaries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    substring,
    timestamp_seconds,
    unix_date,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400


def month_index(year: Column | int, month: Column | int) -> Column | int:
    """Compute the month index from columns or Python integers."""
    return year * 12 + month - 1


def period_index() -> Column:
    """Return the month index of the source file's reporting period."""
    return month_index(col("ref_year"), col("ref_month"))


def sale_month_index() -> Column:
    """Return the month index of ``sale_date``."""
    return month_index(F.year("sale_date"), F.month("sale_date"))


def period_columns(index: Column) -> list[Column]:
    """Split a month index into ``ref_year`` and ``ref_month`` columns."""
    return [
        floor(index / 12).cast("int").alias("ref_year"),
        (pmod(index, lit(12)) + 1).cast("int").alias("ref_month"),
    ]


def month_label(index: Column) -> Column:
    """Format a month index as yyyy-MM."""
    return format_string("%04d-%02d", *period_columns(index))


def year_month(date_col: Column) -> Column:
    """Format a date as yyyy-MM."""
    return substring(date_col.cast("string"), 1, 7)


def utc_date(ts_col: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(ts_col) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date_col: Column) -> Column:
    """Return the timestamp at the start of a date in UTC."""
    return timestamp_seconds(unix_date(date_col).cast("bigint") * SECONDS_PER_DAY)
