"""The seller, product and date dimensions."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    date_add,
    date_format,
    desc,
    initcap,
    isnull,
    lit,
    month,
    quarter,
    struct,
    trim,
    upper,
    when,
    year,
)

from salesmart.functions.parsing import parse_integer
from salesmart.operators.joins import lookup_join

UNKNOWN = "Unknown"

# Default start and end dates (inclusive) of the date dimension.
DEFAULT_CALENDAR = (date(2025, 1, 1), date(2025, 12, 31))


@dataclass(frozen=True)
class DimensionSpec:
    """Dimension metadata that lets the same operators handle both sellers and products."""

    kind: str
    key: str
    flag: str
    attributes: tuple[str, str]
    unknown_values: tuple[str, str | None]


SELLER = DimensionSpec(
    "seller",
    "seller_id",
    "seller_registered",
    ("seller_name", "state"),
    (UNKNOWN, None),
)
PRODUCT = DimensionSpec(
    "product",
    "product_id",
    "product_registered",
    ("product_name", "category"),
    (UNKNOWN, UNKNOWN),
)


def _parse_register_id(column_name: str) -> Column:
    return parse_integer(col(column_name).cast("string"))


def _to_title_case(column_name: str) -> Column:
    return initcap(trim(column_name))


def standardise_sellers(register: DataFrame) -> DataFrame:
    """Parse the id, title-case the name and upper-case the state of every register row."""
    return register.withColumns(
        {
            "seller_id": _parse_register_id("seller_id"),
            "seller_name": _to_title_case("seller_name"),
            "state": upper(trim("state")),
        }
    )


def standardise_products(register: DataFrame) -> DataFrame:
    """Parse the id and title-case the name and category of every register row."""
    attributes = {name: _to_title_case(name) for name in PRODUCT.attributes}
    return register.withColumns(
        {"product_id": _parse_register_id("product_id"), **attributes}
    )


def one_per_id(
    entries: DataFrame, member: DimensionSpec, *precedence: Column
) -> DataFrame:
    """Deduplicate entries by non-null id, so that joins to sales never fan out.

    Keeps the first entry ordered by ``precedence``, then by attributes ascending, nulls last.
    """
    sort_keys = [*precedence, *(asc_nulls_last(name) for name in member.attributes)]
    row_number = F.row_number().over(Window.partitionBy(member.key).orderBy(*sort_keys))
    keyed_entries = entries.filter(col(member.key).isNotNull())
    return (
        keyed_entries.withColumn("_place", row_number)
        .filter(col("_place") == 1)
        .drop("_place")
    )


def build_inferred_members(
    known_members: DataFrame, sales: DataFrame, member: DimensionSpec
) -> DataFrame:
    """Build a placeholder row for each id in ``sales`` that is missing from ``known_members``."""
    missing_ids = (
        sales.select(member.key).distinct().join(known_members, member.key, "left_anti")
    )
    defaults = zip(member.attributes, member.unknown_values)
    return missing_ids.select(
        member.key,
        *(lit(value).cast("string").alias(name) for name, value in defaults),
        lit(True).alias("is_unregistered"),
    )


def build_gold_dimension(
    entries: DataFrame, sales: DataFrame, member: DimensionSpec
) -> DataFrame:
    """Build a dimension with one row per registered id and per unregistered id with sales."""
    registered = one_per_id(entries, member).withColumn("is_unregistered", lit(False))
    inferred = build_inferred_members(
        entries.select(member.key).distinct(), sales, member
    )
    return registered.unionByName(inferred, allowMissingColumns=True)


def filter_registered_members(dimension: DataFrame) -> DataFrame:
    """Remove inferred members from a gold dimension."""
    return dimension.filter(~col("is_unregistered")).drop("is_unregistered")


def upsert_register_entries(
    entries: DataFrame, updates: DataFrame, member: DimensionSpec
) -> DataFrame:
    """Upsert each id's latest update into a standardised register, replacing that id's entries."""
    latest = one_per_id(updates, member, desc("received_at"))
    unchanged = lookup_join(entries, latest.select(member.key), member.key, "left_anti")
    return unchanged.unionByName(latest.drop("received_at"), allowMissingColumns=True)


def find_changed_members(
    before: DataFrame, after: DataFrame, member: DimensionSpec
) -> DataFrame:
    """Return the ids that differ between two registers, flagging those added or removed."""
    old, new = (
        one_per_id(entries, member).select(
            member.key, struct(*member.attributes).alias(name)
        )
        for entries, name in ((before, "old"), (after, "new"))
    )
    changed = old.join(new, member.key, "full").filter("old IS DISTINCT FROM new")
    return changed.select(
        member.key, (isnull("old") | isnull("new")).alias("flag_changes")
    )


def apply_updates(
    dimension: DataFrame, updates: DataFrame, member: DimensionSpec
) -> DataFrame:
    """Merge standardised updates into a gold dimension (SCD Type 1) and add each row's ``outcome``.

    The latest update for an id overwrites all of its attributes, even with nulls.
    """
    attributes = struct(*member.attributes)
    latest = one_per_id(updates, member, desc("received_at"))
    merged = dimension.join(
        latest.select(member.key, attributes.alias("_new")), member.key, "full"
    )
    new = col("_new")
    was_unregistered = col("is_unregistered")
    outcome = (
        when(new.isNull(), "unchanged")
        .when(was_unregistered.isNull(), "inserted")
        .when(was_unregistered, "resolved")
        .when(new != attributes, "updated")
        .otherwise("unchanged")
    )
    merged_values = {
        name: when(new.isNull(), col(name)).otherwise(new[name])
        for name in member.attributes
    }
    return merged.withColumns(
        {
            **merged_values,
            "is_unregistered": new.isNull() & was_unregistered,
            "outcome": outcome,
        }
    ).drop("_new")


def build_date_dimension(
    spark: SparkSession, date_range: tuple[date, date] = DEFAULT_CALENDAR
) -> DataFrame:
    """Build the date dimension with one row per day in the inclusive ``date_range``."""
    start_date, end_date = date_range
    if end_date < start_date:
        raise ValueError(
            f"The calendar ends on {end_date}, before it starts on {start_date}."
        )
    day = date_add(lit(start_date), col("id").cast("int"))
    return spark.range(0, (end_date - start_date).days + 1, numPartitions=1).select(
        date_format(day, "yyyyMMdd").cast("bigint").alias("date_id"),
        day.cast("string").alias("date"),
        year(day).cast("bigint").alias("year"),
        month(day).cast("bigint").alias("month"),
        date_format(day, "MMMM").alias("month_name"),
        quarter(day).cast("bigint").alias("quarter"),
        date_format(day, "EEEE").alias("day_of_week"),
    )
