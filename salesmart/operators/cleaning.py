"""Cast, validate and deduplicate raw bronze sales."""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    row_number,
    stack,
    struct,
    trim,
    when,
)

from salesmart.columns import PERIOD, SALE_COLUMNS, SALE_KEY, STATUSES
from salesmart.functions.parsing import (
    finite_or_null,
    parse_date,
    parse_decimal,
    parse_integer,
)

KeepRule = Literal["first_file", "max_discount"]


def validation_rules() -> dict[str, Column]:
    """Return the validation rules for typed rows, keyed by rejection reason in priority order."""
    return {
        "missing_order_id": col("order_id").isNotNull(),
        "bad_product_id": col("product_id").isNotNull(),
        "missing_seller_id": col("seller_id").isNotNull(),
        "bad_sale_date": col("sale_date").isNotNull(),
        "bad_amount": col("amount") > 0,
        "bad_quantity": col("quantity") > 0,
        "bad_status": col("status").isin(*STATUSES),
    }


def rejection_reason() -> Column:
    """Return the reason for the first rule that a typed row fails, or null if it is valid."""
    failures = [
        when(rule, None).otherwise(reason)
        for reason, rule in validation_rules().items()
    ]
    return coalesce(*failures)


def is_valid() -> Column:
    """Return whether a typed row passes every validation rule; never null."""
    return rejection_reason().isNull()


def cast_bronze_rows(bronze: DataFrame, *passthrough: Column) -> DataFrame:
    """Cast all bronze rows and append any ``passthrough`` columns. Unparseable values are null."""
    discount = (
        col("discount") if "discount" in bronze.columns else lit(None).cast("string")
    )
    # Spark inlines a projected expression into every filter that uses it. Emitting the parsed
    # values from a single-row generator ensures each one is parsed only once.
    parsed = stack(
        lit(1),
        parse_integer(col("product_id")),
        parse_date(col("sale_date")),
        parse_integer(col("quantity"), "int"),
        parse_decimal(col("amount")),
    )
    return bronze.select(
        "order_id",
        col("_seller_id").alias("seller_id"),
        parsed.alias("product_id", "sale_date", "quantity", "amount"),
        parse_decimal(discount).alias("discount"),
        lower(trim("status")).alias("status"),
        col("_ref_year").alias("ref_year"),
        col("_ref_month").alias("ref_month"),
        col("_source_file").alias("source_file"),
        col("_bronze_ts").alias("loaded_at"),
        *passthrough,
    ).withColumns({name: finite_or_null(col(name)) for name in ("amount", "discount")})


def get_valid_rows(bronze: DataFrame) -> DataFrame:
    """Return the typed rows that pass validation, including duplicates."""
    return cast_bronze_rows(bronze).filter(is_valid())


def invalid_rows(bronze: DataFrame) -> DataFrame:
    """Return rows that fail validation with their raw values, source and first rejection reason."""
    typed_rows = cast_bronze_rows(bronze, struct(*SALE_COLUMNS).alias("text"))
    return typed_rows.filter(~is_valid()).select(
        "text.*", "seller_id", "source_file", rejection_reason().alias("reason")
    )


def _dedup_order(keep: KeepRule) -> list[Column | str]:
    file = col("source_file")
    discount = coalesce(-col("discount"), lit(float("inf"))).alias("negated_discount")
    return [
        *{"first_file": (file, discount), "max_discount": (discount, file)}[keep],
        *PERIOD,
    ]


def deduplicate(valid_rows: DataFrame, keep: KeepRule = "first_file") -> DataFrame:
    """Return one row per sale key, with its number of occurrences in ``copies``.

    ``first_file`` keeps the row whose file name sorts first and ``max_discount`` the row with
    the highest discount. Ties are broken by the other rule and then by the earliest period, so
    the result never depends on row order.

    Using an aggregation combines any number of duplicates before the shuffle, and Spark
    optimises it to a plain distinct for queries that only read the key columns.
    """
    return (
        valid_rows.groupBy(*SALE_KEY)
        .agg(
            F.min(struct(*_dedup_order(keep))).alias("kept"), count("*").alias("copies")
        )
        .select(
            *SALE_KEY,
            finite_or_null(-col("kept.negated_discount")).alias("discount"),
            "kept.ref_year",
            "kept.ref_month",
            "kept.source_file",
            "copies",
        )
    )


def is_duplicate(keep: KeepRule, shuffle_key: str) -> Column:
    """Return whether ``deduplicate`` would drop a valid row.

    All duplicates of a sale must have the same ``shuffle_key`` value. Rows already partitioned
    by that column need only a single sort, which leaves each partition ordered by seller.
    """
    sale_window = Window.partitionBy(
        *dict.fromkeys(["seller_id", *SALE_KEY, shuffle_key])
    )
    return row_number().over(sale_window.orderBy(*_dedup_order(keep))) > 1


def clean_sales(bronze: DataFrame, keep: KeepRule = "first_file") -> DataFrame:
    """Return typed, validated and deduplicated sales from bronze."""
    return deduplicate(get_valid_rows(bronze), keep)
