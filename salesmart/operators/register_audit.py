"""Audit the manually maintained registers against sales. Both registers must be standardised."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    lit,
    stack,
    zeroifnull,
)

from salesmart.functions.money import round_total
from salesmart.functions.sales import completed_revenue
from salesmart.operators.dimensions import PRODUCT, SELLER

_MEMBER_KEY = ["kind", "member_id"]


def _union_register_entries(sellers: DataFrame, products: DataFrame) -> DataFrame:
    seller_entries, product_entries = (
        register.select(
            lit(dimension.kind).alias("kind"),
            col(dimension.key).alias("member_id"),
            array(*dimension.attributes).alias("attributes"),
        )
        for dimension, register in ((SELLER, sellers), (PRODUCT, products))
    )
    return seller_entries.unionByName(product_entries)


def _sales_per_member(sales: DataFrame) -> DataFrame:
    """Aggregate sales per seller and per product in a single pass."""
    members = stack(
        lit(2), lit(SELLER.kind), SELLER.key, lit(PRODUCT.kind), PRODUCT.key
    )
    return (
        sales.select(members.alias(*_MEMBER_KEY), "sale_date", "status", "amount")
        .groupBy(*_MEMBER_KEY)
        .agg(
            count("*").alias("sale_rows"),
            F.min("sale_date").alias("first_sale"),
            F.max("sale_date").alias("last_sale"),
            round_total(completed_revenue()).alias("revenue"),
        )
    )


def find_unregistered_members(
    sales: DataFrame, sellers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return sales totals for the sellers and products that have no register entry."""
    registered = (
        _union_register_entries(sellers, products).select(*_MEMBER_KEY).distinct()
    )
    return _sales_per_member(sales).join(registered, _MEMBER_KEY, "left_anti")


def find_register_key_violations(
    sales: DataFrame, sellers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return duplicate and null register ids, with the fact rows that join fan-out would add."""
    violations = (
        _union_register_entries(sellers, products)
        .groupBy(*_MEMBER_KEY)
        .agg(
            count("*").alias("entries"), count_distinct("attributes").alias("variants")
        )
        .filter((col("entries") > 1) | col("member_id").isNull())
    )
    fanout_rows = zeroifnull("sale_rows") * (col("entries") - 1)
    return violations.join(_sales_per_member(sales), _MEMBER_KEY, "left").select(
        *violations.columns, fanout_rows.alias("surplus_fact_rows")
    )
