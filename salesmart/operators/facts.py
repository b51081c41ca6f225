"""Sales fact tables: silver adds data quality flags and gold adds dimension attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from salesmart.functions.periods import year_month
from salesmart.functions.sales import is_late_arriving
from salesmart.operators.dimensions import PRODUCT, SELLER
from salesmart.operators.joins import lookup_join


def flag_sales(sales: DataFrame, sellers: DataFrame, products: DataFrame) -> DataFrame:
    """Add the non-null flags ``seller_registered``, ``product_registered`` and ``late_arriving``.

    Unregistered and late-arriving sales are kept. The registers must be standardised and may
    contain duplicate or null ids.
    """
    for member, entries in ((SELLER, sellers), (PRODUCT, products)):
        ids = (
            entries.select(member.key)
            .dropna()
            .distinct()
            .withColumn(member.flag, lit(True))
        )
        sales = lookup_join(sales, ids, member.key).fillna({member.flag: False})
    return sales.withColumn("late_arriving", is_late_arriving())


def find_unregistered_ids(flagged_sales: DataFrame) -> DataFrame:
    """Return the distinct ``kind`` and ``member_id`` of unregistered members in flagged sales."""
    members = [
        struct(
            lit(member.kind).alias("kind"),
            col(member.key).alias("member_id"),
            col(member.flag).alias("registered"),
        )
        for member in (SELLER, PRODUCT)
    ]
    unmatched_sales = flagged_sales.filter(~col(SELLER.flag) | ~col(PRODUCT.flag))
    return (
        unmatched_sales.select(inline(array(*members)))
        .filter(~col("registered"))
        .select("kind", "member_id")
        .distinct()
    )


def with_state(df: DataFrame, sellers: DataFrame) -> DataFrame:
    """Add ``state`` from ``sellers`` (one row per id), leaving it null for unregistered sellers."""
    return lookup_join(df, sellers.select("seller_id", "state"), "seller_id")


def _derived_columns() -> dict[str, Column]:
    return {
        "net_amount": col("amount") - zeroifnull("discount"),
        "year_month": year_month(col("sale_date")),
    }


def enrich_sales(
    sales: DataFrame, sellers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add the gold fact columns. Expects one row per registered seller and product."""
    enriched = lookup_join(
        with_state(sales, sellers),
        products.select(PRODUCT.key, *PRODUCT.attributes),
        PRODUCT.key,
    )
    return enriched.withColumns(_derived_columns())


def _join_default_values(
    fact: DataFrame, products: DataFrame
) -> tuple[DataFrame, dict[str, Column]]:
    aliases = {name: f"_listed_{name}" for name in PRODUCT.attributes}
    product_lookup = products.select(PRODUCT.key, *aliases).withColumnsRenamed(aliases)
    defaults = {
        name: col(alias) for name, alias in aliases.items()
    } | _derived_columns()
    return lookup_join(fact, broadcast(product_lookup), PRODUCT.key), defaults


def abridged(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Reduce shuffle size by nulling out gold fact values that ``unabridged`` can restore.

    ``products`` has one row per id and is broadcast. Rows that differ from it keep all values.
    """
    df, defaults = _join_default_values(fact, products)
    is_derivable = least(
        *(col(name).eqNullSafe(value) for name, value in defaults.items())
    )
    overrides = {name: when(~col("_usual"), col(name)) for name in defaults}
    return (
        df.withColumn("_usual", is_derivable)
        .withColumns(overrides)
        .select(*fact.columns, "_usual")
    )


def unabridged(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Restore the values nulled out by ``abridged``. Requires the same ``products``."""
    df, defaults = _join_default_values(fact, products)
    restored = {
        name: when(col("_usual"), defaults[name]).otherwise(col(name))
        for name in defaults
    }
    return df.withColumns(restored).select(*fact.columns).drop("_usual")
