"""Detect landing files that changed after loading but are skipped as already in the ledger."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, count_if, lit, when

from salesmart.clock import to_utc
from salesmart.columns import SALE_KEY
from salesmart.functions.money import money_sum, round_total
from salesmart.functions.sales import is_completed
from salesmart.operators.bronze_rows import build_bronze_rows
from salesmart.operators.cleaning import get_valid_rows
from salesmart.operators.joins import lookup_join
from salesmart.operators.routing import VALID
from salesmart.sources.storage import materialize


def find_skipped_revisions(
    routed_files: DataFrame, lines: DataFrame, ledger: DataFrame, bronze: DataFrame
) -> DataFrame:
    """Return the valid, already loaded files whose sales differ from those in bronze.

    ``revenue_change`` is the change in the file's completed revenue if it were reloaded.
    """
    loaded = ledger.select(col("filename").alias("file_name")).distinct()
    skipped = materialize(
        routed_files.filter(col("outcome") == VALID).join(loaded, "file_name")
    )
    file_names = skipped.select(col("file_name").alias("_source_file"))
    existing = get_valid_rows(
        lookup_join(bronze, file_names, "_source_file", "left_semi")
    )
    incoming = get_valid_rows(build_bronze_rows(skipped, lines, to_utc()))

    sales_diff = (
        existing.withColumn("is_new", lit(False))
        .unionByName(incoming.withColumn("is_new", lit(True)))
        .groupBy("source_file", *SALE_KEY)
        .agg(bool_and("is_new").alias("added"), (~bool_or("is_new")).alias("withdrawn"))
    )
    is_added = col("added")
    is_removed = col("withdrawn")
    amount_change = when(is_added, col("amount")).when(is_removed, -col("amount"))
    return (
        sales_diff.withColumn("change", amount_change)
        .groupBy(col("source_file").alias("file_name"))
        .agg(
            count_if(~is_added & ~is_removed).alias("unchanged_sales"),
            count_if(is_added).alias("added_sales"),
            count_if(is_removed).alias("withdrawn_sales"),
            round_total(money_sum("change", is_completed())).alias("revenue_change"),
        )
        .filter(col("added_sales") + col("withdrawn_sales") > 0)
    )
