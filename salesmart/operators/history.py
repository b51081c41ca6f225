"""SCD Type 2 seller history and point-in-time attribution of sales to each version."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    lag,
    lead,
    lit,
    struct,
    zeroifnull,
)

from salesmart.functions.money import total_sum, total_to_double
from salesmart.functions.periods import utc_midnight
from salesmart.functions.sales import completed_revenue
from salesmart.operators.dimensions import SELLER

_TRACKED_COLUMNS = (*SELLER.attributes, "is_unregistered")


def build_seller_scd2(dimension: DataFrame, updates: DataFrame) -> DataFrame:
    """Build one row per seller and ``version`` from a gold dimension and standardised updates.

    Dimension rows have no start date, represented by a null ``valid_from``. An update creates a
    version only if it changes a tracked column. Updates received at the same time are
    deduplicated by keeping the first by name and then state, nulls last.
    """
    dedup_window = Window.partitionBy("seller_id", "received_at")
    row_number = F.row_number().over(
        dedup_window.orderBy(*map(asc_nulls_last, SELLER.attributes))
    )
    deduped = (
        updates.dropna(subset="seller_id")
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    initial = dimension.select(
        "seller_id", *_TRACKED_COLUMNS, lit(None).alias("valid_from")
    )

    history_window = Window.partitionBy("seller_id").orderBy("valid_from")
    tracked_values = struct(*_TRACKED_COLUMNS)
    return (
        initial.union(
            deduped.select("seller_id", *SELLER.attributes, lit(False), "received_at")
        )
        .withColumn(
            "repeats",
            tracked_values.eqNullSafe(lag(tracked_values).over(history_window)),
        )
        .filter("NOT repeats")
        .select(
            "seller_id",
            F.row_number().over(history_window).alias("version"),
            *_TRACKED_COLUMNS,
            "valid_from",
            lead("valid_from").over(history_window).alias("valid_to"),
        )
    )


def with_attributed_sales(versions: DataFrame, sales: DataFrame) -> DataFrame:
    """Add ``sale_rows`` and completed ``revenue`` to each seller version.

    Sales are attributed to the version in effect at midnight UTC on the sale date. Daily totals
    and versions are sorted into one timeline per seller to avoid a many-to-many range join.
    """
    daily_sales = sales.groupBy(
        "seller_id", utc_midnight(col("sale_date")).alias("moment")
    ).agg(count("*").alias("sale_rows"), completed_revenue().alias("total"))
    version_starts = versions.select(
        "seller_id", col("valid_from").alias("moment"), "version"
    )
    timeline_window = Window.partitionBy("seller_id").orderBy(
        "moment", asc_nulls_last("version")
    )
    version_totals = (
        version_starts.unionByName(daily_sales, allowMissingColumns=True)
        .withColumn("in_force", F.max("version").over(timeline_window))
        .groupBy("seller_id", col("in_force").alias("version"))
        .agg(
            zeroifnull(F.sum("sale_rows")).alias("sale_rows"),
            total_to_double(total_sum(col("total"))).alias("revenue"),
        )
    )
    return versions.join(version_totals, ["seller_id", "version"])
