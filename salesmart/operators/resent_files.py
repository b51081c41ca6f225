"""Group each seller's files into connected components based on shared sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from salesmart.columns import SALE_KEY
from salesmart.operators.components import find_connected_components
from salesmart.operators.joins import lookup_join
from salesmart.sources.storage import materialize


def group_resent_files(valid: DataFrame) -> DataFrame:
    """Return each file that has a valid row, with its component's minimum file name and size.

    Each file is linked only to the first file, by name, containing each of its sales. This gives
    the same components as linking all of a sale's files pairwise, with one edge per duplicate.
    """
    resent_sales = materialize(
        valid.groupBy(*SALE_KEY)
        .agg(
            F.min("source_file").alias("parent"),
            F.max("source_file").alias("last_file"),
        )
        .filter(col("parent") < col("last_file"))
        .drop("last_file")
    )
    edges = materialize(
        lookup_join(valid, resent_sales, SALE_KEY)
        .select(col("source_file").alias("node"), "parent")
        .distinct()
    )
    roots = find_connected_components(edges.filter(col("parent") < col("node")))
    file_groups = lookup_join(edges.select("node").distinct(), roots, "node").select(
        col("node").alias("source_file"), coalesce("parent", "node").alias("group_file")
    )
    group_sizes = roots.groupBy(col("parent").alias("group_file")).agg(
        (count("*") + 1).alias("group_size")
    )
    return lookup_join(file_groups, group_sizes, "group_file").fillna({"group_size": 1})
