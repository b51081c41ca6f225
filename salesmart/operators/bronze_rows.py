"""Parse landing file lines into bronze rows using each file's own header."""

import hashlib
import re
from collections.abc import Collection, Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    get,
    inline,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from salesmart.clock import format_iso_timestamp
from salesmart.columns import (
    EXTRA_VALUES_COLUMN,
    MERGED_IN_COLUMN,
    PERIOD,
    PROVENANCE_COLUMNS,
    SALE_COLUMNS,
)
from salesmart.functions.csv_text import split_fields
from salesmart.operators.joins import lookup_join
from salesmart.operators.routing import extra_columns, header_columns

_HASH_SUFFIX_PATTERN = re.compile(r"__[0-9a-f]{8}\Z")


def encode_column_name(header_name: str) -> str:
    """Return the bronze column name for a header name.

    Headers are case-sensitive but Spark column names are not. A name that could collide with
    a case variant of itself, or with the provenance columns, gets a hash suffix.
    """
    is_safe = header_name == header_name.lower() and not header_name.startswith("_")
    if is_safe and not _HASH_SUFFIX_PATTERN.search(header_name):
        return header_name
    return f"{header_name}__{hashlib.sha256(header_name.encode()).hexdigest()[:8]}"


def decode_column_name(column_name: str) -> str:
    """Return the original header name, reversing ``encode_column_name``."""
    return _HASH_SUFFIX_PATTERN.sub("", column_name)


def _with_column_positions(files: DataFrame) -> DataFrame:
    """Add each file's standard column positions (``places``) and indexed ``extras`` columns."""

    def is_first_extra(column: Column, index: Column) -> Column:
        is_repeated = column["name"].eqNullSafe(get("by_name", index - 1)["name"])
        return ~is_repeated & ~column["name"].isin(*SALE_COLUMNS, "")

    indexed_columns = transform(
        "columns", lambda name, i: struct(name.alias("name"), i.alias("at"))
    )
    positions = array(*(array_position("columns", name) - 1 for name in SALE_COLUMNS))
    return (
        files.withColumn("columns", header_columns())
        .withColumn("by_name", sort_array(indexed_columns))
        .select(
            "file_id",
            "file_name",
            "seller_id",
            *PERIOD,
            "header",
            positions.cast("array<int>").alias("places"),
            F.filter("by_name", is_first_extra).alias("extras"),
        )
    )


def build_bronze_rows(
    files: DataFrame, lines: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Build one row of untrimmed strings per non-blank line after each routed file's header.

    Empty fields, missing fields and columns that a file lacks are null; surplus fields are dropped.
    Extra columns are stored in a single map, so a very wide file does not widen other files' rows.
    """

    def get_field(position: Column) -> Column:
        return when(get("fields", position) != "", get("fields", position))

    # The filter below drops every line equal to the header, so add back all but the first.
    repeated_headers = explode(
        array_repeat("header", col("header_lines").cast("int") - 1)
    )
    candidates = lines.select("file_id", "line", lit(False).alias("repeats_header"))
    candidates = candidates.union(files.select("file_id", repeated_headers, lit(True)))
    records = (
        lookup_join(candidates, _with_column_positions(files), "file_id", "inner")
        .filter("repeats_header OR line != header")
        .withColumn("fields", split_fields(col("line")))
    )
    extra_values = map_from_arrays("extras.name", transform("extras.at", get_field))
    return records.select(
        *(
            get_field(col("places")[index]).alias(name)
            for index, name in enumerate(SALE_COLUMNS)
        ),
        when(size("extras") > 0, extra_values).alias(EXTRA_VALUES_COLUMN),
        col("seller_id").alias("_seller_id"),
        col("ref_year").alias("_ref_year"),
        col("ref_month").alias("_ref_month"),
        col("file_name").alias("_source_file"),
        lit(loaded_at).alias("_bronze_ts"),
    )


def build_ledger_entries(files: DataFrame, loaded_at: datetime) -> DataFrame:
    """Build ledger entries by adding load metadata to the routed files."""
    metadata = {
        "processed_at": lit(format_iso_timestamp(loaded_at)),
        "extra_columns": extra_columns(),
    }
    return files.withColumnRenamed("file_name", "filename").withColumns(metadata)


def ledger_entries_from_bronze(bronze: DataFrame, recorded_at: datetime) -> DataFrame:
    """Build ledger entries for bronze rows loaded from a table rather than the landing folder."""
    file_counts = bronze.groupBy(
        "_source_file", "_seller_id", "_ref_year", "_ref_month"
    ).count()
    entries = file_counts.toDF("filename", "seller_id", *PERIOD, "row_count")
    return entries.withColumn("processed_at", lit(format_iso_timestamp(recorded_at)))


def _quoted_col(name: str) -> Column:
    return col("`{}`".format(name.replace("`", "``")))


def with_extra_columns(bronze: DataFrame, header_names: Iterable[str]) -> DataFrame:
    """Expand the extra values map of stored bronze rows into one column per header name."""
    existing_columns = set(bronze.columns)
    if EXTRA_VALUES_COLUMN not in existing_columns:
        return bronze
    values = {
        encode_column_name(name): try_element_at(EXTRA_VALUES_COLUMN, lit(name))
        for name in header_names
    }
    values |= {
        name: coalesce(values[name], _quoted_col(name))
        for name in existing_columns & {*values}
    }
    return bronze.withColumns(values).drop(EXTRA_VALUES_COLUMN)


def summarize_schema_evolution(
    bronze: DataFrame, previous_columns: Collection[str], loaded_at: datetime
) -> DataFrame:
    """Report whether each data column is new, with non-null counts for prior loads and this one."""
    is_current_load = col("_bronze_ts") == loaded_at
    column_stats = [
        struct(
            lit(decode_column_name(name)).alias("column_name"),
            lit(name not in previous_columns).alias("is_new"),
            count(when(~is_current_load, _quoted_col(name))).alias("old_filled"),
            count(when(is_current_load, _quoted_col(name))).alias("new_filled"),
        )
        for name in bronze.columns
        if name not in (*PROVENANCE_COLUMNS, MERGED_IN_COLUMN)
    ]
    return bronze.agg(array(*column_stats).alias("counts")).select(inline("counts"))
