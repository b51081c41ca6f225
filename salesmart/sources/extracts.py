"""Readers for query input tables, from ``NAME.parquet`` in a data folder or from a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from salesmart import tables
from salesmart.sources import storage
from salesmart.sources.bronze import BronzeLayer
from salesmart.sources.warehouse import Warehouse

_REGISTER_TABLES = {
    "seller_register": tables.SILVER_SELLERS,
    "product_register": tables.SILVER_PRODUCTS,
}
_APPEND_TABLES = {
    table.name: table for table in (tables.REJECTED_FILES, tables.SELLER_UPDATES)
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a Parquet file or a folder of Parquet files.

    If ``data_dir`` is a warehouse, the same names resolve to its bronze layer and registers.
    """
    warehouse = Warehouse(spark, data_dir)
    if storage.exists(spark, warehouse.path(tables.INGEST_LEDGER)):
        bronze = BronzeLayer(warehouse)
        if name == tables.BRONZE_SALES.name:
            return bronze.stored_rows(bronze.loads(), all_columns=True)
        if name == tables.INGEST_LEDGER.name:
            return bronze.ledger()
        if name in _APPEND_TABLES:
            return warehouse.read(_APPEND_TABLES[name])
        if name in _REGISTER_TABLES:
            # Materialize a copy, because the calling job may overwrite the source table.
            return storage.materialize(warehouse.read(_REGISTER_TABLES[name]))
    return spark.read.parquet(storage.escape_glob(f"{data_dir}/{name}.parquet"))


def stream_tables(
    spark: SparkSession, data_dir: str, *names: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read input tables that share a schema as a single stream that picks up new files."""
    if storage.escape_glob(str(data_dir)) != str(data_dir):
        raise ValueError(
            f"Spark would stream files twice from a path like a pattern: {data_dir}"
        )
    reader = spark.readStream.schema(read_table(spark, data_dir, names[0]).schema)
    reader = reader.option("maxFileAge", storage.ANY_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{data_dir}/{{{','.join(names)}}}.parquet")


def read_register_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a manually maintained register CSV with a header as untrimmed, multiline strings."""
    # With a null marker that never occurs, a quoted "" stays empty and an empty field is null.
    reader = spark.read.options(header=True, multiLine=True, escape='"', nullValue="\0")
    return reader.csv(storage.escape_glob(str(path)))


def read_register(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a register from ``NAME.csv`` in the data folder, falling back to Parquet."""
    csv_path = f"{data_dir}/{name}.csv"
    if storage.exists(spark, csv_path):
        return read_register_csv(spark, csv_path)
    return read_table(spark, data_dir, name)
