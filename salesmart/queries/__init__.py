"""Predefined reports and jobs over a data directory, each callable as ``(spark, data_dir)``.

The directory is either a warehouse or contains input tables as ``NAME.parquet``. Jobs that write
tables also accept ``warehouse_dir``, which defaults to a new directory in ``spark.checkpoint.dir``.

Each module has a ``*_sql`` counterpart: an independent DuckDB reference implementation for tests.
"""
