"""SparkSession configuration and utilities."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# These settings affect performance only, not results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Most landing files are a few kilobytes, so a task can read many more than the default 32.
    "spark.sql.files.openCostInBytes": "512k",
}
# These cannot be changed once a session has started.
_STARTUP_SETTINGS = {
    # A run executes dozens of queries, which generate more classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing each column's call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Sales take 20x their Parquet size in memory, so tasks that sort them need small input splits.
SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "16m"}

_SETTINGS_LOCK = threading.Lock()
# Number of active default_settings contexts using each (session, setting) pair.
_SETTING_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    app_name: str = "salesmart",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session and apply any recommended settings not already configured."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    _set_if_unset(spark, RECOMMENDED_SETTINGS)
    return spark


def _set_if_unset(spark: SparkSession, settings: Mapping[str, object]) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, str(settings[key]))
    return unset_keys


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_min_heap_bytes(spark: SparkSession) -> int:
    """Return the smaller of the driver and executor heap sizes, in bytes."""
    driver_heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    executor_memory = spark.conf.get(
        "spark.executor.memory", None if is_local(spark) else "1g"
    )
    if not executor_memory:
        return driver_heap_bytes
    java_utils = spark._jvm.org.apache.spark.network.util.JavaUtils
    return min(driver_heap_bytes, java_utils.byteStringAsMb(executor_memory) << 20)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that the user has not already configured.

    Contexts may overlap across threads. A setting keeps its first value until the last one exits.
    """
    with _SETTINGS_LOCK:
        acquired_keys = [key for key in settings if _SETTING_REF_COUNTS[spark, key]]
        acquired_keys += _set_if_unset(spark, settings)
        _SETTING_REF_COUNTS.update((spark, key) for key in acquired_keys)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for key in acquired_keys:
                _SETTING_REF_COUNTS[spark, key] -= 1
                if not _SETTING_REF_COUNTS[spark, key]:
                    del _SETTING_REF_COUNTS[spark, key]
                    spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent Spark jobs concurrently, so small jobs use cores that large ones leave idle.

    Waits for all jobs to finish before returning their results or raising the first failure.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame of control rows that has size statistics and needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
