"""File utilities that use the Hadoop FileSystem API to support any storage Spark can access."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from salesmart.session import default_settings, is_local

# By default a file stream skips files that are a week older than the newest one it has seen.
ANY_FILE_AGE = "36500d"

_SHORT_LIVED: ContextVar[list[str]] = ContextVar("short_lived_folders")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _get_status_paths(spark: SparkSession, statuses) -> list[str]:
    """Return the paths of Hadoop file statuses, fetched in bulk to avoid a JVM call per file."""
    if not statuses:
        return []
    hadoop = spark._jvm.org.apache.hadoop
    paths = spark._jvm.scala.Predef.genericWrapArray(
        hadoop.fs.FileUtil.stat2Paths(statuses)
    )
    return paths.mkString("\0").split("\0")


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its file system scheme, as Spark reports it."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entry's ``url``, ``is_file``, ``bytes`` and ``millis`` from a single listing.

    Unlike Spark's file sources, this includes empty and hidden files. The entries stay in the JVM.
    """
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    commons = spark._jvm.org.apache.commons.collections4
    encoders = _get_encoders(spark)
    status_iterator = commons.IteratorUtils.getIterator(
        file_system.listStatus(hadoop_path)
    )
    statuses = commons.IteratorUtils.toList(status_iterator)

    def build_column_df(name: str, encoder, *getters: str) -> DataFrame:
        transformers = map(commons.TransformerUtils.invokerTransformer, getters)
        values = reduce(commons.CollectionUtils.collect, transformers, statuses)
        df = DataFrame(
            spark._jsparkSession.createDataset(values, encoder).toDF(), spark
        )
        return df.toDF(name).withColumn("place", monotonically_increasing_id())

    column_dfs = [
        build_column_df("url", encoders.STRING(), "getPath", "toUri", "toString"),
        build_column_df("is_file", encoders.BOOLEAN(), "isFile"),
        build_column_df("bytes", encoders.LONG(), "getLen"),
        build_column_df("millis", encoders.LONG(), "getModificationTime"),
    ]
    return reduce(lambda left, right: left.join(right, "place"), column_dfs).drop(
        "place"
    )


def _get_encoders(spark: SparkSession):
    return spark._jvm.org.apache.spark.sql.Encoders


def get_file_listing_settings(spark: SparkSession) -> dict[str, int]:
    """Return settings that limit file listing to one task per core instead of one per file."""
    cores = spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": cores}


def scan_files(reader: DataFrameReader, files: DataFrame) -> DataFrame:
    """Scan the files in the ``path`` column without glob expansion, skipping missing files.

    The paths are passed between query plans without leaving the JVM.
    """
    spark = files.sparkSession
    path_dataset = getattr(files.select("path")._jdf, "as")(
        _get_encoders(spark).STRING()
    )
    paths = spark._jvm.java.util.ArrayList(path_dataset.collectAsList())
    java_reader = reader.option("__globPaths__", False)._jreader
    with default_settings(spark, get_file_listing_settings(spark)):
        while True:
            try:
                return DataFrame(
                    java_reader.load(spark._jvm.PythonUtils.toSeq(paths)), spark
                )
            except AnalysisException as error:
                is_missing = error.getCondition() == "PATH_NOT_FOUND"
                if not is_missing or not paths.removeAll(
                    [error.getMessageParameters()["path"]]
                ):
                    raise


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    file_system, target_path = _get_fs_and_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"Could not move {source} to {target}.")


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the full paths under ``folder`` that match ``pattern``."""
    file_system, hadoop_path = _get_fs_and_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return _get_status_paths(spark, file_system.globStatus(hadoop_path))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small marker file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the contents of a marker file, or an empty string if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if (
        not file_system.exists(hadoop_path)
        or file_system.getFileStatus(hadoop_path).getLen() == 0
    ):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-"))
    return context.getCheckpointDir()


def generate_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = generate_unique_path(spark, "scratch")
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    _SHORT_LIVED.get([]).append(folder)
    return folder


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in this context on exit. Intended for long-running jobs."""
    scratch_folders: list[str] = []
    token = _SHORT_LIVED.set(scratch_folders)
    try:
        yield
    finally:
        _SHORT_LIVED.reset(token)
        for folder in scratch_folders:
            file_system, hadoop_path = _get_fs_and_path(spark, folder)
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new staging folder that is deleted on success and kept for recovery on failure."""
    folder = f"{parent}/{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    yield folder
    file_system.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back.

    This truncates lineage in a way that survives executor loss, and gives Spark accurate size
    statistics for choosing a join strategy.
    """
    folder = create_scratch_folder(rows.sparkSession)
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(folder))
