"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

import json
import threading
import uuid

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

_PUBLISH_LOCK = threading.Lock()


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI that is independent of the working directory. The path must exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    return fs.makeQualified(hadoop_path).toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def is_empty_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return status.getLen() == 0 and status.isFile()


def last_modified(spark: SparkSession, path: str) -> int:
    """Return the modification time (epoch ms) of a file or a directory's newest visible file, or 0 if it has none."""
    if is_folder(spark, path):
        return max(
            (last_modified(spark, f"{path}/{name}") for name in names(spark, path)),
            default=0,
        )
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def names(spark: SparkSession, directory: str) -> list[str]:
    """List the names of a directory's direct children, excluding hidden entries that Spark's readers skip."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Listings can span years of hourly partitions, so fetch the paths from the JVM as a single string.
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = (
        _get_jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    )
    entry_names = [path.rpartition("/")[2] for path in listing.splitlines()]
    return [name for name in entry_names if not name.startswith(("_", "."))]


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_parquet_schema(spark: SparkSession, path: str) -> StructType:
    """Read the footer schema of a Parquet file, or a directory's first file, without a schema inference job."""
    if is_folder(spark, path):
        entry_names = sorted(names(spark, path))
        return (
            read_parquet_schema(spark, f"{path}/{entry_names[0]}")
            if entry_names
            else StructType()
        )
    fs, hadoop_path = get_fs_and_path(spark, path)
    input_file = _get_jvm_class(
        spark, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath(hadoop_path, fs.getConf())
    reader = _get_jvm_class(spark, "org.apache.parquet.hadoop.ParquetFileReader").open(
        input_file
    )
    try:
        converter = _get_jvm_class(
            spark,
            "org.apache.spark.sql.execution.datasources.parquet.ParquetToSparkSchemaConverter",
        )
        schema = converter(spark._jsparkSession.sessionState().conf()).convert(
            reader.getFileMetaData().getSchema()
        )
        return StructType.fromJson(json.loads(schema.json()))
    finally:
        reader.close()


def write_text_atomically(
    spark: SparkSession, path: str, text: str, modified: int | None = None
) -> None:
    """Atomically create a small text file; ``modified`` sets its modification time in epoch seconds."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    _, temp_path = get_fs_and_path(
        spark, f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if modified is not None:
        fs.setTimes(temp_path, modified * 1000, -1)
    # A local rename overwrites an existing file, so lock to prevent a race between the check and the rename.
    with _PUBLISH_LOCK:
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(path)


def set_modified(spark: SparkSession, directory: str, epoch_seconds: int) -> None:
    """Set the modification time of the files in a directory."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    for status in fs.listStatus(hadoop_path):
        fs.setTimes(status.getPath(), epoch_seconds * 1000, -1)
