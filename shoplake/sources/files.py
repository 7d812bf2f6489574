"""Lightweight metadata operations on Spark's configured Hadoop file system."""

from datetime import date

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
_DATE_MARKER_PREFIX = "_AS_OF_"

# Writer options that make an overwrite replace all partitions and write the _SUCCESS marker,
# regardless of cluster defaults.
OVERWRITE_WITH_MARKER = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}
OVERWRITE_WITHOUT_MARKER = OVERWRITE_WITH_MARKER | {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_date_marker(spark: SparkSession, folder: str, day: date) -> None:
    """Record a directory's as-of date in a marker file that Spark readers ignore."""
    create_file(spark, f"{folder}/{_DATE_MARKER_PREFIX}{day}", b"")


def read_date_marker(spark: SparkSession, folder: str) -> date | None:
    """Return the date recorded by ``write_date_marker``, or None if there is no marker."""
    markers = glob(spark, f"{folder}/{_DATE_MARKER_PREFIX}*")
    return (
        date.fromisoformat(markers[0].rpartition(_DATE_MARKER_PREFIX)[2])
        if markers
        else None
    )


def create_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def release_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a ``create_temporary_folder`` directory before exit. No-op for any other path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)
