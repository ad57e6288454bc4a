"""File utilities for any file system available through the session's Hadoop configuration."""

import posixpath
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path via the JVM, as PySpark has no public API for them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a path or glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def require(spark: SparkSession, path: str, what: str) -> str:
    """Return the path, or raise a FileNotFoundError naming `what` if nothing matches it."""
    if not glob_paths(spark, path):
        raise FileNotFoundError(f"{what} not found at {path}")
    return path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise FileExistsError if the path already exists."""
    fs, target_path = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(
        spark, f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{path} was written by someone else first")


def concat_part_files(
    spark: SparkSession, folder: str, path: str, head: str = ""
) -> None:
    """Concatenate `head` and the Spark part files in `folder`, in order, into one file at `path`.

    The bytes are streamed, so the file can be of any size.
    """
    parts = glob_paths(spark, f"{folder}/part-*")
    fs, target_path = _get_filesystem_and_path(spark, path)
    if fs.getUri().getScheme() == "file":
        # Use the raw file system to skip Hadoop's hidden checksum file, which any edit invalidates.
        fs = (fs.getChildFileSystems() or [fs])[0]
    output_stream = fs.create(target_path, True)
    try:
        output_stream.write(head.encode())
        for part in sorted(
            parts, key=lambda part: int(posixpath.basename(part).split("-")[1])
        ):
            source_fs, source_path = _get_filesystem_and_path(spark, part)
            input_stream = source_fs.open(source_path)
            try:
                input_stream.transferTo(output_stream)
            finally:
                input_stream.close()
    finally:
        output_stream.close()
