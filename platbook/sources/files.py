"""Hadoop file system helpers for local, HDFS and object store paths."""

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession

# Writer option that controls whether a committed output directory gets a ``_SUCCESS`` marker.
SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def literally(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def iter_file_sizes(spark: SparkSession, path: str) -> Iterator[int]:
    """Yield the size of a file, or of each file under a directory. Directories are listed lazily."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = file_system.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next()
        if entry.isDirectory():
            yield from iter_file_sizes(spark, entry.getPath().toString())
        else:
            yield entry.getLen()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a newly written file to its final path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"{path} could not be renamed to {new_path}.")


def write_small_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, such as a marker or a header-only file, into a newly created output directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, in the form Spark uses to report file paths."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, str(path))
    return file_system.makeQualified(hadoop_path).toString()
