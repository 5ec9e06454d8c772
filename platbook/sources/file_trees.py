"""Distributed reader for directory trees with very many small files.

Spark's file sources keep an entry for every file on the driver, which does not scale to millions of files. Here the
listing is a DataFrame: tasks list one directory level at a time, and downstream tasks read the files.
"""

import os
import re
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import reduce
from itertools import batched
from math import ceil

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from platbook.sources.files import glob_paths
from platbook.sources.workspace import checkpoint

# Approximate per-task limits: minimum and maximum number of paths, and maximum bytes to read.
MIN_PATHS = 100
MOST_PATHS = 20_000
MAX_BYTES = 64 << 20
# Limits on what a task buffers per batch. A single large file can exceed the byte limit.
BATCH_ENTRIES = 10_000
BATCH_BYTES = 4 << 20
# Number of files to prefetch before blocking on the first read.
PREFETCH_FILES = 64

_ENTRY_SCHEMA = "path string, is_folder boolean, length long, modified long"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_Batches = Iterator[pa.RecordBatch]


def read_binary_files(
    spark: SparkSession, pattern: str, suffix: str, *, deferred: bool = False
) -> DataFrame:
    """Read files ending in ``suffix`` at or under the paths matching ``pattern``, in Spark's ``binaryFile`` schema.

    The columns are ``path``, ``modificationTime``, ``length`` and ``content``. Like Spark, this skips empty files and
    hidden paths. If ``deferred``, ``content`` is omitted so that a later Arrow step can load it with
    ``make_content_reader``. File systems that Arrow cannot open fall back to Spark's built-in source, which keeps the
    listing on the driver and always includes ``content``.
    """
    roots = glob_paths(spark, pattern)
    if not roots or not (resolved := _try_resolve_filesystem(roots[0])):
        return spark.read.load(
            pattern, "binaryFile", recursiveFileLookup=True, pathGlobFilter=f"*{suffix}"
        )
    file_system, prefix = resolved
    files = _list_files(
        spark, file_system, [root.removeprefix(prefix) for root in roots], suffix
    ).select(
        F.concat(F.lit(prefix), "path").alias("path"),
        F.timestamp_millis("modified").alias("modificationTime"),
        "length",
    )
    return (
        files
        if deferred
        else files.mapInArrow(make_content_reader(), _BINARY_FILE_SCHEMA)
    )


def make_content_reader() -> Callable[[_Batches], _Batches]:
    """Return a ``mapInArrow`` function that adds the ``content`` of each ``path``. Paths must share a file system."""

    def append_content(batches: _Batches) -> _Batches:
        for batch in filter(len, batches):
            contents, buffered_bytes = [], 0
            for end, content in enumerate(_read_contents(batch["path"].to_pylist()), 1):
                contents.append(content)
                buffered_bytes += len(content)
                if buffered_bytes >= BATCH_BYTES or end == len(batch):
                    yield batch[end - len(contents) : end].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    return append_content


def _read_contents(paths: list[str]) -> Iterator[bytes]:
    """Yield the content of each qualified path, prefetching on mounted file systems to overlap I/O waits."""
    file_system, prefix = _resolve_filesystem(paths[0])
    arrow_paths = (path.removeprefix(prefix) for path in paths)
    if not (
        isinstance(file_system, fs.LocalFileSystem) and hasattr(os, "posix_fadvise")
    ):
        for path in arrow_paths:
            with file_system.open_input_file(path) as file:
                yield file.read()
        return
    for chunk in batched(arrow_paths, PREFETCH_FILES):
        with ExitStack() as stack:
            files = [
                stack.enter_context(open(path, "rb", buffering=0)) for path in chunk
            ]
            for file in files:
                os.posix_fadvise(
                    file.fileno(),
                    0,
                    BATCH_BYTES // PREFETCH_FILES,
                    os.POSIX_FADV_WILLNEED,
                )
            for file in files:
                yield file.read()


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system for a qualified path, and the URI prefix that Arrow paths omit."""
    base_uri = re.match(r"[^:]+:(//[^/]*)?", path)[0]
    file_system, root_path = fs.FileSystem.from_uri(f"{base_uri}/")
    return file_system, base_uri.removesuffix(root_path.rstrip("/"))


def _try_resolve_filesystem(path: str) -> tuple[fs.FileSystem, str] | None:
    """Return the file system and URI prefix for a qualified path, or ``None`` if Arrow cannot access it."""
    try:
        file_system, prefix = _resolve_filesystem(path)
        path_info = file_system.get_file_info(path.removeprefix(prefix))
    except (OSError, pa.ArrowException):
        return None
    return None if path_info.type == fs.FileType.NotFound else (file_system, prefix)


def _list_files(
    spark: SparkSession, file_system: fs.FileSystem, roots: list[str], suffix: str
) -> DataFrame:
    """List matching files recursively, range-partitioned and sorted by path."""

    def get_num_partitions(num_paths: int, num_bytes: int = 0) -> int:
        parallelism = min(spark.sparkContext.defaultParallelism, num_paths // MIN_PATHS)
        return max(
            1, parallelism, ceil(num_paths / MOST_PATHS), ceil(num_bytes / MAX_BYTES)
        )

    def should_include(path: str, is_folder: bool, length: int) -> bool:
        return not _is_hidden(path.rpartition("/")[2]) and (
            is_folder or length > 0 and path.endswith(suffix)
        )

    def list_folders(batches: _Batches) -> _Batches:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        entries = (
            entry
            for path in paths
            for entry in _list_entries(file_system, path)
            if should_include(*entry[:3])
        )
        for chunk in batched(entries, BATCH_ENTRIES):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk))),
                ["path", "is_folder", "length", "modified"],
            )

    # Use an RDD, which has no size estimate. A short list's estimate would make Spark think all files fit a broadcast.
    folders = spark.createDataFrame(
        spark.sparkContext.parallelize(roots, get_num_partitions(len(roots))), "string"
    ).toDF("path")
    metric_exprs = (
        "count_if(is_folder) as folders",
        "count_if(not is_folder) as files",
        "sum(length) as size",
    )
    level_dfs, num_files, total_bytes = [], 0, 0
    while True:
        metrics = Observation()
        level_df = checkpoint(
            folders.mapInArrow(list_folders, _ENTRY_SCHEMA).observe(
                metrics, *map(F.expr, metric_exprs)
            )
        )
        level_dfs.append(level_df.filter("not is_folder"))
        num_files = num_files + metrics.get["files"]
        total_bytes = total_bytes + (metrics.get["size"] or 0)
        if not metrics.get["folders"]:
            break
        folders = (
            level_df.filter("is_folder")
            .select("path")
            .repartition(get_num_partitions(metrics.get["folders"]), "path")
        )
    return (
        reduce(DataFrame.union, level_dfs)
        .repartitionByRange(get_num_partitions(num_files, total_bytes), "path")
        .sortWithinPartitions("path")
    )


def _list_entries(
    file_system: fs.FileSystem, path: str
) -> Iterator[tuple[str, bool, int, int]]:
    """Yield ``(path, is_folder, length, mtime_ms)`` for a file, or for each direct child of a directory."""
    path_info = file_system.get_file_info(path)
    if path_info.is_file or not isinstance(file_system, fs.LocalFileSystem):
        for info in (
            [path_info]
            if path_info.is_file
            else file_system.get_file_info(fs.FileSelector(path))
        ):
            yield info.path, info.type == fs.FileType.Directory, info.size or 0, (
                info.mtime_ns or 0
            ) // 10**6
        return
    # Unlike Arrow, os.scandir yields entries lazily and does not need to stat each subdirectory.
    with os.scandir(path) as entries:
        for entry in entries:
            if entry.is_dir():
                yield entry.path, True, 0, 0
            elif entry.is_file():
                status = entry.stat()
                yield entry.path, False, status.st_size, status.st_mtime_ns // 10**6


def _is_hidden(name: str) -> bool:
    return (
        name.startswith(".")
        or name.startswith("_")
        and "=" not in name
        or name.endswith("._COPYING_")
    )
