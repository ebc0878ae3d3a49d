"""Utilities for the cluster's shared file system, including temporary storage for intermediate tables."""

from __future__ import annotations

import os
import secrets
import tempfile
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MOUNTED = "file:"

_MAX_PARALLEL_MOVES = 16


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.globStatus(path)
    )
    if paths is None:
        return []
    # Concatenate the paths in the JVM to avoid several Py4J round trips per path.
    return sorted(
        filter(
            None,
            spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0"),
        )
    )


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base names of the paths matched by `glob_paths`."""
    return [path.rpartition("/")[2] for path in glob_paths(spark, pattern)]


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, in the same format as `glob_paths`."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def is_mounted(path: str) -> bool:
    """Return whether the operating system can directly access a path returned by `qualify_path`."""
    return path.startswith(MOUNTED)


def list_entries(spark: SparkSession, folders: Iterable[str]) -> Iterator[str]:
    """Yield the paths of each folder's direct children. Folders must be fully qualified (see `qualify_path`)."""
    for folder in folders:
        if is_mounted(folder):
            yield from (
                f"{folder}/{name}"
                for name in sorted(os.listdir(folder.removeprefix(MOUNTED)))
            )
        else:
            yield from glob_paths(spark, f"{folder}/*")


def move_entries(spark: SparkSession, targets: Mapping[str, str]) -> None:
    """Move files or folders in parallel within one file system. The target paths must not exist."""
    if not targets:
        return
    file_system = _resolve_hadoop_path(spark, next(iter(targets)))[0]
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    # Use OS calls for mounted paths, where JVM round trips would take much longer than the moves themselves.
    all_mounted = all(map(is_mounted, [*targets, *targets.values()]))
    for parent in {target.rpartition("/")[0] for target in targets.values()}:
        if all_mounted:
            os.makedirs(parent.removeprefix(MOUNTED), exist_ok=True)
        else:
            file_system.mkdirs(path_cls(parent))

    def move_batch(batch: list[tuple[str, str]]) -> None:
        for source, target in batch:
            if all_mounted:
                os.rename(source.removeprefix(MOUNTED), target.removeprefix(MOUNTED))
            elif not file_system.rename(path_cls(source), path_cls(target)):
                raise OSError(f"Could not move {source} to {target}")

    moves = list(targets.items())
    with ThreadPoolExecutor(_MAX_PARALLEL_MOVES) as pool:
        list(
            pool.map(
                move_batch,
                (moves[i::_MAX_PARALLEL_MOVES] for i in range(_MAX_PARALLEL_MOVES)),
            )
        )


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def size_in_bytes(spark: SparkSession, location: str) -> int:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def with_isolated_append(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure a file writer to append using its own staging folder.

    By default, writers share a staging folder and would also commit files left there by a crashed write.
    """
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path accessible to all executors. Its contents are deleted on application exit."""
    return f"{_get_application_folder(spark, _get_shared_folder(spark))}/{label}-{uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary folder, deleted on context exit, for tables too large to keep until the application ends."""
    folder = new_temp_path(spark, label)
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


@contextmanager
def written_apart(
    rows: DataFrame, part: Column, n_parts: int
) -> Iterator[list[DataFrame]]:
    """Yield one DataFrame per zero-based `part` value, staged in one pass in the shared folder until context exit."""
    spark = rows.sparkSession
    with temporary_folder(spark, "parts") as folder:
        with_part_no = rows.withColumn("part_no", part)
        with_part_no.write.partitionBy("part_no").parquet(f"{folder}/rows")
        staged = spark.read.schema(with_part_no.schema).parquet(f"{folder}/rows")
        yield [
            staged.filter(staged["part_no"] == part_no).drop("part_no")
            for part_no in range(n_parts)
        ]


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file. It appears atomically on every file system, so it can signal a completed write."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.create(path, False).close()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table and read it back.

    This truncates the lineage so that multiple consumers share one computation, and the result survives executor loss.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions until context exit. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where tasks share the driver's disk and memory."""
    return spark.conf.get("spark.master").partition("[")[0] == "local"


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if is_local_mode(spark):
        return tempfile.gettempdir()
    raise ValueError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


@lru_cache
def _get_application_folder(spark: SparkSession, parent: str) -> str:
    folder = f"{parent}/quoteloom-{uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
