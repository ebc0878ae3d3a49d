"""Read and write large numbers of small text files across many folders, with one row per file.

On a mounted file system, Hadoop spawns a process to set permissions on each file and folder it creates, which takes far
longer than writing a small file. Tasks therefore open those files directly. Other file systems use Spark's own I/O.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, input_file_name, spark_partition_id

from quoteloom.folders import (
    MOUNTED,
    create_marker,
    is_mounted,
    move_entries,
    qualify_path,
)
from quoteloom.sources.parquet import create_empty_df

_TEXTS_SCHEMA = "path string, text string"
_FOLDERS_PER_TASK = 4096
_BATCH_BYTES = 4 << 20
# The partition name that Spark's writers use for a null or empty value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_text_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Recursively read the `path` and `text` of visible, non-empty files. Qualify `folders` with `qualify_path` first."""
    if not folders:
        return create_empty_df(spark, _TEXTS_SCHEMA)
    if not is_mounted(folders[0]):
        files_df = (
            spark.read.options(wholetext=True, recursiveFileLookup=True)
            .format("text")
            .load(list(folders))
        )
        return files_df.select(
            input_file_name().alias("path"), col("value").alias("text")
        )
    return read_mounted_files(
        spark, folders, lambda file_batch: [file_batch], _TEXTS_SCHEMA
    )


def read_mounted_files(
    spark: SparkSession,
    folders: Sequence[str],
    decode: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Read files from mounted folders and apply `decode` to each batch of `path` and `text` within the same task."""

    def read_and_decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_batch in _read_files(batches):
            yield from decode(file_batch)

    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = max(min(n_cores, len(folders)), len(folders) // _FOLDERS_PER_TASK)
    paths_df = spark.createDataFrame(
        spark.sparkContext.parallelize(folders, n_tasks).flatMap(_iter_visible_files),
        "string",
    )
    # Repartition by path to avoid skew, as one folder may hold a large share of the files.
    return paths_df.repartition(max(n_tasks, 2 * n_cores), "value").mapInArrow(
        read_and_decode, schema
    )


def write_text_files(files_df: DataFrame, folder: str, by: str, suffix: str) -> None:
    """Write each `text` plus a newline as a file under `<folder>/task=<n>/<by>=<value>`, then create `_SUCCESS`.

    The folder must be new, and the values of the partition column `by` must be safe to use in paths. Files written by
    Spark's text writer end in ".txt" instead of `suffix`.
    """
    spark = files_df.sparkSession
    files_df = files_df.select(by, "text")
    folder = qualify_path(spark, folder)
    if not is_mounted(folder):
        return (
            build_task_partitioned_writer(files_df, by)
            .option("maxRecordsPerFile", 1)
            .text(folder)
        )
    attempts = files_df.mapInArrow(
        partial(_write_files, folder, by, suffix), "name string"
    ).collect()
    # Spark returns one attempt per task. Output folders of failed or duplicate attempts stay hidden.
    move_entries(
        spark,
        {
            f"{folder}/{name}": f"{folder}/task={i}"
            for i, (name,) in enumerate(attempts)
        },
    )
    create_marker(spark, f"{folder}/_SUCCESS")


def build_task_partitioned_writer(
    df: DataFrame, by: str, *sort_columns: str
) -> DataFrameWriter:
    """Build a writer partitioned by task, then `by`, so the commit moves one folder per task instead of one per value."""
    sorted_df = df.withColumn("task", spark_partition_id()).sortWithinPartitions(
        "task", by, *sort_columns
    )
    return sorted_df.write.partitionBy("task", by).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )


def _iter_visible_files(folder: str) -> Iterator[str]:
    with os.scandir(folder.removeprefix(MOUNTED)) as entries:
        for entry in entries:
            if not entry.name.startswith((".", "_")) and not entry.name.endswith(
                "._COPYING_"
            ):
                yield from (
                    _iter_visible_files(entry.path) if entry.is_dir() else [entry.path]
                )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    files, n_bytes = [], 0
    for batch in batches:
        for path in batch["value"].to_pylist():
            with open(path, "rb") as file:
                content = file.read()
            if content:
                files.append(
                    {"path": path, "text": content.decode("utf-8-sig", "replace")}
                )
                n_bytes += len(content)
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(files)
                files, n_bytes = [], 0
    if files:
        yield pa.RecordBatch.from_pylist(files)


def _write_files(
    folder: str, by: str, suffix: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    attempt_id, n_files = uuid4().hex, 0
    for batch in batches:
        for partition_value, text in zip(batch[by].to_pylist(), batch["text"]):
            partition_dir = f"{folder.removeprefix(MOUNTED)}/_{attempt_id}/{by}={partition_value or _HIVE_DEFAULT_PARTITION}"
            os.makedirs(partition_dir, exist_ok=True)
            with open(
                f"{partition_dir}/part-{n_files:05}-{attempt_id}{suffix}", "xb"
            ) as file:
                file.writelines([text.as_buffer(), b"\n"])
            n_files += 1
    if n_files:
        yield pa.record_batch({"name": [f"_{attempt_id}"]})
