"""Batch and streaming I/O for plain Parquet tables, stored as a single file or a folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quoteloom.folders import with_isolated_append, size_in_bytes

_TARGET_BYTES_PER_CORE = 4 << 20
_MIN_BYTES_PER_TASK = 64 << 10


def read_parquet(
    spark: SparkSession, path: str, schema: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Read a Parquet table as a batch DataFrame.

    JSON and CSV text compresses so well that a file too small to split can still be slow to parse on one core. If
    `spread_by` is given, such a table is repartitioned by those columns. Larger tables are not shuffled.
    """
    df = spark.read.schema(schema).parquet(path)
    if spread_by and len(df.inputFiles()) == 1:
        n_cores = spark.sparkContext.defaultParallelism
        n_bytes = size_in_bytes(spark, path)
        if 2 * _MIN_BYTES_PER_TASK <= n_bytes < n_cores * _TARGET_BYTES_PER_CORE:
            return df.repartition(
                min(n_cores, n_bytes // _MIN_BYTES_PER_TASK), *spread_by
            )
    return df


def append_text_rows(df: DataFrame, path: str) -> None:
    """Append rows that are expensive to parse, using small row groups so that reads split evenly across tasks."""
    with_isolated_append(df.write).option(
        "parquet.block.size", _TARGET_BYTES_PER_CORE
    ).parquet(path)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table as a file stream."""
    # The file source requires a folder or a glob. A glob with one alternative also matches a single file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return spark.readStream.schema(schema).parquet(f"{parent}{separator}{{{name}}}")
