"""Order-dependent operators that scale to heavily skewed groups.

A plain window sorts each group in one task. These operators either reduce a group before the shuffle, or split it
into slices that are sorted independently and combined using a running aggregate over one summary row per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    desc,
    first,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from quoteloom.folders import materialize
from quoteloom.operators.joins import broadcast_if_small, materialize_if_small

BLOCK_WIDTH = 4096
SLICE_ROWS = 8192
_MAX_BLOCK_WIDTH = 1 << 20

# Merge the running aggregate within a slice with its prefix, the aggregate of all preceding slices.
_MERGE_FUNCTIONS = {
    F.sum: lambda prefix, running: coalesce(prefix + running, prefix, running),
    F.max: greatest,
    F.min: least,
}

AggregateFunction = Callable[[Column], Column]
Order = Sequence[str | Column]


def keep_top_n(
    df: DataFrame, keys: Sequence[str], order: Order, n: int, rank_col: str = "place"
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1. Each task applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def keep_first(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group. Null is treated as a regular key value."""
    return keep_top_n(df, keys, order, 1, "_place").drop("_place")


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    return keep_first(df, keys, [desc(name) for name in order])


def block_index(col_name: str, width: int = BLOCK_WIDTH) -> Column:
    """Bucket an integer column, such as an offset or line number, into blocks of `width` consecutive values."""
    return call_function("div", col(col_name), lit(width))


def value_range(df: DataFrame, col_name: str) -> tuple[int, int]:
    """Return the minimum and maximum of an integer column, or (0, 0) if there are no rows."""
    return tuple(
        df.agg(zeroifnull(F.min(col_name)), zeroifnull(F.max(col_name))).first()
    )


def balanced_block_width(df: DataFrame, col_name: str) -> int:
    """Choose a width that roughly balances block count and block size, so that neither becomes a bottleneck."""
    min_value, max_value = value_range(df, col_name)
    return min(max(math.isqrt(max_value - min_value), BLOCK_WIDTH), _MAX_BLOCK_WIDTH)


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: AggregateFunction,
    value: Column,
    *,
    keys: Sequence[str],
    order: Order,
    block: Column,
    slice_rows: int = SLICE_ROWS,
    tasks: int | None = None,
) -> DataFrame:
    """Add the running `agg_func` (F.sum, F.max or F.min) of `value` per group, up to and including each row.

    `block` must be non-decreasing along `order`, with a bounded number of rows per group and block. Groups of up to
    `slice_rows` rows are not split, and if no group is split, this is a plain window. `tasks` sets the number of
    output partitions, which Spark otherwise chooses based on their size.
    """
    prefixes = _compute_slice_prefixes(df, agg_func, value, keys, block, slice_rows)
    small_prefixes = materialize_if_small(prefixes)
    if small_prefixes is not None and small_prefixes.isEmpty():
        sliced = df.withColumn("_before", lit(None))
        partition_cols = keys
    else:
        # A struct join key makes the join null-safe.
        keyed = df.withColumn("_address", struct(*keys, block.alias("_block")))
        sliced = keyed.join(
            prefixes if small_prefixes is None else broadcast(small_prefixes),
            "_address",
            "left",
        )
        partition_cols = [*keys, "_slice"]
    if tasks:
        sliced = sliced.repartition(tasks, *partition_cols)

    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix = first("_before").over(window)
    running = agg_func(value).over(window)
    return sliced.select(
        *df.columns, _MERGE_FUNCTIONS[agg_func](prefix, running).alias(output_col)
    )


def _compute_slice_prefixes(
    df: DataFrame,
    agg_func: AggregateFunction,
    value: Column,
    keys: Sequence[str],
    block: Column,
    slice_rows: int,
) -> DataFrame:
    """Return the slice index and prefix aggregate of each block after the first slice of its group."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.groupBy(*keys, block.alias("_block"))
        .agg(count("*").alias("_size"), agg_func(value).alias("_total"))
        .select(
            struct(*keys, "_block").alias("_address"),
            floor(F.sum("_size").over(preceding_window) / slice_rows).alias("_slice"),
            agg_func(col("_total")).over(preceding_window).alias("_before"),
        )
        .filter(col("_slice") > 0)
    )


def rank_rows(df: DataFrame, *, keys: Sequence[str], order: Order) -> DataFrame:
    """Add a 1-based `rank` and `group_size`, for an ordering that cannot easily be bucketed into blocks.

    A global sort range-partitions the rows evenly, regardless of their distribution.
    """
    return rank_sorted_partitions(df.orderBy(*keys, *order), keys)


def rank_sorted_partitions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a 1-based `rank` and `group_size` in partition order. Each partition must already be sorted by `keys`.

    The input is materialized first, because recomputing it could partition or order the rows differently.
    """
    indexed = materialize(
        df.withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        ),
        "sorted",
    ).withColumn("_address", struct(*keys, "_range"))

    running_window = Window.partitionBy(*keys).orderBy("_range")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        indexed.groupBy(*keys, "_range")
        .agg(count("*").alias("_size"), F.max("_serial").alias("_last_serial"))
        .select(
            struct(*keys, "_range").alias("_address"),
            (F.sum("_size").over(running_window) - col("_last_serial")).alias("_shift"),
            F.sum("_size").over(group_window).alias("group_size"),
        )
    )
    rank = col("_serial") + col("_shift")
    return indexed.join(broadcast_if_small(offsets), "_address").select(
        *df.columns, rank.alias("rank"), "group_size"
    )
