"""Exact order statistics for groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, floor, lit, log1p, signum, when

from quoteloom.operators.joins import broadcast_if_small
from quoteloom.operators.ordering import SLICE_ROWS, with_running_aggregate

_BLOCKS_PER_LOG_UNIT = 1024

RankRule = Callable[[Column], Column]


def percentile_rank(percent: int) -> RankRule:
    """Return the nearest-rank rule for a percentile: `percent` percent of the group size, rounded up."""
    return lambda size: call_function("div", size * percent + 99, lit(100))


def upper_middle_rank(size: Column) -> Column:
    return call_function("div", size, lit(2)) + 1


def values_at_ranks(
    histogram: DataFrame,
    keys: Sequence[str],
    ranks: Mapping[str, RankRule],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return each group's values at the given ranks (1-based, ascending), each a function of the group size.

    `histogram` has one row per group and `value`, with its count in `n`. Null values are ignored.
    """
    value = col("value")
    size = col("size")
    last_rank = col("last_rank")
    counts = histogram.filter(value.isNotNull()).select(*keys, "value", "n")
    log_bucket = floor(
        signum(value) * log1p(F.abs(value.cast("double"))) * _BLOCKS_PER_LOG_UNIT
    )
    ranked = with_running_aggregate(
        counts,
        "last_rank",
        F.sum,
        col("n"),
        keys=keys,
        order=["value"],
        block=log_bucket,
        slice_rows=slice_rows,
    )
    group_sizes = counts.groupBy(*keys).agg(F.sum("n").alias("size"))
    agg_exprs = (
        F.min(when(last_rank >= rank_rule(size), value)).alias(name)
        for name, rank_rule in ranks.items()
    )
    return (
        ranked.join(broadcast_if_small(group_sizes), list(keys))
        .groupBy(*keys)
        .agg(*agg_exprs)
    )
