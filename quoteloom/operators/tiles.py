"""Pairwise comparison within groups, without shuffling the pairs.

Each group is split into blocks of bounded size. A tile pairs a block with itself or with another block. Its task
compares the two sides as matrices and returns only the relevant results. Most groups fit in a single tile; very large
groups produce many tiles, which are distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from quoteloom.operators.joins import broadcast_if_small

BLOCK_SIZE = 512


def compare_within_groups(
    members: DataFrame,
    keys: Sequence[str],
    membership: DataFrame,
    compare: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Run `compare` on every tile. `members` are identified by `code`.

    `membership` must have at least one row per member of each group. It is only used to estimate group sizes, so it
    can be much cheaper to compute than `members`. `compare` receives a tile's members sorted by code and a square,
    upper-triangular mask of the pairs to compare. Every pair in a group appears in exactly one mask.
    """
    block_counts = membership.groupBy(*keys).agg(
        ceil(count("*") / block_size).cast("int").alias("n_blocks")
    )
    large_groups = block_counts.filter(col("n_blocks") > 1)
    n_blocks = coalesce("n_blocks", lit(1))
    tiled = (
        members.join(broadcast_if_small(large_groups), list(keys), "left")
        .withColumn("block", pmod(xxhash64("code"), n_blocks).cast("int"))
        .withColumn("partner", explode(sequence(lit(0), n_blocks - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("n_blocks", "partner")
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("code")
        block = tile["block"].to_numpy()
        is_diagonal = tile["low"][0] == tile["high"][0]
        return compare(tile, np.triu((block[:, None] != block) | is_diagonal, 1))

    return tiled.groupBy(*keys, "low", "high").applyInArrow(compare_tile, schema)
