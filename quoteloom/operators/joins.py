"""Join helpers that choose a strategy based on measured input size and key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, lit, pmod, sequence

from quoteloom.folders import materialize

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 16 << 20
NUM_SALT_BUCKETS = 32
HOT_KEY_ROWS = 10_000


def materialize_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame | None:
    """Materialize `df` for broadcasting, or return None if it exceeds the row or byte limit."""
    collected = df.limit(max_rows + 1).toArrow()
    if len(collected) > max_rows or collected.nbytes > MAX_BROADCAST_BYTES:
        return None
    return df.sparkSession.createDataFrame(collected, df.schema)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if `df` is within the broadcast limits; otherwise return it unchanged for a shuffle join.

    Spark overestimates the size of a large table's aggregate and starts shuffling the other side of the join before
    runtime statistics are available.
    """
    small_df = materialize_if_small(df, max_rows)
    return df if small_df is None else broadcast(small_df)


def hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    hot_rows: int = HOT_KEY_ROWS,
    max_rows: int = MAX_BROADCAST_ROWS,
    weight: str | None = None,
) -> DataFrame | None:
    """Return the keys with more than `hot_rows` rows, or None if there are none. Small results get a broadcast hint.

    For pre-aggregated input, `weight` names the column that holds the row counts.
    """
    row_count = F.sum(weight) if weight else count("*")
    hot_keys_df = (
        df.groupBy(*keys)
        .agg(row_count.alias("count"))
        .filter(col("count") > hot_rows)
        .select(*keys)
    )
    small_df = materialize_if_small(hot_keys_df, max_rows)
    if small_df is None:
        return materialize(hot_keys_df, "hot-keys")
    return None if small_df.isEmpty() else broadcast(small_df)


def left_join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Left join to a lookup with one row per key, using a broadcast join for hot keys to avoid shuffling their rows.

    Spark splits skewed joins automatically, but not if the next step groups by the same keys.
    """
    join_keys, hot_keys_df = list(join_keys), hot_keys(df, join_keys, hot_rows)
    if hot_keys_df is None:
        return df.join(lookup_df, join_keys, "left")
    hot_lookup_df = broadcast_if_small(
        lookup_df.join(hot_keys_df, join_keys, "left_semi")
    )
    hot_joined_df = df.join(hot_keys_df, join_keys, "left_semi").join(
        hot_lookup_df, join_keys, "left"
    )
    return hot_joined_df.union(
        df.join(hot_keys_df, join_keys, "left_anti").join(lookup_df, join_keys, "left")
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_by: Sequence[str],
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner join to a lookup in a stateful stream, where Spark cannot split hot keys at runtime.

    A lookup too large to broadcast is replicated across salt buckets, and the input is salted by `salt_by` to
    distribute each key over multiple tasks.
    """
    small_df = materialize_if_small(lookup_df, max_rows)
    if small_df is not None:
        return df.join(broadcast(small_df), join_key)
    salted_lookup_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    return (
        df.withColumn("_salt", pmod(F.hash(*salt_by), NUM_SALT_BUCKETS))
        .join(salted_lookup_df, [join_key, "_salt"])
        .drop("_salt")
    )
