"""Quote versioning: select the latest version, deduplicate by matched volume, or build the full version history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from quoteloom.folders import materialize
from quoteloom.operators.joins import HOT_KEY_ROWS, hot_keys
from quoteloom.operators.lenient import usable_quotes
from quoteloom.operators.ordering import block_index, balanced_block_width
from quoteloom.schema import (
    LOG_ORDER,
    MEASURE_COLUMNS,
    QUOTE_KEY,
    WAREHOUSE_COLUMNS,
    WAREHOUSE_NUMERIC_COLUMNS,
)

_MATCHED_VOLUME = "khoi_luong_khop_lenh"


def latest_versions(messages: DataFrame) -> DataFrame:
    """Return each quote's latest version in log order, with `n_messages` and `corrected` (differs from the first)."""
    measures = struct(*MEASURE_COLUMNS)
    position = struct(*LOG_ORDER)
    summary = (
        usable_quotes(messages)
        .groupBy(*QUOTE_KEY)
        .agg(
            min_by(measures, position).alias("first"),
            max_by(measures, position).alias("last"),
            count("*").alias("n_messages"),
        )
    )
    return summary.select(
        "ngay",
        "last.*",
        "code",
        "n_messages",
        (col("first") != col("last")).alias("corrected"),
    )


def version_history(
    messages: DataFrame, hot_rows: int = HOT_KEY_ROWS, block_width: int | None = None
) -> DataFrame:
    """Return every version of each quote with its effective offset range. Reverting to old values is a new version.

    A version is a run of consecutive messages with equal measures. For hot keys with more than `hot_rows` messages,
    runs are computed per offset block and then merged, so that no single task processes all of a key's messages.
    """
    quotes = materialize(usable_quotes(messages), "quotes")
    skewed_keys = hot_keys(quotes, QUOTE_KEY, hot_rows)
    non_skewed = (
        quotes
        if skewed_keys is None
        else quotes.join(skewed_keys, list(QUOTE_KEY), "left_anti")
    )
    versions = _runs_within_blocks(non_skewed, lit(0)).withColumn(
        "version_no", col("run_no").cast("bigint")
    )
    if skewed_keys is not None:
        block = block_index(
            "msg_offset", block_width or balanced_block_width(quotes, "msg_offset")
        )
        runs = materialize(
            _runs_within_blocks(
                quotes.join(skewed_keys, list(QUOTE_KEY), "left_semi"), block
            ),
            "runs",
        )
        versions = versions.unionByName(
            _merge_runs_across_blocks(runs), allowMissingColumns=True
        )
    return versions.select(
        "ngay",
        "measures.*",
        "code",
        "version_no",
        "from_offset",
        "to_offset",
        "n_messages",
    )


def _merge_runs_across_blocks(runs: DataFrame) -> DataFrame:
    """Assign version numbers across blocks. Only a block's first and last runs can span blocks and need merging."""
    run_no = col("run_no")
    is_boundary = (run_no == 1) | (run_no == col("n_runs"))

    quote_window = Window.partitionBy(*QUOTE_KEY).orderBy("block", "run_no")
    is_continuation = col("measures").eqNullSafe(lag("measures").over(quote_window))
    # The increment for a block's last run also counts the interior runs before it.
    version_increment = (
        when(run_no > 1, run_no - 1).when(is_continuation, 0).otherwise(1)
    )
    boundary_runs = (
        runs.filter(is_boundary)
        .withColumn(
            "to_offset", coalesce("to_offset", lead("from_offset").over(quote_window))
        )
        .withColumn("begun", version_increment)
        .withColumn("version_no", F.sum("begun").over(quote_window))
    )
    merged_runs = boundary_runs.groupBy(*QUOTE_KEY, "version_no").agg(
        min_by("measures", "block").alias("measures"),
        F.min("from_offset").alias("from_offset"),
        max_by("to_offset", "block").alias("to_offset"),
        F.sum("n_messages").alias("n_messages"),
    )

    block_starts = boundary_runs.filter((run_no == 1) & (col("n_runs") > 2)).select(
        *QUOTE_KEY, "block", "version_no"
    )
    interior_runs = (
        runs.filter(~is_boundary)
        .join(block_starts, [*QUOTE_KEY, "block"])
        .withColumn("version_no", col("version_no") + run_no - 1)
    )
    return merged_runs.unionByName(interior_runs.select(merged_runs.columns))


def _runs_within_blocks(quotes: DataFrame, block: Column) -> DataFrame:
    """Collapse consecutive duplicates into runs per quote and block. `to_offset` is null for a block's last run."""
    block_window = Window.partitionBy(*QUOTE_KEY, "block").orderBy(*LOG_ORDER)
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    messages = quotes.select(
        *QUOTE_KEY,
        *LOG_ORDER,
        struct(*MEASURE_COLUMNS).alias("measures"),
        block.alias("block"),
    )
    run_starts = messages.withColumns(
        {
            "repeats": col("measures").eqNullSafe(lag("measures").over(block_window)),
            "message_no": row_number().over(block_window),
            "block_size": count("*").over(full_block_window),
        }
    ).filter(~col("repeats"))
    next_start = coalesce(lead("message_no").over(block_window), col("block_size") + 1)
    return run_starts.select(
        *QUOTE_KEY,
        "block",
        "measures",
        row_number().over(block_window).alias("run_no"),
        count("*").over(full_block_window).alias("n_runs"),
        col("msg_offset").alias("from_offset"),
        lead("msg_offset").over(block_window).alias("to_offset"),
        (next_start - col("message_no")).alias("n_messages"),
    )


def deduplicate_quotes(warehouse: DataFrame) -> DataFrame:
    """Keep the row with the highest matched volume per symbol and date, as it covers the most of the trading session.

    Ties are broken by the other numeric columns in order, highest first. Rows with a null symbol are dropped.
    """
    deduped = (
        warehouse.filter(col("code").isNotNull())
        .groupBy(*QUOTE_KEY)
        .agg(_max_by_matched_volume().alias("fullest"))
    )
    return deduped.select(*QUOTE_KEY, "fullest.*").select(*WAREHOUSE_COLUMNS)


def deduplicate_quotes_with_counts(warehouse: DataFrame) -> DataFrame:
    """Deduplicate like `deduplicate_quotes`, adding the number of stored rows and distinct versions per quote."""
    versions = (
        warehouse.filter(col("code").isNotNull()).groupBy(*WAREHOUSE_COLUMNS).count()
    )
    deduped = versions.groupBy(*QUOTE_KEY).agg(
        _max_by_matched_volume().alias("fullest"),
        F.sum("count").alias("n_rows"),
        count("*").alias("n_versions"),
    )
    return deduped.select("*", "fullest.*").select(
        *WAREHOUSE_COLUMNS, "n_rows", "n_versions"
    )


def _max_by_matched_volume() -> Column:
    return F.max(
        struct(
            _MATCHED_VOLUME,
            *(name for name in WAREHOUSE_NUMERIC_COLUMNS if name != _MATCHED_VOLUME),
        )
    )
