"""Merge rows into the per-symbol histories. Dates are compared as strings, and stored rows are never overwritten."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    map_from_arrays,
    map_keys,
    row_number,
    size,
    sort_array,
    struct,
)

from quoteloom.folders import materialize
from quoteloom.functions.cells import empty_as_null
from quoteloom.functions.csv_text import join_columns, split_cells
from quoteloom.operators.joins import hot_keys
from quoteloom.operators.ordering import (
    SLICE_ROWS,
    block_index,
    keep_first,
    with_running_aggregate,
)
from quoteloom.operators.pages import FETCH_ORDER
from quoteloom.schema import CELL_COLUMNS, MEASURE_COLUMNS, PACKED_COLUMN, QUOTE_KEY

FILE_ORDER = ("saved_at", "file_id", "record_no")


def blank_cells_as_null(history_df: DataFrame) -> DataFrame:
    return history_df.withColumns(
        {name: empty_as_null(col(name)) for name in CELL_COLUMNS}
    )


def pack(df: DataFrame) -> DataFrame:
    """Concatenate the measures into `PACKED_COLUMN` to reduce per-column overhead in sorts and shuffles."""
    if PACKED_COLUMN in df.columns:
        return df
    return df.withColumn(
        PACKED_COLUMN,
        join_columns([col(name).cast("string") for name in MEASURE_COLUMNS]),
    ).drop(*MEASURE_COLUMNS)


def unpack_measures(df: DataFrame) -> DataFrame:
    """Split `PACKED_COLUMN` back into measure columns, converting empty values to null."""
    if PACKED_COLUMN not in df.columns:
        return df
    measures = {
        name: empty_as_null(col(PACKED_COLUMN)[index])
        for index, name in enumerate(MEASURE_COLUMNS)
    }
    return (
        df.withColumn(PACKED_COLUMN, split_cells(col(PACKED_COLUMN)))
        .withColumns(measures)
        .drop(PACKED_COLUMN)
    )


def stack(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Union stored and incoming rows by column name. Only stored rows have a `line_no`."""
    return stored_df.unionByName(incoming_df, allowMissingColumns=True)


def count_rows_by_symbol(df: DataFrame) -> DataFrame:
    """Count rows per `code` as `n_rows`. If `extras` exists, also group by its keys and keep them with empty values."""
    n_rows = count("*").alias("n_rows")
    if "extras" not in df.columns:
        return df.groupBy("code").agg(n_rows)
    counts_df = df.groupBy("code", map_keys("extras").alias("names")).agg(n_rows)
    blank_extras = map_from_arrays("names", array_repeat(lit(""), size("names")))
    return counts_df.select("code", blank_extras.alias("extras"), "n_rows")


def merge(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    incoming_order: tuple[str, ...] = FETCH_ORDER,
    incoming_tally: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate by symbol and date string, preferring stored rows over incoming ones, and reassign `line_no`.

    Both steps share one shuffle. Only symbols too large for one task are partitioned by date first. Pass the output of
    `count_rows_by_symbol` as `incoming_tally` to detect these skewed symbols without scanning the incoming rows.
    """
    combined_df = stack(stored_df, incoming_df)
    order = _stored_first_order(incoming_order)
    if incoming_tally is None:
        incoming_tally = incoming_df.withColumn("n_rows", lit(1))
    counts_df = stack(stored_df.withColumn("n_rows", lit(1)), incoming_tally)
    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct("code")
    keyed_df = combined_df.withColumn("_symbol", join_key)
    hot_keys_df = hot_keys(
        counts_df.withColumn("_symbol", join_key),
        ["_symbol"],
        SLICE_ROWS,
        weight="n_rows",
    )
    if hot_keys_df is None:
        return _merge_whole_symbols(combined_df, order)
    deduplicated_df = keep_first(
        keyed_df.join(hot_keys_df, "_symbol", "left_semi").drop("_symbol"),
        QUOTE_KEY,
        order,
    )
    # Materialize first: renumbering scans its input twice, and the stored rows come from many small files.
    renumbered_df = renumber(materialize(deduplicated_df, "merged"), incoming_order)
    return _merge_whole_symbols(
        keyed_df.join(hot_keys_df, "_symbol", "left_anti").drop("_symbol"), order
    ).unionByName(renumbered_df)


def renumber(df: DataFrame, incoming_order: tuple[str, ...] = ()) -> DataFrame:
    """Renumber each symbol's rows from 1: rows with an existing `line_no` first, then the rest in `incoming_order`.

    The last column of `incoming_order` must be an integer. The result is partitioned by symbol, ready to be written.
    """
    block = [col("line_no").isNull(), block_index("line_no")]
    if incoming_order:
        block += [*incoming_order[:-1], block_index(incoming_order[-1])]
    order = _stored_first_order(incoming_order)
    n_partitions = _num_write_partitions(df)
    numbered_df = with_running_aggregate(
        df,
        "new_line_no",
        F.sum,
        lit(1),
        keys=["code"],
        order=order,
        block=struct(*block),
        tasks=n_partitions,
    )
    return numbered_df.drop("line_no").withColumnRenamed("new_line_no", "line_no")


def collect_extra_column_names(df: DataFrame) -> DataFrame:
    """Collect the sorted, distinct `extras` keys per `code` into `names`, omitting symbols that have none."""
    names_df = df.select("code", explode(map_keys("extras")).alias("name"))
    return names_df.groupBy("code").agg(sort_array(collect_set("name")).alias("names"))


def with_extra_column_names(df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Add each symbol's extra column `names` from `headers_df`, the output of `collect_extra_column_names`."""
    return df.join(headers_df, "code", "left").withColumn(
        "names", coalesce("names", array())
    )


def find_new_rows(stored_df: DataFrame, fetched_df: DataFrame) -> DataFrame:
    """Return the first fetched row for each new (symbol, date string) key, continuing each symbol's `line_no`."""
    deduplicated_df = keep_first(
        stack(stored_df.select(*QUOTE_KEY, "line_no"), fetched_df),
        QUOTE_KEY,
        _stored_first_order(FETCH_ORDER),
    )
    last_lines_df = stored_df.groupBy("code").agg(F.max("line_no").alias("last_line"))
    new_df = deduplicated_df.filter(col("line_no").isNull()).join(
        last_lines_df, "code", "left"
    )
    line_no = col("line_no") + coalesce("last_line", lit(0))
    return (
        renumber(new_df, FETCH_ORDER).withColumn("line_no", line_no).drop("last_line")
    )


def _merge_whole_symbols(df: DataFrame, order: list[str | Column]) -> DataFrame:
    deduplicated_df = keep_first(
        df.repartition(_num_write_partitions(df), "code"), QUOTE_KEY, order
    )
    line_no = (
        row_number().over(Window.partitionBy("code").orderBy(*order)).cast("bigint")
    )
    return deduplicated_df.select(
        *(name for name in df.columns if name != "line_no"), line_no.alias("line_no")
    )


def _num_write_partitions(df: DataFrame) -> int:
    # Write time is dominated by the many small files, so use full parallelism even for a small history.
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _stored_first_order(incoming_order: tuple[str, ...]) -> list[str | Column]:
    return [col("line_no").asc_nulls_last(), *incoming_order]
