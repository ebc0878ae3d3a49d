"""Benchmark decontamination: search a positional index of the training documents for benchmark n-grams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from quoteloom.folders import materialize, temporary_folder
from quoteloom.llm.postings import PositionalIndex
from quoteloom.llm.rows import row_key

WINDOW_WORDS = 10


def contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit` and the matched benchmark `items` for each indexed `row`.

    The benchmark has `item_id` and `text` columns. An item shorter than `window_words` is treated as a single n-gram,
    and one that is null or has no words matches nothing.

    `n_hit` counts the words covered by a matching n-gram. `items` holds the distinct item ids as sorted strings; an
    item with a null id counts toward `n_hit` but is not listed. Rows with null or duplicate ids are each evaluated on
    their own text, and duplicate rows are reported once per occurrence.
    """
    matches = index.search(
        benchmark.select(col("item_id").alias("query_id"), "text"), window_words, slop
    )
    hits = matches.groupBy("row").agg(
        _count_covered_positions(collect_set(struct("start", "end"))).alias("n_hit"),
        sort_array(collect_set("query_id")).alias("items"),
    )
    n_hit = zeroifnull("n_hit").alias("n_hit")
    items = coalesce("items", array()).alias("items")
    return (
        index.documents()
        .join(hits, "row", "left")
        .select("row", "row.doc_id", "n_words", n_hit, items)
    )


def scan_for_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Compute `contamination` for unindexed documents, using a temporary index that is deleted afterwards."""
    with temporary_folder(docs.sparkSession, "postings") as temp_dir:
        index = PositionalIndex.build(docs, f"{temp_dir}/index")
        return materialize(
            contamination(index, benchmark, window_words, slop), "contamination"
        )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop rows that contain a benchmark n-gram. The remaining rows are unchanged and keep all their columns."""
    contaminated = scan_for_contamination(docs, benchmark, window_words, slop).filter(
        col("n_hit") > 0
    )
    contaminated = materialize(contaminated.select("row").distinct(), "contaminated")
    return docs.join(contaminated, row_key(docs) == contaminated["row"], "left_anti")


def _count_covered_positions(intervals: Column) -> Column:
    """Count the positions covered by at least one interval."""

    def add_interval(acc: Column, interval: Column) -> Column:
        max_end = greatest(acc["reach"], interval["end"])
        newly_covered = max_end - greatest(acc["reach"], interval["start"])
        return struct(
            max_end.alias("reach"), (acc["total"] + newly_covered).alias("total")
        )

    zero = lit(0).cast("long")
    return aggregate(
        sort_array(intervals),
        struct(zero.alias("reach"), zero.alias("total")),
        add_interval,
    )["total"]
