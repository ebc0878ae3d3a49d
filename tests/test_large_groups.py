"""Tests for operators that split large groups, using low thresholds so that small inputs trigger splitting."""

from __future__ import annotations

import math
from itertools import accumulate, combinations, groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from quoteloom.audits.topic import offset_gaps
from quoteloom.operators.forest import EDGE_SCHEMA, spanning_forest
from quoteloom.operators.joins import (
    broadcast_if_small,
    hot_keys,
    join_lookup,
    left_join_skewed,
)
from quoteloom.operators.ordering import block_index, rank_rows, with_running_aggregate
from quoteloom.operators.quantiles import percentile_rank, values_at_ranks
from quoteloom.operators.tiles import compare_within_groups
from quoteloom.operators.versions import version_history
from quoteloom.plans.store import QUOTE_VERSIONS_SQL
from quoteloom.plans.topic_audits import OFFSET_GAPS_SQL
from quoteloom.sources.tables import read_table
from tests.builders import collect_column, frame, make_message, make_wire_quote
from tests.compare import assert_matches_sql, kruskal


@pytest.mark.parametrize(
    "combine, expected", [(F.sum, sum), (F.max, max), (F.min, min)]
)
def test_running_aggregate_accumulates_across_slices(spark, combine, expected):
    rng = Random(0)
    values = [rng.randrange(-99, 99) for _ in range(200)]
    rows = [
        (key, 3 * i - 100, value)
        for key in ("hot", None)
        for i, value in enumerate(values)
    ]
    result = with_running_aggregate(
        spark.createDataFrame(rows, "key string, at bigint, value bigint"),
        "so_far",
        combine,
        col("value"),
        keys=["key"],
        order=["at"],
        block=block_index("at", 10),
        slice_rows=8,
    )
    assert collect_column(result, "so_far", "key", "at") == 2 * list(
        accumulate(values, lambda *pair: expected(pair))
    )


def test_ranks_are_consecutive_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(300).selectExpr(
        "id", "if(id < 290, 'hot', NULL) AS key", "id % 2 AS tied"
    )
    ranked_df = rank_rows(df, keys=["key"], order=[desc("tied"), "id"]).orderBy(
        "key", desc("tied"), "id"
    )
    assert [(row.rank, row.group_size) for row in ranked_df.collect()] == [
        (i + 1, size) for size in (10, 290) for i in range(size)
    ]


def test_percentiles_are_exact(spark):
    rng = Random(0)
    values = sorted(
        rng.choice([0.0, -0.0, 1e300, -1e-300, rng.gauss(0, 5), rng.gauss(0, 5)])
        for _ in range(301)
    )
    df = spark.createDataFrame(
        [("a", value) for value in [*values, None]], ["key", "value"]
    )
    histogram = df.groupBy("key", "value").count()
    percentiles = (1, 20, 50, 80, 100)
    ranks = {
        f"p{percentile}": percentile_rank(percentile) for percentile in percentiles
    }
    result = values_at_ranks(
        histogram.withColumnRenamed("count", "n"), ["key"], ranks, slice_rows=5
    )
    assert result.collect() == [
        (
            "a",
            *(
                values[math.ceil(percentile * 301 / 100) - 1]
                for percentile in percentiles
            ),
        )
    ]


@pytest.mark.parametrize("block_width", [1, 7])
def test_versions_and_offset_gaps_are_independent_of_block_width(
    spark, awkward_dir, block_width
):
    messages = read_table(spark, awkward_dir, "quote_messages")
    assert_matches_sql(
        version_history(messages, 6, block_width), QUOTE_VERSIONS_SQL, awkward_dir
    )
    assert_matches_sql(offset_gaps(messages, block_width), OFFSET_GAPS_SQL, awkward_dir)


def test_quote_reverting_to_earlier_value_starts_new_version(spark):
    closes = Random(0).choices(["1", "1.0", "NaN", ""], k=200)
    messages = frame(
        spark,
        "quote_messages",
        [
            make_message(i, make_wire_quote(GiaDongCua=close))
            for i, close in enumerate(closes)
        ],
    )
    versions = version_history(messages, hot_rows=10, block_width=6)
    run_lengths = [
        len(list(run)) for _, run in groupby(closes, key=lambda close: close[:1])
    ]
    assert collect_column(versions, "n_messages", "version_no") == run_lengths
    assert collect_column(versions, "to_offset", "version_no") == [
        *accumulate(run_lengths[:-1]),
        None,
    ]


def test_broadcasts_only_within_row_limit(spark):
    df = spark.range(5)
    assert broadcast_if_small(df, max_rows=4) is df
    assert collect_column(broadcast_if_small(df, max_rows=5), "id") == [0, 1, 2, 3, 4]


def test_salted_lookup_join_matches_each_row_once(spark):
    df = spark.range(100).selectExpr("id", "least(id, 2) AS key")
    lookup_df = spark.createDataFrame([(1, "one"), (2, "hot")], ["key", "name"])
    assert (
        collect_column(
            join_lookup(df, lookup_df, "key", ["id"], max_rows=1), "name", "id"
        )
        == ["one"] + ["hot"] * 98
    )


def test_skewed_join_matches_plain_left_join(spark):
    df = spark.range(100).selectExpr("id", "if(id < 3, id, 3 + id % 2) AS key")
    lookup_df = spark.createDataFrame(
        [(1, "cold"), (3, "hot"), (9, "unused")], ["key", "name"]
    )
    joined_df = left_join_skewed(df, lookup_df, ["key"], hot_rows=10)
    assert sorted(joined_df.collect()) == sorted(
        df.join(lookup_df, "key", "left").collect()
    )


@pytest.mark.parametrize("max_rows", [100, 200_000])
def test_all_hot_keys_are_returned_regardless_of_row_limit(spark, max_rows):
    df = spark.range(120_001).selectExpr("id div 2 AS key")
    assert hot_keys(df, ["key"], hot_rows=1, max_rows=max_rows).count() == 60_000


def test_tiles_cover_each_pair_once_with_bounded_size(spark):
    groups = {"hot": [f"H{i:02}" for i in range(60)], "small": ["S1", "S2"]}
    members = spark.createDataFrame(
        [(group, code) for group in groups for code in groups[group]], ["group", "code"]
    )

    def emit_pairs(tile, mask):
        a, b = np.nonzero(mask)
        return pa.table(
            {
                "a": tile["code"].take(a),
                "b": tile["code"].take(b),
                "size": np.full(len(a), len(tile)),
            }
        )

    pairs = compare_within_groups(
        members, ["group"], members, emit_pairs, "a string, b string, size bigint", 8
    ).collect()
    assert sorted(row[:2] for row in pairs) == [
        pair for codes in groups.values() for pair in combinations(codes, 2)
    ]
    assert max(row.size for row in pairs) < 30


@pytest.mark.parametrize("edges_per_task", [3, 1000])
def test_spanning_forest_edges_and_components_match_kruskal(spark, edges_per_task):
    rng = Random(0)
    chain = [(1, f"C{i:02}", f"C{i + 1:02}", float(i % 9)) for i in range(30)]
    pairs = rng.sample(list(combinations([f"N{i:02}" for i in range(60)], 2)), 70)
    edges = chain + [(2, a, b, float(rng.randrange(-2, 3))) for a, b in pairs]
    expected, components = kruskal(edge[1:] for edge in edges)

    forest = spanning_forest(
        spark.createDataFrame(edges, EDGE_SCHEMA), edges_per_task
    ).collect()
    assert sorted((edge.code_a, edge.code_b, edge.weight) for edge in forest) == sorted(
        expected
    )
    labels = {(edge.tree, components[edge.code_a]) for edge in forest}
    assert len(labels) == len(dict(labels)) == len(set(components.values()))
