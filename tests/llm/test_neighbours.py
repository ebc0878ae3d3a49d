from __future__ import annotations

import numpy as np
import pytest

from quoteloom.llm.neighbours import build_index, measure_recall, nearest_neighbours
from quoteloom.llm.queries import nearest_vectors
from tests.llm.corpora import frame, stored

SCHEMA = "vec_id long, embedding array<float>"


def compute_recall(results, rows):
    """Return recall@5 against a brute-force search, asserting that scores and their ordering are exact."""
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], np.float32).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = []
    for query_idx in np.flatnonzero(ids % 50 == 0):
        scores = dict(
            zip(
                np.delete(ids, query_idx),
                np.delete(
                    (unit_vectors * unit_vectors[query_idx]).sum(axis=1), query_idx
                ),
            )
        )
        neighbours = sorted(row for row in results if row.query_id == ids[query_idx])
        assert [row.rank for row in neighbours] == [1, 2, 3, 4, 5]
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in neighbours] == pytest.approx(
            [scores[row.vec_id] for row in neighbours], abs=1e-14
        )
        expected_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:5]
        hits += [row.vec_id in expected_ids for row in neighbours]
    return np.mean(hits)


def test_recall_on_random_vectors_across_shards_and_blocks(spark):
    rows = list(enumerate(np.random.default_rng(1).normal(size=(8000, 64)).tolist()))
    vectors_df = frame(spark, rows, SCHEMA)
    index = build_index(vectors_df, shard_vectors=4096)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    assert (
        compute_recall(
            nearest_neighbours(index, queries_df, 5, block_queries=60).collect(), rows
        )
        >= 0.95
    )

    low_probe_recall = compute_recall(
        nearest_neighbours(index, queries_df, 5, probed=16).collect(), rows
    )
    assert low_probe_recall < 1 and measure_recall(
        index, queries_df, 5, probed=16
    ) == pytest.approx(low_probe_recall)


def test_recall_on_single_full_shard(spark):
    rows = list(enumerate(np.random.default_rng(3).normal(size=(21_000, 64)).tolist()))
    vectors_df = frame(spark, rows, SCHEMA)
    index = build_index(vectors_df)
    assert (
        index.n_shards == 1
        and measure_recall(index, vectors_df.filter("vec_id % 200 = 0"), 5) >= 0.95
    )


def test_neighbours_are_deduplicated_by_id(spark):
    duplicate_id_rows = [(7, [1.0, i / 1000]) for i in range(600)]
    vectors_df = frame(
        spark,
        [(0, [1.0, 0.0]), *duplicate_id_rows, (8, [0.0, 1.0]), (9, [-1.0, 0.0])],
        SCHEMA,
    )
    neighbours_df = nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id = 0"), 3
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 7, 1.0),
        (0, 2, 8, 0.0),
        (0, 3, 9, -1.0),
    ]


def test_ties_between_duplicate_vectors_break_by_smallest_id(spark):
    random_vectors = np.random.default_rng(2).normal(size=(1500, 8)).tolist()
    vectors_df = frame(
        spark,
        [(i, [1.0] * 8 if i % 2 == 0 else random_vectors[i]) for i in range(1500)],
        SCHEMA,
    )
    neighbours_df = nearest_neighbours(
        build_index(vectors_df, shard_vectors=800), vectors_df.filter("vec_id = 4"), 3
    )
    assert [row.vec_id for row in sorted(neighbours_df.collect())] == [0, 2, 6]


def test_results_are_independent_of_block_size_and_storage_precision(spark):
    rows = [
        (i // 2, vector)
        for i, vector in enumerate(
            np.random.default_rng(4).normal(size=(1200, 16)).tolist()
        )
    ]
    float_df = frame(spark, rows, SCHEMA)
    double_df = float_df.selectExpr("vec_id", "cast(embedding as array<double>)")
    float_index = build_index(float_df, shard_vectors=400)
    double_index = build_index(double_df, shard_vectors=400)
    assert (
        float_index.shards.selectExpr("sum(length(vectors))").first()[0]
        == 1200 * 16 * 4
    )

    single_block_rows = nearest_neighbours(
        float_index, float_df.filter("vec_id < 10"), 5
    ).collect()
    multi_block_rows = nearest_neighbours(
        double_index, double_df.filter("vec_id < 10"), 5, block_queries=7
    ).collect()
    assert len(single_block_rows) == 50 and sorted(single_block_rows) == sorted(
        multi_block_rows
    )


def test_invalid_vectors_are_ignored(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [3e30, 4e30]),
        (2, [0.0, 1e-30]),
        (2, [-1.0, 0.0]),
    ]
    vectors_df = frame(
        spark, [*rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)], SCHEMA
    )
    neighbours_df = nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id = 0 or vec_id >= 10"), 5
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 1, pytest.approx(0.6)),
        (0, 2, 2, 0.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_candidates(spark, rows):
    vectors_df = frame(spark, rows, SCHEMA)
    assert nearest_neighbours(build_index(vectors_df), vectors_df, 5).collect() == []


def test_empty_index_returns_no_neighbours(spark):
    index = build_index(frame(spark, [], SCHEMA))
    assert (
        nearest_neighbours(index, frame(spark, [(0, [1.0])], SCHEMA), 5).collect() == []
    )


def test_nearest_vectors_query_meets_recall_target(spark, sample_dir):
    rows = stored(sample_dir, "embeddings", "vec_id", "embedding")
    assert compute_recall(nearest_vectors(spark, sample_dir).collect(), rows) >= 0.95
