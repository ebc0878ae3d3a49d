from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quoteloom.llm.boosting import BoostedTrees, fit_boosted_trees
from quoteloom.llm.quality import (
    FEATURE_NAMES,
    drop_low_quality,
    fit_quality_model,
    quality_score,
    extract_text_features,
)
from quoteloom.llm.queries import quality_scores
from tests.llm.corpora import (
    to_multiset,
    frame,
    make_edge_case_rows,
    generate_text,
    stored,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_flattened_tree_traversal_follows_split_thresholds():
    model = BoostedTrees(
        np.array([[0, 1, 1]]),
        np.array([[0.0, 5, 7]]),
        np.log([[1 / 9, 1 / 3, 3, 9]]),
        0.0,
    )
    assert model.probabilities(
        np.array([[0, 5], [0, 6], [1, 7], [1, 8]])
    ) == pytest.approx([0.1, 0.25, 0.75, 0.9])


def test_learned_feature_interaction_generalizes_to_unseen_rows():
    features = np.random.default_rng(1).normal(size=(4000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > -0.2)).astype(float)
    predictions = (
        fit_boosted_trees(features[:3000], labels[:3000]).probabilities(features[3000:])
        >= 0.5
    )
    assert (predictions == labels[3000:]).mean() > 0.97


def test_text_features_match_expected_values_regardless_of_batch():
    text = "Go go go.\nGo go go.\n42 #"
    feature_matrix = extract_text_features(pa.array([None, text, "", "Go go"]))
    features = dict(zip(FEATURE_NAMES, feature_matrix[1]))
    assert (
        features["words"],
        features["repeated_words"],
        features["repeated_pairs"],
    ) == (8, 3 / 8, 2 / 7)
    assert (
        features["repeated_lines"],
        features["finished_lines"],
        features["digits"],
    ) == (1 / 3, 2 / 3, 2 / 17)
    assert (
        not feature_matrix[[0, 2]].any()
        and (feature_matrix[1] == extract_text_features(pa.array([text]))[0]).all()
    )


def test_scores_edge_case_rows_and_drops_low_quality_documents(spark):
    rows = [
        (i, generate_text(i, 50) if i % 2 else "spam " * 50) for i in range(80)
    ] + make_edge_case_rows()
    labels = [(i, i % 2) for i in range(60)] + [
        (1, 1),
        (3, 0),
        (None, 1),
        (61, None),
        (12345, 0),
        (9005, 1),
    ]
    docs_df = frame(spark, rows)
    model = fit_quality_model(
        docs_df, frame(spark, labels, LABELS_SCHEMA), max_training_rows=50
    )
    scores = docs_df.select("doc_id", quality_score(model)).collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[9001] == dict(scores)[9002]

    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(
        filtered_df.filter("doc_id between 0 and 79").select("doc_id")
    ) == to_multiset(zip(range(1, 80, 2)))


def test_score_defaults_to_one_half_without_labels(spark):
    model = fit_quality_model(frame(spark, []), frame(spark, [], LABELS_SCHEMA))
    assert frame(spark, [(1, "a")]).select(quality_score(model)).first()[0] == 0.5
    assert drop_low_quality(frame(spark, []), model).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scores = quality_scores(spark, sample_dir).collect()
    labels = dict(stored(sample_dir, "labels", "doc_id", "quality"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scores
    )
    held_out_preds = {
        row.doc_id: row.predicted
        for row in scores
        if row.held_out and row.doc_id in labels
    }
    for label in (0, 1):
        assert (
            np.mean(
                [
                    held_out_preds[doc_id] == label
                    for doc_id in held_out_preds
                    if labels[doc_id] == label
                ]
            )
            > 0.85
        )

    flipped_labels = [
        label ^ (doc_id in held_out_preds) for doc_id, label in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "quality": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert to_multiset(quality_scores(spark, str(tmp_path))) == to_multiset(scores)
