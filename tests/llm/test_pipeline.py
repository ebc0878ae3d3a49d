from __future__ import annotations

import zlib

from corpus_pipeline import STAGES, run
from quoteloom.folders import materialize
from tests.llm.corpora import frame, make_edge_case_rows, stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_handles_target_case_and_preserves_clean_documents(
    spark, sample_dir
):
    texts = dict(stored(sample_dir, "documents", "doc_id", "text"))
    labels = stored(sample_dir, "labels", "doc_id", "quality")
    retained_ids = {
        row.doc_id for row in run(spark, sample_dir).select("doc_id").collect()
    }
    assert 0.6 * len(texts) < len(retained_ids) < 0.9 * len(texts)
    clean_texts = [
        texts[i]
        for i, quality in labels
        if quality
        and i in retained_ids
        and len(texts[i]) > 2000
        and "@" not in texts[i]
    ]

    # Synthetic cases: low-quality text, a duplicate, benchmark contamination and an obfuscated email address.
    benchmark_text = stored(sample_dir, "benchmark", "text")[0][0]
    obfuscated_email = "jo [at] example [dot] com"
    input_texts = [
        clean_texts[0],
        "SPAM!! " * 300,
        clean_texts[0] + " ",
        f"{clean_texts[1]} {benchmark_text}",
        f"{clean_texts[2]} {obfuscated_email}",
    ]
    docs_df = frame(
        spark,
        [
            (*row, None, None, None)
            for row in [*enumerate(input_texts), *make_edge_case_rows()]
        ],
        SCHEMA,
    )
    input_columns = docs_df.columns
    for (name, stage), expected_ids in zip(
        STAGES, [[0, 2, 3, 4], [0, 3, 4], [0, 4], [0, 4]]
    ):
        docs_df = materialize(stage(spark, docs_df, sample_dir), name)
        retained_rows = (
            docs_df.filter("doc_id between 0 and 4").orderBy("doc_id").collect()
        )
        assert (docs_df.columns, [row.doc_id for row in retained_rows]) == (
            input_columns,
            expected_ids,
        )
    assert [(row.text, row.n_chars) for row in retained_rows] == [
        (t, len(t)) for t in (clean_texts[0], f"{clean_texts[2]} <EMAIL>")
    ]

    pieces = STAGES[-1][1](spark, docs_df, sample_dir).collect()
    assert sum(piece.start == 0 for piece in pieces) == docs_df.count()
    assert all(zlib.crc32(piece.ids) == piece.ids_crc32 for piece in pieces)


def test_empty_input(spark, sample_dir):
    assert all(
        stage(spark, frame(spark, [], SCHEMA), sample_dir).collect() == []
        for _, stage in STAGES
    )
