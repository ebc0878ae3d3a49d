from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
import tokenizers

from quoteloom.llm import token_ledger
from quoteloom.llm.queries import token_totals
from quoteloom.llm.token_ledger import TokenLedger
from quoteloom.llm.tokens import TOKENIZER_DIR_ENV_VAR, Tokenizer
from tests.llm.corpora import to_multiset, frame, make_edge_case_rows, stored

COUNTS_SCHEMA = "doc_id long, source string, lang string, tokenizer string, n_bytes long, n_tokens long"
FIRST_BATCH = [
    (1, "web", "en", "v1", 40, 10),
    (2, "web", "en", "v1", 80, 20),
    (2, "web", "en", "v2", 80, 25),
]


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path / "ledger"))


def test_totals_reflect_inserts_updates_and_deletes(spark, ledger):
    ledger.commit(
        "load",
        frame(spark, [*FIRST_BATCH, (3, "news", None, "v1", 4, 1)], COUNTS_SCHEMA),
    )
    updated_rows = [
        (1, "web", "en", "v1", 44, 11),
        (3, "news", "de", "v1", 4, 1),
        FIRST_BATCH[1],
    ]
    ledger.commit("revise", frame(spark, updated_rows, COUNTS_SCHEMA))
    news_totals = ("news", "de", "v1", 1, 4, 1)
    assert to_multiset(ledger.totals()) == to_multiset(
        [("web", "en", "v1", 2, 124, 31), ("web", "en", "v2", 1, 80, 25), news_totals]
    )
    assert to_multiset(ledger.deltas().filter("n_docs < 1")) == to_multiset(
        [(1, "web", "en", "v1", 0, 4, 1), (3, "news", None, "v1", -1, -4, -1)]
    )

    deletes_df = frame(spark, [(1,), (2,), (2,), (99,), (None,)], "doc_id long")
    ledger.commit(
        "delete",
        frame(spark, [(1, "web", "en", "v2", 8, 2)], COUNTS_SCHEMA),
        deletes_df,
    )
    ledger.commit("delete again", deleted=deletes_df.filter("doc_id = 2"))
    assert to_multiset(ledger.totals()) == to_multiset(
        [("web", "en", "v2", 1, 8, 2), news_totals]
    )


def test_commit_is_atomic_and_idempotent(spark, ledger, monkeypatch):
    counts_df = frame(
        spark, [FIRST_BATCH[0], (None, "web", "en", "v1", 4, 1)], COUNTS_SCHEMA
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(token_ledger, "create_marker", lambda *_: 1 / 0)
        ledger.commit("day 1/*", counts_df)
    assert ledger.totals().collect() == []

    assert ledger.commit("day 1/*", counts_df)
    assert ledger.commit("day 2", deleted=counts_df)
    assert not ledger.commit("day 1/*", counts_df)
    assert to_multiset(ledger.totals()) == to_multiset([("web", "en", "v1", 1, 4, 1)])


def test_commit_skips_reading_batches_outside_its_id_range(spark, ledger, tmp_path):
    ledger.commit(
        "low ids",
        frame(spark, [(-5, *FIRST_BATCH[0][1:]), FIRST_BATCH[1]], COUNTS_SCHEMA),
    )
    for file in tmp_path.glob("ledger/batches/*/deltas/*.parquet"):
        file.write_text("corrupted on purpose for the test")
    ledger.commit(
        "high ids", frame(spark, [(3, "web", "en", "v1", 4, 1)], COUNTS_SCHEMA)
    )
    ledger.commit(
        "revised",
        frame(
            spark, [(3, "web", "en", "v1", 8, 2)], COUNTS_SCHEMA.replace("long", "int")
        ),
    )
    assert to_multiset(ledger.totals()) == to_multiset(
        [("web", "en", "v1", 3, 128, 32)]
    )


def test_change_stream_is_applied_exactly_once_despite_crash_after_commit(
    spark, ledger, tmp_path, monkeypatch
):
    schema = "doc_id long, revision long, deleted boolean, source string, lang string, text string"
    input_dir = tmp_path / "inbox"
    word_tokenizer = Tokenizer(spark, "word_bpe_49k.json", by_word=True)

    def process_changes(*changes):
        rows = [(*change[:3], "web", "en", change[3]) for change in changes]
        frame(spark, rows, schema).write.mode("append").parquet(str(input_dir))
        stream_df = spark.readStream.schema(schema).parquet(str(input_dir))
        ledger.follow(
            stream_df, [word_tokenizer], str(tmp_path / "progress")
        ).awaitTermination()
        return [(row.n_docs, row.n_tokens) for row in ledger.totals().collect()]

    initial_changes = [
        (1, 1, False, "a"),
        (1, 2, None, "a b c"),
        (2, 1, False, "a b"),
        (3, 1, False, None),
    ]
    assert process_changes(*initial_changes, (None, 1, False, "a")) == [(3, 5)]
    with (
        monkeypatch.context() as patch,
        pytest.raises(Exception, match="division by zero"),
    ):
        create_marker = token_ledger.create_marker
        patch.setattr(
            token_ledger, "create_marker", lambda *args: create_marker(*args) or 1 / 0
        )
        process_changes((1, 3, False, "a"), (2, 2, False, "a"), (2, 2, True, None))
    assert process_changes((4, 1, False, "a b c d")) == [(3, 5)]
    assert len(list(tmp_path.glob("ledger/commits/0*"))) == 3


def test_empty_batch_leaves_totals_unchanged(spark, ledger):
    assert (
        ledger.commit("empty", frame(spark, [], COUNTS_SCHEMA))
        and ledger.totals().collect() == []
    )


def test_token_totals_match_reference_counts_including_edge_cases(
    spark, sample_dir, tmp_path
):
    rows = stored(sample_dir, "documents", "doc_id", "text", "source", "lang")
    rows += [(*row, None, None) for row in make_edge_case_rows()]
    docs_df = frame(spark, rows, "doc_id long, text string, source string, lang string")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    expected = defaultdict(int)
    for name in ("byte_bpe_50k", "word_bpe_49k"):
        tokenizer = tokenizers.Tokenizer.from_file(
            f"{os.environ[TOKENIZER_DIR_ENV_VAR]}/{name}.json"
        )
        tokenizer.encode_special_tokens = name == "byte_bpe_50k"
        encodings = tokenizer.encode_batch_fast(
            [row[1] or "" for row in rows], add_special_tokens=False
        )
        for (_, text, *group_key), encoding in zip(rows, encodings):
            expected[*group_key, name] += np.array(
                [1, len((text or "").encode()), len(encoding)]
            )
    totals = token_totals(spark, str(tmp_path)).collect()
    assert to_multiset(
        (*row[:2], row.tokenizer.partition("@")[0], *row[3:]) for row in totals
    ) == to_multiset((*group_key, *sums) for group_key, sums in expected.items())
