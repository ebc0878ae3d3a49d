from __future__ import annotations

import os
import subprocess
import sys
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from quoteloom.llm.cutting_stock import plan_bins, solve_lp_relaxation
from quoteloom.llm.packing import assemble_sequences, pack, assign_pieces_to_sequences
from quoteloom.llm.queries import packed_pieces
from quoteloom.llm.tables import WORD_TOKENIZER, build_training_chunks
from quoteloom.llm.tokens import TOKENIZER_DIR_ENV_VAR, Tokenizer
from tests.llm.corpora import to_multiset, frame, make_edge_case_rows, stored


def expected_pieces(rows):
    tokenizer = tokenizers.Tokenizer.from_file(
        f"{os.environ[TOKENIZER_DIR_ENV_VAR]}/{WORD_TOKENIZER}"
    )
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(token_ids), 4096):
            piece = token_ids[start : start + 4096]
            yield doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(token_ids)


def sequence_lengths(pieces):
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert (
        sorted(lengths) == list(range(len(lengths))) and max(lengths.values()) <= 4096
    )
    return list(lengths.values())


def test_column_generation_outperforms_greedy_packing():
    # First-fit decreasing needs 11/9 of the optimal bin count on this family of inputs (Johnson, 1973).
    sizes = np.array([23, 26, 27, 51])
    demand = np.array([12, 6, 6, 6]) * 10**9
    assert solve_lp_relaxation(sizes, demand, 100)[1].sum() == pytest.approx(9e9)
    assert sum(n_bins for _, n_bins in plan_bins(sizes, demand, 100)) <= 9 * 10**9 + 1


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**11), min_size=1
    )
)
def test_plan_meets_demand_within_one_bin_per_size_of_lp_bound(histogram):
    sizes, demand = np.array(sorted(histogram.items())).T
    plan = plan_bins(sizes, demand, 40)
    assert (sum(pattern * n_bins for pattern, n_bins in plan) == demand).all()
    assert all(pattern @ sizes <= 40 for pattern, _ in plan)
    assert sum(n_bins for _, n_bins in plan) <= solve_lp_relaxation(sizes, demand, 40)[
        1
    ].sum() + len(sizes)


def test_plan_bins_does_not_hang_after_simulated_spark_startup_fork():
    script = """
import os
import numpy as np
from quoteloom.llm.cutting_stock import plan_bins
if not os.fork():
    os._exit(0)
plan_bins(np.arange(1, 601), np.ones(600, np.int64), 601)
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[2],
        check=True,
        timeout=60,
    )


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "a " * 4095),
        (2, "a " * 4096),
        *((10 + i, "it's the same") for i in range(1500)),
    ]
    packed_df = pack(build_training_chunks(frame(spark, rows))).cache()
    pieces = packed_df.collect()
    assert to_multiset(
        (p.doc_id, p.start, p.length, p.ids_crc32, p.doc_tokens) for p in pieces
    ) == to_multiset(expected_pieces(rows))
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(row.n_tokens for row in sequences.values()) == sorted(
        sequence_lengths(pieces)
    )
    for piece in pieces:
        token_ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        assert (
            zlib.crc32(token_ids[piece.offset : piece.offset + piece.length].tobytes())
            == piece.ids_crc32
        )
    packed_df.unpersist()


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    rows = [(0, 0, 2, b"\1\0\0\0" * 2), (1, 0, 3, b"\1\0\0\0" * 3)]
    packed_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    sequences = (
        assemble_sequences(packed_df, pad_id=9, capacity=6)
        .orderBy("sequence_id")
        .collect()
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences] == [
        [1, 1],
        [1, 1, 1, 9, 9, 9],
    ]


def test_per_word_encoding_matches_full_text_encoding(spark):
    fragments = [
        *" \t\n\x1c\xa0.,!'-<>|1JIΣİé»\u030c\u0307",
        "'s",
        "'LL",
        "Ab",
        "re",
        "<|endoftext|>",
        "<|Endoftext|>",
    ]
    rng = np.random.default_rng(1)
    texts = pa.array(
        ["".join(rng.choice(fragments, rng.integers(12))) for _ in range(20_000)]
    )
    word_tokenizer = Tokenizer(spark, WORD_TOKENIZER, by_word=True)
    text_tokenizer = Tokenizer(spark, WORD_TOKENIZER)
    assert word_tokenizer.encode(texts) == text_tokenizer.encode(texts)


def test_per_word_encoding_rejects_whitespace_sensitive_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        Tokenizer(spark, "byte_bpe_50k.json", by_word=True)


def test_empty_input(spark):
    assert (
        assign_pieces_to_sequences(build_training_chunks(frame(spark, []))).collect()
        == []
    )


def test_packed_pieces_query_packs_all_tokens_with_low_padding(spark, sample_dir):
    pieces = packed_pieces(spark, sample_dir).collect()
    assert to_multiset(piece[:5] for piece in pieces) == to_multiset(
        expected_pieces(stored(sample_dir, "documents", "doc_id", "text"))
    )
    assert np.mean(sequence_lengths(pieces)) > 0.985 * 4096
