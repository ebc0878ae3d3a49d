from __future__ import annotations

import hashlib
import heapq
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quoteloom.llm.fm_index import FMIndex
from quoteloom.llm.queries import repeated_passages
from quoteloom.llm.substrings import remove_repeated_passages
from quoteloom.llm.wavelets import HuffmanWaveletTree, WaveletTree
from quoteloom.llm.words import Words
from tests.llm.corpora import (
    to_multiset,
    frame,
    make_edge_case_rows,
    generate_text,
    stored,
)

TEXTS = st.lists(
    st.tuples(st.integers(0, 4), st.text("abc", max_size=25)), min_size=1, max_size=6
)


def brute_force_deduplicate(rows, width):
    def iter_ngrams(words):
        return enumerate(
            b" ".join(words[i : i + width]) for i in range(len(words) - width + 1)
        )

    rows, min_doc_ids = [
        (doc_id, (text or "").encode().split()) for doc_id, text in rows
    ], {}
    for doc_id, words in sorted(
        (row for row in rows if row[0] is not None), reverse=True
    ):
        min_doc_ids.update((ngram, doc_id) for _, ngram in iter_ngrams(words))
    for doc_id, words in rows:
        starts = [
            i
            for i, ngram in iter_ngrams(words)
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed = {i + offset for i in starts for offset in range(width)}
        yield doc_id, len(words), len(removed), b" ".join(
            w for i, w in enumerate(words) if i not in removed
        ).decode()


def test_wavelet_tree_range_count_and_range_minimum():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 37, 640)
    query_values = rng.integers(0, 37, 200)
    intervals = np.sort(rng.choice(641, (2, 200), replace=False), axis=0)
    tree = WaveletTree(values, 37)
    expected_counts = [
        (values[start:end] == value).sum()
        for start, end, value in zip(*intervals, query_values)
    ]
    assert (
        np.diff(tree.descend(query_values, intervals), axis=0)[0].tolist()
        == expected_counts
    )
    assert tree.smallest(intervals).tolist() == [
        values[start:end].min() for start, end in zip(*intervals)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 2, 3, 5, 8, 40, 300]), min_size=2, max_size=30))
def test_huffman_wavelet_tree_has_correct_ranks_and_optimal_size(counts):
    symbols = np.random.default_rng(1).permutation(
        np.repeat(np.arange(len(counts)), counts)
    )
    tree = HuffmanWaveletTree(symbols, len(counts))
    query_symbols, ends = np.divmod(
        np.arange(len(counts) * (len(symbols) + 1)), len(symbols) + 1
    )
    ranks = np.concatenate(
        [np.cumsum([0, *(symbols == symbol)]) for symbol in range(len(counts))]
    )
    assert (
        np.diff(tree.descend(query_symbols, np.stack([0 * ends, ends])), axis=0)[
            0
        ].tolist()
        == ranks.tolist()
    )

    weights, optimal_bits = sorted(counts), 0
    while len(weights) > 1:
        merged_weight = heapq.heappop(weights) + heapq.heappop(weights)
        heapq.heappush(weights, merged_weight)
        optimal_bits += merged_weight
    assert sum(level.size for level in tree.levels) == optimal_bits


@settings(deadline=None, database=None)
@given(TEXTS, TEXTS, st.integers(1, 4))
def test_matching_statistics_return_longest_matches_in_earlier_documents(
    indexed_docs, query_docs, min_len
):
    def tokenize(docs):
        return Words(pa.array([" ".join(text) for _, text in docs])), np.array(
            [doc_id for doc_id, _ in docs]
        )

    def get_longest_match_length(doc_id, suffix):
        match_lengths = (
            n
            for n in range(min_len, len(suffix) + 1)
            if any(i < doc_id and suffix[:n] in t for i, t in indexed_docs)
        )
        return max(match_lengths, default=0)

    expected = [
        get_longest_match_length(doc_id, text[i:])
        for doc_id, text in query_docs
        for i in range(len(text))
    ]
    assert (
        FMIndex(*tokenize(indexed_docs))
        .matching_statistics(*tokenize(query_docs), min_len)
        .tolist()
        == expected
    )


def test_removes_only_duplicate_passages_of_at_least_thirteen_words(spark):
    words = generate_text(1, 30).split()
    rows = [
        (1, " ".join(words)),
        (2, "a\n" + "\t".join(words[5:18]) + "  b"),
        (3, " ".join(words[:12]) + " c"),
    ]
    rows += [
        (4, " ".join(words).upper()),
        (5, f"{generate_text(2, 20)} {generate_text(2, 20)}"),
    ]
    result = {
        row.doc_id: row
        for row in remove_repeated_passages(frame(spark, rows)).collect()
    }
    assert (result[2].text, [tuple(interval) for interval in result[2].removed]) == (
        "a b",
        [(1, 14)],
    )
    assert [result[doc_id].n_removed for doc_id in (1, 3, 4, 5)] == [0, 0, 0, 0]


@pytest.mark.parametrize(
    ("width", "common_from", "batch_rows"),
    [(13, 4096, 10_000), (13, 3, 40), (4, 20, 200)],
)
def test_edge_case_rows_and_frequent_passages_match_brute_force(
    spark, width, common_from, batch_rows
):
    rng = random.Random(width)
    rows = [
        (
            i,
            f"{generate_text(i, 9)} {generate_text(-1, rng.randint(8, 30))} {generate_text(i + 500, 60, 2)}",
        )
        for i in range(60)
    ]
    rows += [(100 + i, generate_text(7, 50)) for i in range(40)] + [
        (200 + i, "la " * (40 - 3 * i)) for i in range(12)
    ]
    rows += make_edge_case_rows()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        result = to_multiset(
            remove_repeated_passages(frame(spark, rows), width, common_from).drop(
                "removed"
            )
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert result == to_multiset(brute_force_deduplicate(rows, width))


def test_empty_input(spark):
    assert remove_repeated_passages(frame(spark, [])).collect() == []


def test_repeated_passages_query_matches_brute_force_and_reuses_shuffle(
    spark, sample_dir
):
    expected = brute_force_deduplicate(
        stored(sample_dir, "documents", "doc_id", "text"), 13
    )
    result_df = repeated_passages(spark, sample_dir)
    assert to_multiset(result_df) == to_multiset(
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in expected
    )
    assert "ReusedExchange" in result_df._jdf.queryExecution().executedPlan().toString()
