from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from quoteloom.llm.decontamination import drop_contaminated, scan_for_contamination
from quoteloom.llm.postings import PositionalIndex
from quoteloom.llm.queries import benchmark_overlap
from tests.llm.corpora import (
    to_multiset,
    frame,
    make_edge_case_rows,
    generate_text,
    stored,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for i in range(max(len(words) - 9, bool(words))):
            ngram_index[words[i : i + 10]].add(item_id)
    for doc_id, text in rows:
        words = tokenize_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in set(map(len, ngram_index)):
            for i in range(len(words) - length + 1):
                if words[i : i + length] in ngram_index:
                    matched_positions.update(range(i, i + length))
                    matched_item_ids |= ngram_index[words[i : i + length]]
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(map(str, matched_item_ids - {None}))
        )


def find_fuzzy_match_positions(words, phrase, slop):
    matched_positions = set()
    for start in (i for i, word in enumerate(words) if word == phrase[0]):
        remaining = list(phrase)
        for end, word in enumerate(
            words[start : start + len(phrase) + slop], start + 1
        ):
            remaining = remaining[word == remaining[0] :]
            if not remaining:
                matched_positions.update(range(start, end))
                break
    return matched_positions


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_exact_and_fuzzy_phrase_search_across_segments_and_blocks(
    spark, tmp_path, slop
):
    rows = [(i, generate_text(i, i % 40, 5)) for i in range(90)]
    queries = [(i, generate_text(-i, i, 6)) for i in range(1, 9)]
    index = PositionalIndex.build(
        frame(spark, rows), str(tmp_path / "index"), segment_bytes=700
    )
    matches = index.search(
        frame(spark, queries, "query_id long, text string"), slop=slop, block_bytes=100
    ).collect()
    assert to_multiset(
        (m.row.doc_id, int(m.query_id), i)
        for m in matches
        for i in range(m.start, m.end)
    ) == to_multiset(
        (doc_id, query_id, i)
        for doc_id, text in rows
        for query_id, query in queries
        for i in find_fuzzy_match_positions(text.split(), query.split(), slop)
    )


def test_edge_case_rows_and_items_match_brute_force(spark):
    item_words = generate_text(1, 25).split()
    items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words[3:14])),
        (9, "Two words"),
        (3, None),
        (4, "?!"),
    ]
    items += [
        (None, generate_text(903, 12)),
        (5, generate_text(902, 40)),
        (5, generate_text(902, 40)),
        (6, "Été"),
    ]
    rows = [
        (1, ", ".join(item_words).upper()),
        (2, " ".join(item_words[:9])),
        (3, " ".join(item_words[9:18]) + " two"),
    ]
    rows += [(4, "words two_words"), (5, "été"), (6, "ÉTé"), *make_edge_case_rows()]
    docs_df = frame(spark, rows)
    benchmark_df = frame(spark, items, ITEMS_SCHEMA)
    expected = list(brute_force_contamination(rows, items))
    report = scan_for_contamination(docs_df, benchmark_df).collect()
    assert to_multiset(
        (row.doc_id, row.n_words, row.n_hit, tuple(row["items"])) for row in report
    ) == to_multiset(expected)

    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        row for row, overlap in zip(rows, expected) if not overlap[2]
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_empty_corpus_or_benchmark_has_no_matches(spark, rows, items):
    report_df = scan_for_contamination(
        frame(spark, rows), frame(spark, items, ITEMS_SCHEMA)
    )
    assert [row.n_hit for row in report_df.collect()] == [0] * len(rows)


def test_benchmark_overlap_query_matches_brute_force(spark, sample_dir):
    rows = stored(sample_dir, "documents", "doc_id", "text")
    items = stored(sample_dir, "benchmark", "item_id", "text")
    assert to_multiset(benchmark_overlap(spark, sample_dir)) == to_multiset(
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in brute_force_contamination(rows, items)
    )
