"""Exact substring deduplication: remove passages that occur in an earlier document, using one FM-index per shard.

Querying every shard with every document would be quadratic in the corpus size, so shards are partitioned by content.
A window's anchor (minimizer) is the minimum hash of its half-window n-grams, so equal windows have equal anchors.

1. Compute each anchor's document frequency. An anchor that occurs in only one document cannot produce a match.
2. Split each document into passages, i.e. consecutive windows with the same shared anchor, and partition them by
   anchor. To avoid skew, windows with a very common anchor are partitioned individually by their own hash.
3. In each shard, index the distinct passages, query the index with every passage, and emit the intervals whose
   matching statistics reach the window length.

Hashes are only used for partitioning. Matching compares the actual words, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    rtrim,
    struct,
    when,
    xxhash64,
)

from quoteloom.folders import materialize
from quoteloom.llm.arrays import (
    to_binary_array,
    merge_intervals,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
    slice_text_batches,
)
from quoteloom.llm.fm_index import FMIndex
from quoteloom.llm.rows import select_id_and_text
from quoteloom.llm.words import Words, ngram_hashes
from quoteloom.operators.joins import broadcast_if_small

WINDOW_WORDS = 13
COMMON_ANCHOR_DOCUMENTS = 4096

_WINDOWS_PER_PASSAGE = 16
_PASSAGE_SCHEMA = "route long, doc_id long, text_hash long, start int, text binary"
_MATCH_SCHEMA = "doc_id long, text_hash long, start int, end int"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: int, end: int>>, text binary"


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    common_anchor_documents: int = COMMON_ANCHOR_DOCUMENTS,
) -> DataFrame:
    """Remove every sequence of `window_words` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Returns one row per input row: `doc_id`,
    `n_words`, `n_removed`, `removed` (half-open word intervals) and `text` (remaining words joined by single spaces).

    Nothing is removed from texts that are null, empty or shorter than a window, and long texts are not truncated. Rows
    with the same id are processed independently and never deduplicated against each other. Rows with a null id are
    excluded from matching. `common_anchor_documents` only controls skew handling and does not affect the result.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    texts = select_id_and_text(docs)
    # Both joins on `texts` are outer joins with doc_id as the only key, so they reuse the same shuffle.
    matches = (
        texts.join(
            _find_shared_anchors(texts, window_words, common_anchor_documents),
            "doc_id",
            "left",
        )
        .transform(_sort_deterministically)
        .mapInArrow(partial(_extract_passages, width=window_words), _PASSAGE_SCHEMA)
        .repartition("route")
        .sortWithinPartitions("route", "doc_id")
        .mapInArrow(partial(_search_shards, width=window_words), _MATCH_SCHEMA)
        .groupBy("doc_id")
        .agg(collect_list(struct("text_hash", "start", "end")).alias("matches"))
    )
    row_matches = F.filter(
        "matches", lambda match: match["text_hash"] == col("text_hash")
    )
    return (
        texts.join(matches, "doc_id", "left")
        .withColumn(
            "text_hash", explode(array(xxhash64("text")))
        )  # Hash once per row, not once per match
        .select("doc_id", "text", row_matches.alias("matches"))
        .mapInArrow(_remove_matches, _RESULT_SCHEMA)
        .withColumn("text", rtrim(col("text").cast("string")))
    )


def _find_shared_anchors(
    texts: DataFrame, width: int, common_threshold: int
) -> DataFrame:
    """Return each document's anchors that also occur in other documents, and the `common` (high-frequency) subset."""
    doc_count = col("holders")
    # One row per batch carries an anchor's document count. The other rows have a count of 0, which already implies
    # that the anchor is shared, so they are salted with doc_id to avoid skew.
    anchor_window = Window.partitionBy("anchor", when(doc_count == 0, col("doc_id")))
    shared = materialize(
        texts.filter(col("doc_id").isNotNull())
        .transform(_sort_deterministically)
        .mapInArrow(
            partial(_count_anchors, width=width),
            "anchor long, doc_id long, holders long",
        )
        .withColumn("holders", F.sum(doc_count).over(anchor_window))
        .filter(doc_count != 1),
        "anchors",
    )
    common = (
        shared.filter(doc_count >= common_threshold)
        .select(col("anchor").alias("common"))
        .distinct()
    )
    return (
        shared.join(broadcast_if_small(common), col("anchor") == col("common"), "left")
        .groupBy("doc_id")
        .agg(
            collect_list("anchor").alias("shared"),
            collect_list("common").alias("common"),
        )
    )


def _sort_deterministically(texts: DataFrame) -> DataFrame:
    """Sort partitions so that task retries produce the same batches, since a row's shuffle key depends on its batch."""
    return texts.withColumn("text_hash", xxhash64("text")).sortWithinPartitions(
        "doc_id", "text_hash"
    )


def _compute_window_anchors(
    words: Words, hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, first word index and anchor of every window."""
    ngram_size = max(width // 2, 1)
    candidates = ngram_hashes(hashes, ngram_size).view(np.int64)
    anchors = candidates.copy()
    for step in range(1, width - ngram_size + 1):
        np.minimum(anchors[:-step], candidates[step:], out=anchors[:-step])
    counts = np.maximum(words.counts - width + 1, 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    return parent_indices(counts), starts, anchors[starts]


def _count_anchors(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = Words(batch["text"])
        rows, _, anchors = _compute_window_anchors(words, words.hashes(), width)
        run_starts, _ = runs(rows, anchors)
        anchors = anchors[run_starts]
        doc_ids = batch["doc_id"].to_numpy()[rows[run_starts]]
        order = np.lexsort((doc_ids, anchors))
        distinct = order[runs(anchors[order], doc_ids[order])[0]]

        group_starts, counts = runs(anchors[distinct])
        doc_counts = np.zeros(len(distinct), np.int64)
        doc_counts[group_starts] = counts
        yield pa.record_batch(
            {
                "anchor": anchors[distinct],
                "doc_id": doc_ids[distinct],
                "holders": doc_counts,
            }
        )


def _extract_passages(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(
        batch.filter(batch["shared"].is_valid()) for batch in batches
    ):
        words = Words(batch["text"])
        hashes = words.hashes()
        rows, starts, anchors = _compute_window_anchors(words, hashes, width)
        is_shared = _is_in_lists(anchors, batch["shared"])
        rows = rows[is_shared]
        starts = starts[is_shared]
        anchors = anchors[is_shared]
        window_hashes = ngram_hashes(hashes, width).view(np.int64)[starts]
        shard_keys = np.where(
            _is_in_lists(anchors, batch["common"]), window_hashes, anchors
        )

        _, lengths = runs(rows, shard_keys, starts - np.arange(len(starts)))
        first_windows, n_windows = runs(
            parent_indices(lengths), concat_ranges(0, lengths) // _WINDOWS_PER_PASSAGE
        )
        rows = rows[first_windows]
        starts = starts[first_windows]
        passages = {
            "route": shard_keys[first_windows],
            "doc_id": batch["doc_id"].take(rows),
            "text_hash": batch["text_hash"].take(rows),
            "start": pa.array(starts - words.bounds[rows], pa.int32()),
            "text": words.passages(starts, n_windows + width - 1),
        }
        yield from _salt_duplicates(pa.record_batch(passages))


def _is_in_lists(values: np.ndarray, lists: pa.Array) -> np.ndarray:
    return pc.is_in(values, lists.flatten()).to_numpy(zero_copy_only=False)


def _salt_duplicates(passages: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Salt the shard key of duplicate passages, emitting the earliest copy under both the original and salted keys."""
    text_codes = passages["text"].dictionary_encode().indices.to_numpy()
    doc_ids = passages["doc_id"].to_numpy()
    min_doc_ids = np.full(len(text_codes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, text_codes, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[text_codes]
    yield passages.filter(~is_duplicate)
    salted = passages.set_column(
        0, "route", pa.array(~passages["route"].to_numpy() ^ min_doc_ids[text_codes])
    )
    yield salted.filter(np.isin(text_codes, text_codes[is_duplicate]))


def _search_shards(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Build an FM-index for each shard and yield the word intervals that match an earlier document.

    Input must be sorted by `route` and `doc_id`. If a route spans shards, its distinct passages are carried over.
    """
    columns = ["route", "text", "doc_id"]
    carryover = []
    for shard in slice_text_batches(batches):
        table = pa.concat_tables([*carryover, pa.table(shard).select(columns)])
        distinct = (
            table.group_by(columns[:2], use_threads=False)
            .aggregate([("doc_id", "min")])
            .rename_columns(columns)
        )
        carryover = [distinct.filter(pc.equal(distinct["route"], shard["route"][-1]))]
        index = FMIndex(Words(distinct["text"]), distinct["doc_id"].to_numpy())

        words = Words(shard["text"])
        match_lengths = index.matching_statistics(
            words, shard["doc_id"].to_numpy(), width
        )
        match_starts = np.flatnonzero(match_lengths)
        starts, ends = merge_intervals(
            match_starts, match_starts + match_lengths[match_starts]
        )
        rows = parent_indices(words.counts)[starts]
        shift = shard["start"].to_numpy()[rows] - words.bounds[rows]
        yield (
            shard.select(["doc_id", "text_hash"])
            .take(rows)
            .append_column("start", pa.array(starts + shift, pa.int32()))
            .append_column("end", pa.array(ends + shift, pa.int32()))
        )


def _remove_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = Words(batch["text"])
        matches = batch["matches"].flatten()
        starts = matches.field("start").to_numpy()
        ends = matches.field("end").to_numpy()
        n_matches = pc.list_value_length(batch["matches"]).fill_null(0).to_numpy()
        removed = np.zeros(len(words), bool)
        removed[
            concat_ranges(
                np.repeat(words.bounds[:-1], n_matches) + starts, ends - starts
            )
        ] = True

        sizes = np.diff(words.offsets)
        deduped = to_binary_array(
            words.data[np.repeat(~removed, sizes)],
            lengths_to_offsets(sizes * ~removed)[words.bounds],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": np.diff(lengths_to_offsets(removed)[words.bounds]),
                "removed": _mask_to_intervals(words, removed),
                "text": deduped,
            }
        )


def _mask_to_intervals(words: Words, mask: np.ndarray) -> pa.Array:
    """Convert a boolean word mask to a list of maximal half-open intervals for each text."""
    rows = parent_indices(words.counts)
    starts, lengths = runs(rows, mask)
    starts, lengths = starts[mask[starts]], lengths[mask[starts]]
    relative_starts = starts - words.bounds[rows[starts]]
    endpoints = [
        pa.array(endpoint, pa.int32())
        for endpoint in (relative_starts, relative_starts + lengths)
    ]
    offsets = pa.array(np.searchsorted(starts, words.bounds), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(endpoints, ["start", "end"])
    )
