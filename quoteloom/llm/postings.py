"""A distributed positional inverted index, with exact phrase and proximity search.

The index is a Parquet table of `segment`, `term` and `positions`. A segment holds a few megabytes of whole documents
with consecutive word positions. This keeps posting lists small even for the most frequent terms, and lets a phrase be
matched within one segment. Each segment also has a row with a null term that lists its documents and their offsets.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    inline,
    octet_length,
    pmod,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quoteloom.folders import materialize
from quoteloom.llm.arrays import (
    flat,
    merge_intervals,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slice_by_size,
    slice_text_batches,
)
from quoteloom.llm.rows import row_key
from quoteloom.llm.words import ALPHANUMERIC_LOWER, Words

SEGMENT_BYTES = 4 << 20
QUERY_BLOCK_BYTES = 4 << 20

_MAX_CELLS_PER_BATCH = 1 << 20
_ROW_KEY_TYPE = pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()})
_INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.binary(),
        "positions": pa.list_(pa.int32()),
        "rows": pa.list_(_ROW_KEY_TYPE),
    }
)
_MATCH_SCHEMA = pa.schema(
    {
        "row": _ROW_KEY_TYPE,
        "query_id": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


class PositionalIndex:
    """An index stored at `path`. Documents are identified by their `rows.row_key` in the `row` column."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(path)

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> PositionalIndex:
        """Index every word of every row without a shuffle. Null texts have no words, and long texts are never split."""
        texts = docs.select(row_key(docs).alias("row"), col("text").cast("string"))
        index = texts.mapInArrow(
            lambda batches: _index_segments(batches, segment_bytes),
            from_arrow_schema(_INDEX_SCHEMA),
        )
        index.write.option("parquet.enable.dictionary", "false").parquet(path)
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return the `row` key and word count (`n_words`) of each indexed document."""
        starts = col("positions")
        doc_lengths = transform(
            "rows",
            lambda row, i: struct(
                row.alias("row"),
                (starts[i + 1] - starts[i]).cast("long").alias("n_words"),
            ),
        )
        return self._table.where(col("term").isNull()).select(inline(doc_lengths))

    def search(
        self,
        queries: DataFrame,
        window_words: int | None = None,
        slop: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Return matches for each query's `text` as `row`, `query_id` (a string) and word offsets `start` and `end`.

        With `window_words`, each sliding window of that many words in a longer query is searched as a separate phrase.
        With `slop`, up to that many extra words in total may occur between a phrase's words, and the shortest match
        from each start is used. Overlapping matches of one query are merged. A query without words matches nothing.

        Queries are broadcast in blocks of about `block_bytes`, and each block shuffles only its terms' posting lists.
        """
        queries = queries.select(
            col("query_id").cast("string"), col("text").cast("string")
        ).distinct()
        n_blocks = (
            queries.agg(F.sum(octet_length(concat_ws(" ", "*")))).first()[0] or 0
        ) // block_bytes + 1
        block_id = pmod(xxhash64("query_id", "text"), n_blocks)
        matches = [
            self._search_block(
                queries.where(block_id == n).toArrow(), window_words, slop
            )
            for n in range(n_blocks)
        ]
        return reduce(DataFrame.union, matches)

    def _search_block(
        self, queries: pa.Table, window_words: int | None, slop: int
    ) -> DataFrame:
        spark = self._table.sparkSession
        phrases = _Phrases.of(queries, window_words)
        terms = spark.createDataFrame(
            pa.table(
                {"wanted": pa.concat_arrays([phrases.terms, pa.nulls(1, pa.binary())])}
            )
        )
        phrases_bc = spark.sparkContext.broadcast(tuple(phrases))
        return materialize(
            self._table.join(
                broadcast(terms), col("term").eqNullSafe(col("wanted")), "left_semi"
            )
            .groupBy("segment")
            .applyInArrow(
                lambda postings: _search_segment(
                    postings, _Phrases(*phrases_bc.value), slop
                ),
                from_arrow_schema(_MATCH_SCHEMA),
            ),
            "matches",
        )


class _Phrases(NamedTuple):
    """Encoded query phrases.

    Phrase p spans `lengths[p]` entries of `words` starting at `starts[p]`, and belongs to `query_ids[queries[p]]`.
    """

    terms: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    queries: np.ndarray
    query_ids: pa.Array

    @classmethod
    def of(cls, queries: pa.Table, window_words: int | None) -> _Phrases:
        words = Words(queries["text"], ALPHANUMERIC_LOWER)
        lengths = np.minimum(words.counts, window_words or words.counts)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        starts = concat_ranges(words.bounds[:-1], counts)
        query_ids = queries["query_id"].combine_chunks()
        return cls(
            *_dictionary_encode_terms(words),
            starts,
            np.repeat(lengths, counts),
            parent_indices(counts),
            query_ids,
        )


class _Segment:
    """A segment's posting lists for the query terms, flattened into one sorted array of term * stride + position."""

    def __init__(self, table: pa.Table, terms: pa.Array):
        doc_metadata = table.filter(table["term"].is_null())
        postings = table.filter(table["term"].is_valid())
        self.rows = pc.list_flatten(doc_metadata["rows"])
        self.bounds = flat(doc_metadata["positions"])[0]
        self.stride = int(self.bounds[-1]) + 1
        positions, lengths = flat(postings["positions"])
        term_ids = pc.index_in(postings["term"], terms).to_numpy().astype(np.int64)
        self.keys = np.sort(
            np.append(
                np.repeat(term_ids, lengths) * self.stride + positions,
                np.iinfo(np.int64).max,
            )
        )
        self.list_starts = np.searchsorted(
            self.keys, np.arange(len(terms) + 1) * self.stride
        )
        self.frequencies = np.diff(self.list_starts)

    def positions(self, terms: np.ndarray) -> np.ndarray:
        return (
            self.keys[concat_ranges(self.list_starts[terms], self.frequencies[terms])]
            % self.stride
        )

    def next_position(self, terms: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after `min_positions`, or a position past the last word if none."""
        base = terms * self.stride
        return np.minimum(
            self.keys[np.searchsorted(self.keys, base + min_positions)] - base,
            self.stride,
        )

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1


def _dictionary_encode_terms(words: Words) -> tuple[pa.Array, np.ndarray]:
    encoded = words.array().dictionary_encode()
    return pc.binary_slice(
        encoded.dictionary, 0, -1
    ), encoded.indices.to_numpy().astype(np.int64)


def _index_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    for segment_id, batch in enumerate(
        slice_text_batches(batches, segment_bytes),
        TaskContext.get().partitionId() << 32,
    ):
        words = Words(batch["text"], ALPHANUMERIC_LOWER)
        rows = pa.ListArray.from_arrays(
            [0, len(batch)], batch["row"].cast(_ROW_KEY_TYPE)
        )
        yield pa.record_batch(
            [[segment_id], [None], [words.bounds.astype(np.int32)], rows],
            schema=_INDEX_SCHEMA,
        )

        terms, term_ids = _dictionary_encode_terms(words)
        positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(np.int32)
        postings = pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(np.bincount(term_ids)), pa.int32()), positions
        )
        yield pa.record_batch(
            [
                np.full(len(terms), segment_id),
                terms,
                postings,
                pa.nulls(len(terms), rows.type),
            ],
            schema=_INDEX_SCHEMA,
        )


def _search_segment(postings: pa.Table, phrases: _Phrases, slop: int) -> pa.Table:
    segment = _Segment(postings, phrases.terms)
    missing_cumsum = lengths_to_offsets(segment.frequencies[phrases.words] == 0)
    has_all_terms = (
        missing_cumsum[phrases.starts]
        == missing_cumsum[phrases.starts + phrases.lengths]
    )

    # Shift each query's positions into a disjoint range so that one pass merges the matches of all queries.
    starts = ends = np.empty(0, np.int64)
    for length in np.unique(phrases.lengths[has_all_terms]):
        candidates = np.flatnonzero(has_all_terms & (phrases.lengths == length))
        for batch in slice_by_size(phrases.lengths[candidates], _MAX_CELLS_PER_BATCH):
            terms = phrases.words[
                phrases.starts[candidates[batch], None] + np.arange(length)
            ]
            for phrase, start, end in _intersect_postings(segment, terms, slop):
                shift = phrases.queries[candidates[batch][phrase]] * segment.stride
                starts, ends = merge_intervals(
                    np.append(starts, start + shift), np.append(ends, end + shift)
                )

    query_indices, positions = np.divmod(starts, segment.stride)
    doc_indices = segment.document_at(positions)
    offsets = positions - segment.bounds[doc_indices]
    columns = [
        segment.rows.take(doc_indices),
        phrases.query_ids.take(query_indices),
        offsets,
        offsets + ends - starts,
    ]
    return pa.table(columns, schema=_MATCH_SCHEMA)


def _intersect_postings(
    segment: _Segment, terms: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the phrase indices, starts and ends of all matches. Each row of `terms` is one phrase."""
    offsets_by_freq = np.argsort(segment.frequencies[terms], axis=1, kind="stable").T
    rarest_terms = terms[np.arange(len(terms)), offsets_by_freq[0]]
    for batch in slice_by_size(
        segment.frequencies[rarest_terms] * (slop + 1), _MAX_CELLS_PER_BATCH
    ):
        # Candidate starts are the rarest term's positions minus its phrase offset. The other posting lists prune them.
        phrase = batch.start + parent_indices(segment.frequencies[rarest_terms[batch]])
        start = (segment.positions(rarest_terms[batch]) - offsets_by_freq[0][phrase])[
            :, None
        ] - np.arange(slop + 1)
        phrase, start = np.divmod(
            np.unique((phrase[:, None] * segment.stride + start)[start >= 0]),
            segment.stride,
        )
        for offsets in offsets_by_freq[1:]:
            expected = start + offsets[phrase]
            within_slop = (
                segment.next_position(terms[phrase, offsets[phrase]], expected)
                <= expected + slop
            )
            phrase = phrase[within_slop]
            start = start[within_slop]

        # With slop, terms can be near their expected positions but out of order, so verify them sequentially.
        end = start
        for column in terms.T:
            end = segment.next_position(column[phrase], end) + 1
        is_match = (segment.next_position(terms[phrase, 0], start) == start) & (
            end - start <= len(offsets_by_freq) + slop
        )
        is_match &= segment.document_at(start) == segment.document_at(end - 1)
        yield phrase[is_match], start[is_match], end[is_match]
