"""Near-duplicate detection using SimHash and the pigeonring filter (Qin and Xiao, 2018).

The bits are split into a ring of d + 1 segments. If two fingerprints are within Hamming distance d, some segment starts
a chain whose first l segments differ in at most l * d / (d + 1) bits, for every l. That first segment matches exactly,
so it serves as the bucket key. Longer chains prune a bucket's candidate pairs before the full distance is computed.

Oversized buckets are never truncated: they are split recursively using a new ring over their remaining bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asc_nulls_last, coalesce, col, lit
from xxhash import xxh64_intdigest

from quoteloom.folders import materialize
from quoteloom.llm.arrays import (
    map_texts,
    parent_indices,
    concat_ranges,
    runs,
    slice_by_size,
)
from quoteloom.llm.components import connected_components, join_skewed_aggregate
from quoteloom.llm.rows import row_key
from quoteloom.llm.words import NON_SPACE_LOWER, Words
from quoteloom.operators.forest import forest_of_ranked_edges
from quoteloom.operators.ordering import keep_first, keep_top_n

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BUCKET_SIZE = 2048

_SEED = 42
_CHAIN_SEGMENTS = 3
_CANDIDATE_BATCH_SIZE = 1 << 18
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
# Fingerprints in a bucket match on the bits fixed by earlier rings (`settled`) and on this ring's `start` segment,
# where their chains begin.
_BUCKET_KEY = ["settled", "start", "bits"]
_BUCKET_ASSIGNMENT_SCHEMA = (
    "fingerprint long, settled long, start long, bits long, agreed long"
)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: a bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle counts as one shingle.
    A text that is null or has no words hashes to 0.
    """
    hash_batch = partial(_compute_fingerprints, shingle_words=shingle_words)
    return arrow_udf(lambda texts: map_texts(hash_batch, texts), "long")(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its near-duplicate component.

    Texts with no words are linked like any other, and long texts are hashed in full. Rows with duplicate ids are grouped
    independently by their own text. A row with a null id can link other rows but never supplies the component id, which
    is null if all ids in the group are null. `bucket_size` limits the work per task and does not affect the result.
    """
    members = _assign_duplicate_groups(
        docs, shingle_words, max_distance, bucket_size
    ).withColumn("doc_id", col("row.doc_id"))
    component_ids = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return join_skewed_aggregate(members, component_ids, "group").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each of the `near_duplicate_groups`, preserving all columns.

    Ties on id are broken by text hash, and only one copy of a duplicated row is kept.
    """
    members = _assign_duplicate_groups(docs, shingle_words, max_distance, BUCKET_SIZE)
    canonical = keep_first(
        members, ["group"], [asc_nulls_last("row.doc_id"), "row.text_hash"]
    )
    # The temporary column names are longer than any existing name, so they cannot collide.
    key_col, rank_col = (
        "_" * max(map(len, docs.columns)) + name for name in ("key", "place")
    )
    unique_docs = keep_top_n(
        docs.withColumn(key_col, row_key(docs)), [key_col], [key_col], 1, rank_col
    )
    return unique_docs.join(
        canonical, unique_docs[key_col] == canonical["row"], "left_semi"
    ).drop(key_col, rank_col)


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all fingerprint pairs within `max_distance` bits."""
    if not 0 <= max_distance <= 16:
        raise ValueError("The distance must lie between 0 and 16 bits")
    # Any larger bucket has more than `max_distance` free bits, so each segment of its next ring fixes at least one.
    bucket_size = max(bucket_size, 1 << max_distance)
    pending = fingerprints.select("fingerprint", lit(0).cast("long").alias("agreed"))
    completed = []
    while True:
        bucketed = pending.distinct().mapInArrow(
            partial(_place, segments=max_distance + 1), _BUCKET_ASSIGNMENT_SCHEMA
        )
        oversized = materialize(
            bucketed.groupBy(_BUCKET_KEY).count().filter(col("count") > bucket_size),
            "buckets",
        )
        if oversized.isEmpty():
            break
        completed.append(bucketed.join(oversized, _BUCKET_KEY, "left_anti"))
        pending = materialize(
            bucketed.join(oversized, _BUCKET_KEY, "left_semi").select(
                "fingerprint", "agreed"
            ),
            "crowded",
        )
    return (
        reduce(DataFrame.unionByName, completed, bucketed)
        .drop("agreed")
        .repartition(*_BUCKET_KEY)
        .sortWithinPartitions(*_BUCKET_KEY)
        .mapInArrow(partial(_link_buckets, max_distance=max_distance), "a long, b long")
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return each `row` key with its `fingerprint` and `group`, the smallest fingerprint in its connected component."""
    simhash = fingerprint(col("text").cast("string"), shingle_words)
    fingerprints = materialize(
        docs.select(row_key(docs).alias("row"), simhash.alias("fingerprint")),
        "fingerprints",
    )
    components = connected_components(
        link_similar_fingerprints(fingerprints, max_distance, bucket_size)
    )
    return fingerprints.join(
        components, col("fingerprint") == col("node"), "left"
    ).select("row", "fingerprint", coalesce("root", "fingerprint").alias("group"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words(texts, NON_SPACE_LOWER)
    shingle_counts = np.maximum(words.counts - shingle_words + 1, np.sign(words.counts))
    rows = parent_indices(shingle_counts)
    first_word = concat_ranges(words.bounds[:-1], shingle_counts)
    starts = words.offsets[first_word]
    ends = (
        words.offsets[np.minimum(first_word + shingle_words, words.bounds[rows + 1])]
        - 1
    )
    data = words.data.tobytes()
    hashes = np.fromiter(
        (xxh64_intdigest(data[a:b], _SEED) for a, b in zip(starts.data, ends.data)),
        "<u8",
        len(rows),
    )

    bit_counts = [
        np.bincount(rows * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None], bitorder="little"
        ).view("<i8")
    )


def _build_segment_masks(fixed_masks: np.ndarray, segments: int) -> np.ndarray:
    """For each mask of fixed bits, split the remaining bits into consecutive segments and return their masks."""
    unique_masks, inverse = np.unique(fixed_masks, return_inverse=True)
    bits = np.int64(1) << np.arange(64)
    rings = [
        [segment.sum() for segment in np.array_split(bits[bits & mask == 0], segments)]
        for mask in unique_masks
    ]
    return np.array(rings, np.int64).reshape(-1, segments)[inverse]


def _place(
    batches: Iterator[pa.RecordBatch], segments: int
) -> Iterator[pa.RecordBatch]:
    """Assign each fingerprint to one bucket per segment of its ring."""
    for batch in batches:
        hashes, fixed_masks = (
            np.repeat(batch[name].to_numpy(), segments)
            for name in ("fingerprint", "agreed")
        )
        key_masks = (
            fixed_masks
            | _build_segment_masks(batch["agreed"].to_numpy(), segments).ravel()
        )
        starts = np.tile(np.arange(segments), len(batch))
        yield pa.record_batch(
            [hashes, fixed_masks, starts, hashes & key_masks, key_masks],
            ["fingerprint", *_BUCKET_KEY, "agreed"],
        )


def _link_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from rows sorted by bucket. Each batch's last bucket is buffered, as it may continue in the next."""
    buffered = np.empty((4, 0), np.int64)
    for batch in batches:
        members = np.hstack(
            [
                buffered,
                [batch[name].to_numpy() for name in ("fingerprint", *_BUCKET_KEY)],
            ]
        )
        complete, buffered = np.hsplit(members, runs(*members[1:])[0][-1:])
        yield _build_spanning_edges(*complete, max_distance)
    yield _build_spanning_edges(*buffered, max_distance)


def _build_spanning_edges(
    hashes: np.ndarray,
    fixed_masks: np.ndarray,
    start_segments: np.ndarray,
    key_bits: np.ndarray,
    max_distance: int,
) -> pa.RecordBatch:
    """Link each fingerprint to the smallest in its component within the bucket, producing fewer edges than nodes."""
    segments = max_distance + 1
    nodes = np.arange(len(hashes))
    ring_order = (start_segments[:, None] + np.arange(segments)) % segments
    chain_masks = np.bitwise_or.accumulate(
        np.take_along_axis(
            _build_segment_masks(fixed_masks, segments), ring_order, axis=1
        ),
        axis=1,
    ).T
    bucket_starts, bucket_sizes = runs(fixed_masks, start_segments, key_bits)
    pair_counts = np.repeat(bucket_starts + bucket_sizes, bucket_sizes) - nodes - 1

    component = nodes
    for chunk in slice_by_size(pair_counts, _CANDIDATE_BATCH_SIZE):
        u = np.repeat(nodes[chunk], pair_counts[chunk])
        v = concat_ranges(nodes[chunk] + 1, pair_counts[chunk])
        for length in range(2, min(_CHAIN_SEGMENTS, segments) + 1):
            threshold = length * max_distance // segments
            is_candidate = (
                np.bitwise_count(
                    ((hashes[u] ^ hashes[v]) & chain_masks[length - 1][u]).view(
                        np.uint64
                    )
                )
                <= threshold
            )
            u, v = u[is_candidate], v[is_candidate]
        is_match = (
            np.bitwise_count((hashes[u] ^ hashes[v]).view(np.uint64)) <= max_distance
        )
        component = forest_of_ranked_edges(
            component[u[is_match]], component[v[is_match]], len(hashes)
        )[1][component]

    min_hashes = hashes.copy()
    np.minimum.at(min_hashes, component, hashes)
    return pa.record_batch({"a": hashes, "b": min_hashes[component]}).filter(
        hashes != min_hashes[component]
    )
