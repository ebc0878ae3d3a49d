"""Approximate nearest neighbour search by cosine similarity, using a permutation index (Amato and Savino, 2008).

Each vector is represented by a permutation of its nearest pivots and added to each pivot's posting list with that
pivot's position. Similar vectors have similar permutations. A query reads the posting lists of its nearest pivots,
ranks the vectors by Spearman's footrule distance between permutations, and reranks the top candidates by exact score.

The index is hash-partitioned into shards, so clustered vectors cannot cause skew. Searches never shuffle the shards:
queries are broadcast in blocks of bounded size, and each task emits only the top k per query across its shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    desc,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quoteloom.folders import materialize, new_temp_path
from quoteloom.llm.arrays import (
    to_binary_array,
    flat,
    lengths_to_offsets,
    concat_ranges,
    runs,
)
from quoteloom.operators.ordering import keep_top_n

N_PIVOTS = 2048
INDEXED_PIVOTS = 64
PROBED_PIVOTS = 128
RERANK_FRACTION = 1 / 16
PARTITION_BYTES = 16 << 20

_MIN_RERANK_CANDIDATES = 256
_VECTOR_BATCH_SIZE = 512
_SHARD_SCHEMA = (
    "shard long, ids binary, vectors binary, file_starts binary, postings binary"
)
_CANDIDATE_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_RANKED_SCHEMA = "query_id long, rank int, vec_id long, score double"


class PermutationIndex(NamedTuple):
    """Unit-length pivots and a materialized table of each shard's vectors and posting lists."""

    pivots: np.ndarray
    shards: DataFrame
    n_shards: int


def build_index(
    vectors: DataFrame,
    n_pivots: int = N_PIVOTS,
    indexed_pivots: int = INDEXED_PIVOTS,
    shard_vectors: int | None = None,
) -> PermutationIndex:
    """Build an index from `vec_id` and `embedding` rows, sampling at most `n_pivots` distinct vectors as pivots.

    Rows with a null id are dropped, as are vectors that are null or zero, contain a null or non-finite component, or
    differ from the most common dimension. Duplicate rows are indexed once. By default, shards are sized to
    `PARTITION_BYTES`.
    """
    valid_df = _filter_valid_vectors(vectors)
    length_counts = valid_df.groupBy(F.size("embedding").alias("length")).count()
    length, count = length_counts.orderBy(desc("count"), "length").first() or (1, 0)
    valid_df = valid_df.where(F.size("embedding") == length)
    pivots = _sample_pivots(valid_df, n_pivots, length)

    n_shards = max(
        -(-count // (shard_vectors or _vectors_per_partition(length, indexed_pivots))),
        1,
    )
    shards = (
        valid_df.distinct()
        .withColumn("shard", _hash_partition_id(n_shards))
        .repartition(
            n_shards, "shard"
        )  # Parquet buffers a file's rows in memory, and shard rows are large
        .groupBy("shard")
        .applyInArrow(
            lambda shard_rows: _index_shard(shard_rows, pivots, indexed_pivots),
            _SHARD_SCHEMA,
        )
    )
    return PermutationIndex(pivots, materialize(shards, "permutations"), n_shards)


def nearest_neighbours(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    probed: int = PROBED_PIVOTS,
    reranked_share: float = RERANK_FRACTION,
    block_queries: int | None = None,
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as `query_id`, `rank`, `vec_id` and the exact `score`.

    In each shard, the top `reranked_share` by footrule distance is scored exactly. The candidate list doubles, up to
    the whole shard, while its second half contains a top-`k` result. The query's own id is excluded, and ties go to the
    smaller id. Invalid queries are dropped as in `build_index`. An id with several vectors appears once, with its
    highest score.

    The index is scanned once per block of about `block_queries`. By default, blocks are sized to `PARTITION_BYTES`.
    """
    spark = queries.sparkSession
    pivots = index.pivots
    length = index.pivots.shape[1]
    permutation_udf = arrow_udf(
        lambda embeddings: _encode_pivot_permutations(embeddings, pivots, probed),
        "binary",
    )
    valid_df = (
        _filter_valid_vectors(queries)
        .where(F.size("embedding") == length)
        .where(lit(len(pivots) > 0))
        .distinct()
    )
    queries = materialize(
        valid_df.withColumn("pivots", permutation_udf("embedding")), "queries"
    )

    n_blocks = max(
        -(
            -queries.count()
            // (block_queries or _vectors_per_partition(length, probed))
        ),
        1,
    )
    output_dir = new_temp_path(spark, "neighbours")
    for block_id in range(n_blocks):
        block = spark.sparkContext.broadcast(
            queries.where(_hash_partition_id(n_blocks) == block_id).toArrow()
        )
        search = partial(
            _search_shards, block=block, k=k, reranked_share=reranked_share
        )
        _rank_top_k(
            index.shards.mapInArrow(search, from_arrow_schema(_CANDIDATE_SCHEMA)), k
        ).write.parquet(f"{output_dir}/{block_id}")
        block.destroy()
    neighbours = spark.read.schema(_RANKED_SCHEMA).parquet(f"{output_dir}/*")
    # Rank again across blocks, since vectors that share a query id may fall in different blocks.
    return neighbours if n_blocks == 1 else _rank_top_k(neighbours, k)


def measure_recall(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    probed: int = PROBED_PIVOTS,
    reranked_share: float = RERANK_FRACTION,
) -> float:
    """Return recall@k for these settings, or 1 if there are no true neighbours. This runs a brute-force search."""
    join_keys = ["query_id", "vec_id"]
    exact_df = nearest_neighbours(index, queries, k, probed=1, reranked_share=1).select(
        *join_keys
    )
    approx_df = nearest_neighbours(index, queries, k, probed, reranked_share)
    n_exact, n_recalled = (
        exact_df.join(approx_df, join_keys, "left")
        .agg(F.count("*"), F.count("rank"))
        .first()
    )
    return n_recalled / n_exact if n_exact else 1.0


def _vectors_per_partition(length: int, n_pivots: int) -> int:
    """Return how many vectors, including their pivot permutations, fit in a shard or query block."""
    return max(PARTITION_BYTES // (8 * length + 4 * n_pivots), 1)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero norm.

    Single-precision vectors are shuffled and stored without upcasting. All arithmetic is in double precision.
    """
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    typed_df = vectors.select(col("vec_id").cast("long"), embedding)
    # A null component makes the sum null, and Spark treats NaN as larger than infinity.
    squared_norm = aggregate(
        _embedding_as_doubles(), lit(0.0), lambda acc, x: acc + x * x
    )
    return typed_df.where(
        col("vec_id").isNotNull() & (squared_norm > 0) & (squared_norm < float("inf"))
    )


def _embedding_as_doubles() -> Column:
    return col("embedding").cast("array<double>")


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id", _embedding_as_doubles()), n_partitions)


def _sample_pivots(vectors: DataFrame, count: int, length: int) -> np.ndarray:
    """Return the `count` distinct vectors with the smallest hashes, normalized. Selection shuffles only the hashes."""
    hashed_df = vectors.select(
        xxhash64(_embedding_as_doubles()).alias("lot"), "embedding"
    )
    smallest_hashes = hashed_df.select("lot").distinct().orderBy("lot").limit(count)
    sampled_df = hashed_df.join(
        broadcast(smallest_hashes), "lot", "left_semi"
    ).dropDuplicates(["lot"])
    pivots = _to_matrix(sampled_df.toArrow().sort_by("lot")["embedding"], length)
    return pivots / _norms(pivots)[:, None]


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    max_scores = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    ranked_df = keep_top_n(
        max_scores, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    return flat(embeddings)[0].astype(float).reshape(-1, length)


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


def _find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each vector's `count` nearest pivots, nearest first."""
    count, permutations = min(count, len(pivots)), []
    for start in range(0, len(vectors), _VECTOR_BATCH_SIZE):
        distances = -vectors[start : start + _VECTOR_BATCH_SIZE] @ pivots.T
        nearest = np.argpartition(distances, count - 1, axis=1)[:, :count]
        permutations.append(
            np.take_along_axis(
                nearest, np.take_along_axis(distances, nearest, 1).argsort(axis=1), 1
            )
        )
    return np.vstack(permutations)


def _encode_pivot_permutations(
    embeddings: pa.Array, pivots: np.ndarray, count: int
) -> pa.Array:
    permutations = _find_nearest_pivots(
        _to_matrix(embeddings, pivots.shape[1]), pivots, count
    ).astype(np.int32)
    return to_binary_array(
        permutations.ravel(), np.arange(len(permutations) + 1) * permutations.shape[1]
    )


def _index_shard(
    shard_rows: pa.Table, pivots: np.ndarray, indexed_pivots: int
) -> pa.Table:
    """Build one serialized shard. Each posting is encoded as vector index * pivots per vector + pivot position."""
    shard_rows = shard_rows.sort_by("vec_id")
    permutations = _find_nearest_pivots(
        _to_matrix(shard_rows["embedding"], pivots.shape[1]), pivots, indexed_pivots
    ).ravel()
    arrays = {
        "ids": shard_rows["vec_id"].to_numpy(),
        "vectors": flat(shard_rows["embedding"])[0],
        "file_starts": lengths_to_offsets(
            np.bincount(permutations, minlength=len(pivots))
        ),
        "postings": np.argsort(permutations, kind="stable").astype(np.int32),
    }
    return pa.table(
        {
            "shard": shard_rows["shard"][:1],
            **{name: [array.tobytes()] for name, array in arrays.items()},
        }
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch],
    block: Broadcast[pa.Table],
    k: int,
    reranked_share: float,
) -> Iterator[pa.RecordBatch]:
    queries = block.value
    top_k = _CANDIDATE_SCHEMA.empty_table()
    if not len(queries):
        return
    for batch in batches:
        for row in range(len(batch)):
            shard = _Shard(
                batch.slice(row, 1).to_pylist()[0], len(queries["embedding"][0])
            )
            top_k = _keep_top_k(
                pa.concat_tables(
                    [top_k, _search_shard(shard, queries, k, reranked_share)]
                ),
                k,
            )
    yield from top_k.to_batches()


def _search_shard(
    shard: _Shard, block: pa.Table, k: int, reranked_share: float
) -> pa.Table:
    depth = max(int(reranked_share * len(shard.ids)), _MIN_RERANK_CANDIDATES, 2 * k)
    queries = _to_matrix(block["embedding"], shard.vectors.shape[1])
    results = []
    for query_id, query, permutation in zip(
        block["vec_id"].to_pylist(), queries, block["pivots"].to_pylist()
    ):
        ranking = shard.by_footrule(np.frombuffer(permutation, np.int32), query_id)
        neighbour_ids, scores = shard.rerank(query, ranking, k, depth)
        results.append((np.full(len(neighbour_ids), query_id), neighbour_ids, scores))
    return pa.table(list(map(np.concatenate, zip(*results))), schema=_CANDIDATE_SCHEMA)


def _keep_top_k(candidates: pa.Table, k: int) -> pa.Table:
    """Return the `k` nearest distinct ids per query, each with its highest score."""
    max_scores = candidates.group_by(
        ["query_id", "vec_id"], use_threads=False
    ).aggregate([("score", "max")])
    sort_keys = [
        ("query_id", "ascending"),
        ("score", "descending"),
        ("vec_id", "ascending"),
    ]
    max_scores = max_scores.rename_columns(_CANDIDATE_SCHEMA.names).sort_by(sort_keys)
    return max_scores.filter(
        concat_ranges(0, runs(max_scores["query_id"].to_numpy())[1]) < k
    )


class _Shard:
    """A shard deserialized for searching. Its vectors are sorted by id."""

    def __init__(self, record: dict[str, bytes], length: int):
        self.ids = np.frombuffer(record["ids"], np.int64)
        component_bytes = len(record["vectors"]) // (len(self.ids) * length)
        self.vectors = (
            np.frombuffer(record["vectors"], f"f{component_bytes}")
            .astype(float)
            .reshape(-1, length)
        )
        self.norms = _norms(self.vectors)
        self.repeated_ids = np.count_nonzero(self.ids[1:] == self.ids[:-1])

        postings = np.frombuffer(record["postings"], np.int32)
        offsets = np.frombuffer(record["file_starts"], np.int64)
        self.posted = len(postings) // len(self.ids)
        self.file_sizes = np.diff(offsets)
        self.members, self.positions = (
            np.split(array, offsets[1:-1]) for array in np.divmod(postings, self.posted)
        )

    def by_footrule(self, permutation: np.ndarray, query_id: int) -> np.ndarray:
        """Return vector indices by ascending footrule distance, excluding vectors whose id is `query_id`.

        A pivot missing from a permutation is treated as positioned just past the end. All vectors therefore start from
        the same baseline distance, and each shared pivot reduces it by twice the gap between the later of its two
        positions and that end position.
        """
        pivot_ids = permutation.tolist()
        size = len(self.ids)
        vector_indices = np.concatenate([self.members[pivot] for pivot in pivot_ids])
        positions = np.concatenate([self.positions[pivot] for pivot in pivot_ids])
        query_positions = np.repeat(
            np.arange(len(permutation), dtype=np.int32), self.file_sizes[permutation]
        )
        reductions = max(len(permutation), self.posted) - np.maximum(
            positions, query_positions
        )
        footrule = -2 * np.bincount(vector_indices, reductions, size).astype(np.int64)
        return np.sort((footrule * size + np.arange(size))[self.ids != query_id]) % size

    def rerank(
        self, query: np.ndarray, ranking: np.ndarray, k: int, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `k` nearest distinct ids among the top candidates in `ranking`, with their exact scores."""
        scores = np.empty(0)
        while True:
            unscored = ranking[len(scores) : depth]
            # Sum row by row so that identical vectors get exactly equal scores regardless of position.
            dot_products = (self.vectors.take(unscored, axis=0) * query).sum(axis=1)
            scores = np.append(
                scores, dot_products / (self.norms[unscored] * _norms(query))
            )
            ids = self.ids[ranking[:depth]]
            top_k = np.lexsort((ids, -scores))[: k + self.repeated_ids]
            top_k = top_k[np.sort(np.unique(ids[top_k], return_index=True)[1])[:k]]
            if depth >= len(ranking) or (len(top_k) == k and top_k.max() < depth // 2):
                return ids[top_k], scores[top_k]
            depth *= 2
