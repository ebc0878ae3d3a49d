"""Market-wide search for symbols with similar returns in a quarter, using random-hyperplane LSH.

Two return vectors fall on the same side of a random hyperplane with probability 1 - angle / pi (Charikar, 2002). Each
hyperplane yields one hash bit, a band combines several bits, and only symbols that match on a whole band are compared.
Quarters with more symbols use more bits per band to keep buckets small, and more bands to maintain recall.

Only a compact signature of additional hash bits is shuffled for each band. The full vectors are joined back for the
candidate pairs that pass the signature filter.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    greatest,
    lit,
    log1p,
    log2,
    posexplode,
    transform,
    trunc,
    unix_date,
)

from quoteloom.analytics.arrays import RaggedArray
from quoteloom.analytics.series import build_return_vectors
from quoteloom.folders import materialize
from quoteloom.operators.joins import broadcast_if_small
from quoteloom.operators.messages import evaluate_once
from quoteloom.operators.tiles import compare_within_groups

_MAX_QUARTER_DAYS = 92
_MIN_BAND_BITS = 2
_SIGNATURE_BITS = 512
_SIGNATURE_DEVIATIONS = 4.5


def lookalike_pairs(
    store: DataFrame,
    threshold: float = 0.8,
    min_returns: int = 40,
    recall: float = 0.995,
    bucket_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Find symbol pairs whose returns in a quarter have a cosine similarity of at least `threshold`.

    Missing returns are treated as 0. The reported `similarity` is exact. A pair exactly at the threshold is found with
    probability `recall`, and more similar pairs with higher probability.
    """
    quarterly_vectors = build_return_vectors(
        store, min_returns, trunc("ngay", "quarter").alias("quarter_start")
    )
    nonzero_vectors = quarterly_vectors.filter(exists("rets", lambda ret: ret != 0))
    days_of_quarter = transform("days", lambda day: day - unix_date("quarter_start"))
    vectors = materialize(
        nonzero_vectors.withColumn("days", days_of_quarter), "quarters"
    )

    match_prob = 1 - math.acos(threshold) / math.pi
    n_bits = greatest(ceil(log2(count("*") / bucket_size)), lit(_MIN_BAND_BITS))
    n_bands = coalesce(
        ceil(math.log(1 - recall) / log1p(-F.pow(match_prob, n_bits))), lit(1)
    )
    lsh_params = vectors.groupBy("quarter_start").agg(
        n_bits.alias("n_bits"), n_bands.alias("n_bands")
    )

    @arrow_udf("buckets array<bigint>, signature binary")
    def compute_hashes(
        days: pa.Array, rets: pa.Array, bits: pa.Array, bands: pa.Array
    ) -> pa.Array:
        dense = _to_unit_vectors(days, rets)
        fields = [
            _assign_lsh_buckets(dense, bits.to_numpy(), bands.to_numpy(), seed),
            _compute_signatures(dense, seed),
        ]
        return pa.StructArray.from_arrays(fields, ["buckets", "signature"])

    hashed = vectors.join(broadcast_if_small(lsh_params), "quarter_start").select(
        "quarter_start",
        "code",
        compute_hashes("days", "rets", "n_bits", "n_bands").alias("hashes"),
    )
    members = materialize(hashed, "hashes").select(
        "quarter_start",
        "code",
        "hashes.signature",
        posexplode("hashes.buckets").alias("band", "bucket"),
    )
    min_match_rate = match_prob - _SIGNATURE_DEVIATIONS * math.sqrt(
        match_prob * (1 - match_prob) / _SIGNATURE_BITS
    )

    def find_candidates(tile: pa.Table, mask: np.ndarray) -> pa.Table:
        bits = np.unpackbits(
            np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint8)
        )
        signs = bits.reshape(len(tile), -1).astype(np.float32) * 2 - 1
        a, b = np.nonzero(
            mask & (signs @ signs.T >= (2 * min_match_rate - 1) * _SIGNATURE_BITS)
        )
        codes = {"code_a": tile["code"].take(a), "code_b": tile["code"].take(b)}
        return pa.table({"quarter_start": tile["quarter_start"].take(a), **codes})

    @arrow_udf("double")
    def cosine_similarity(
        days_a: pa.Array, rets_a: pa.Array, days_b: pa.Array, rets_b: pa.Array
    ) -> pa.Array:
        return pa.array(
            np.minimum(
                (
                    _to_unit_vectors(days_a, rets_a) * _to_unit_vectors(days_b, rets_b)
                ).sum(axis=1),
                1,
            )
        )

    bucket_keys = ["quarter_start", "band", "bucket"]
    schema = "quarter_start date, code_a string, code_b string"
    pairs = compare_within_groups(
        members, bucket_keys, members, find_candidates, schema, 2 * bucket_size
    ).distinct()
    for side in "ab":
        renamed = vectors.withColumnsRenamed(
            {name: f"{name}_{side}" for name in ("code", "days", "rets")}
        )
        pairs = pairs.join(renamed, ["quarter_start", f"code_{side}"])
    scored_pairs = evaluate_once(
        pairs, "similarity", cosine_similarity("days_a", "rets_a", "days_b", "rets_b")
    )
    similar_pairs = scored_pairs.filter(col("similarity").between(threshold, 1))
    return similar_pairs.select("quarter_start", "code_a", "code_b", "similarity")


def _to_unit_vectors(days: pa.Array, rets: pa.Array) -> np.ndarray:
    """Convert sparse returns, indexed by day of quarter, to dense L2-normalised vectors."""
    day_indices = RaggedArray(days)
    dense = np.zeros((len(days), _MAX_QUARTER_DAYS))
    dense[day_indices.series, day_indices.values] = RaggedArray(rets).values
    return dense / np.linalg.norm(dense, axis=1, keepdims=True)


def _compute_signatures(vectors: np.ndarray, seed: int) -> pa.Array:
    planes = np.random.default_rng([seed, 0, 1]).standard_normal(
        (_SIGNATURE_BITS, _MAX_QUARTER_DAYS)
    )
    return pa.array(
        map(bytes, np.packbits(vectors @ planes.T > 0, axis=1)), pa.binary()
    )


def _assign_lsh_buckets(
    vectors: np.ndarray, bits: np.ndarray, bands: np.ndarray, seed: int
) -> pa.Array:
    """Return each vector's bucket id per band. A band's hyperplanes depend only on the seed and the band index."""
    max_bits = bits.max(initial=0)
    max_bands = bands.max(initial=0)
    bucket_ids = np.empty((len(vectors), max_bands), np.int64)
    for band in range(max_bands):
        planes = np.random.default_rng([seed, band]).standard_normal(
            (max_bits, _MAX_QUARTER_DAYS)
        )
        bucket_ids[:, band] = (
            (vectors @ planes.T > 0) @ (1 << np.arange(max_bits))
        ) & ((1 << bits) - 1)
    offsets = pa.array(np.append(0, np.cumsum(bands)), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, bucket_ids[np.arange(max_bands) < bands[:, None]]
    )
