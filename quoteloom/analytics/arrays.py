"""NumPy views of batched time series, for vectorised processing of all symbols in a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_DAYS_PER_CHUNK = 2048


class RaggedArray:
    """A flattened Arrow column of non-empty lists that tracks each element's series index and position within it."""

    def __init__(self, lists: pa.Array | pa.ChunkedArray):
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        self.values = lists.flatten().to_numpy()
        self.lengths = lists.value_lengths().to_numpy()
        self.ends = np.cumsum(self.lengths)
        self.starts = self.ends - self.lengths
        self.series = np.repeat(np.arange(len(lists)), self.lengths)
        self.steps = np.arange(len(self.values)) - self.starts[self.series]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` per series. `values` must have the same layout as `self.values`."""
        return np.add.reduceat(values, self.starts)

    def decayed_sums(self, values: np.ndarray, decay: float | np.ndarray) -> np.ndarray:
        """Solve `out[t] = decay * out[t - 1] + values[t]` within each series. `decay` may differ between series.

        Uses a prefix scan that doubles its stride on each pass, so a series of length n needs only O(log n) passes.
        """
        out = np.array(values, dtype=float)
        weight = np.broadcast_to(decay, self.lengths.shape)[self.series]
        stride = 1
        while stride < self.lengths.max(initial=0):
            out[stride:] += np.where(
                self.steps[stride:] >= stride, weight[stride:] * out[:-stride], 0.0
            )
            weight, stride = weight * weight, 2 * stride
        return out

    def to_lists(self, values: np.ndarray | pa.Array) -> pa.Array:
        """Convert flat values back to an Arrow array with one list per series."""
        return pa.ListArray.from_arrays(
            pa.array(np.append(0, self.ends), pa.int32()), values
        )


def iter_return_matrices(
    vectors: pa.Table | pa.RecordBatch, missing: float, min_symbols: int = 1
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pivot `days` and `rets` into dense symbol-by-day matrices, yielding `(days, matrix)` per bounded chunk of days.

    Only days on which at least `min_symbols` symbols have a return are included.
    """
    rets = RaggedArray(vectors["rets"])
    flat_days = RaggedArray(vectors["days"]).values
    days, n_symbols = np.unique(flat_days, return_counts=True)
    days = days[n_symbols >= min_symbols]
    for start in range(0, len(days), _DAYS_PER_CHUNK):
        chunk_days = days[start : start + _DAYS_PER_CHUNK]
        in_chunk = np.isin(flat_days, chunk_days)
        matrix = np.full((len(vectors), len(chunk_days)), missing)
        matrix[
            rets.series[in_chunk], np.searchsorted(chunk_days, flat_days[in_chunk])
        ] = rets.values[in_chunk]
        yield chunk_days, matrix
