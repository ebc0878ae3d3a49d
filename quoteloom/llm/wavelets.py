"""Wavelet trees in the pointerless wavelet matrix layout (Claude, Navarro and Ordóñez, 2015), with vectorized queries.

Each tree stores one bit vector per level. Intervals are passed as two-row arrays of start and end positions.
"""

from __future__ import annotations

import numpy as np

from quoteloom.llm.arrays import lengths_to_offsets

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class BitVector:
    """A bit vector packed into 64-bit blocks, with the cumulative popcount before each block for rank queries."""

    def __init__(self, bits: np.ndarray):
        self.blocks = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self.ones_before = lengths_to_offsets(np.bitwise_count(self.blocks)).astype(
            np.int32
        )
        self.size, self.zeros = len(bits), len(bits) - int(self.ones_before[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_indices = positions >> 6
        masked_blocks = self.blocks.take(block_indices) & _LOW_BIT_MASKS.take(
            positions & 63
        )
        return self.ones_before.take(block_indices) + np.bitwise_count(masked_blocks)

    def follow(self, branches: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map each position to the next level along its 0 or 1 branch."""
        ones = self.rank(positions)
        return np.where(branches, self.zeros + ones, positions - ones)


class WaveletTree:
    """A balanced wavelet tree over small integers. Each value's path is its binary encoding, which preserves order."""

    def __init__(self, values: np.ndarray, alphabet_size: int):
        self.levels = []
        for level in reversed(range(max(alphabet_size - 1, 1).bit_length())):
            bits = values & (1 << level) > 0
            self.levels.append((1 << level, BitVector(bits)))
            values = _stable_partition(values, bits)

    def descend(self, values: np.ndarray, intervals: np.ndarray) -> np.ndarray:
        """Map each interval to its value's leaf. Each bound becomes the leaf offset plus the value's rank there."""
        for bit_mask, bits in self.levels:
            intervals = bits.follow(values & bit_mask > 0, intervals)
        return intervals

    def smallest(self, intervals: np.ndarray) -> np.ndarray:
        """Return the minimum value in each non-empty interval (range minimum query)."""
        values = np.zeros(intervals.shape[1], np.int64)
        for bit_mask, bits in self.levels:
            ones = bits.rank(intervals)
            zeros = intervals - ones
            only_ones = zeros[0] == zeros[1]
            values += bit_mask * only_ones
            intervals = np.where(only_ones, bits.zeros + ones, zeros)
        return values


class HuffmanWaveletTree:
    """A Huffman-shaped wavelet tree, whose size in bits is close to the entropy of the sequence.

    Frequent symbols have shorter codes, so their rank queries are faster. The alphabet must have at least two symbols.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self.counts = np.bincount(symbols, minlength=alphabet_size)
        self.lengths = _huffman_code_lengths(self.counts)
        self.codes = _assign_huffman_codes(self.lengths)
        self.levels, codes = [], self.codes[symbols]
        for level in range(self.lengths.max()):
            bits = codes & (1 << level) > 0
            self.levels.append(BitVector(bits))
            codes = _stable_partition(codes, bits)[
                : self.counts[self.lengths > level + 1].sum()
            ]

    def descend(self, symbols: np.ndarray, intervals: np.ndarray) -> np.ndarray:
        """Map each interval to its symbol's leaf. Each bound becomes the leaf offset plus the symbol's rank there."""
        lengths = self.lengths[symbols]
        longest_first = np.argsort(-lengths, kind="stable")
        codes = self.codes[symbols[longest_first]]
        bounds = intervals.take(longest_first, axis=-1)
        for level, n_active in enumerate(
            len(symbols) - np.cumsum(np.bincount(lengths))[:-1]
        ):
            branches = codes[:n_active] & (1 << level) > 0
            bounds[..., :n_active] = self.levels[level].follow(
                branches, bounds[..., :n_active]
            )
        leaf_bounds = np.empty_like(bounds)
        leaf_bounds[..., longest_first] = bounds
        return leaf_bounds


def _stable_partition(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return np.concatenate([values.compress(~bits), values.compress(bits)])


def _huffman_code_lengths(counts: np.ndarray) -> np.ndarray:
    """Compute Huffman code lengths. Each step pairs all nodes whose weight is at most the sum of the two smallest."""
    weights = counts
    nodes = np.arange(len(counts))
    n_nodes = len(counts)
    merges = []
    while len(nodes) > 1:
        order = np.argsort(weights, kind="stable")
        weights, nodes = weights[order], nodes[order]
        n_paired = np.searchsorted(weights, weights[0] + weights[1], "right") // 2 * 2
        parents = np.arange(n_nodes, n_nodes + n_paired // 2)
        merges.append((nodes[:n_paired], parents))
        weights = np.concatenate(
            [weights[n_paired:], weights[:n_paired:2] + weights[1:n_paired:2]]
        )
        nodes = np.concatenate([nodes[n_paired:], parents])
        n_nodes = n_nodes + len(parents)

    depths = np.zeros(n_nodes, np.int8)
    for children, parents in reversed(merges):
        depths[children] = np.repeat(depths[parents] + 1, 2)
    return depths[: len(counts)]


def _assign_huffman_codes(lengths: np.ndarray) -> np.ndarray:
    """Assign prefix codes of the given lengths, least significant bit first.

    Leaves are placed last on each level, so the next level can drop them by truncation.
    """
    codes = np.zeros(len(lengths), np.int64)
    internal = np.zeros(1, np.int64)
    for level in range(lengths.max()):
        nodes = np.concatenate([internal, internal | (1 << level)])
        leaf_symbols = np.flatnonzero(lengths == level + 1)
        internal, codes[leaf_symbols] = np.split(
            nodes, [len(nodes) - len(leaf_symbols)]
        )
    return codes
