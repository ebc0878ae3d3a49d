"""Vectorized word splitting for batches of texts, without allocating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from quoteloom.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges

_SPACE = ord(" ")
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15  # 2**64 divided by the golden ratio

# Alphabets are byte translation tables that map separators (including newline) to a space and optionally fold case.
NON_SPACE = bytes(_SPACE if bytes([byte]).isspace() else byte for byte in range(256))
NON_SPACE_LOWER = NON_SPACE.lower()
ALPHANUMERIC_LOWER = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else _SPACE for byte in range(256)
).lower()


class Words:
    """The words of a batch of texts, indexed consecutively across the batch. A null text has no words.

    `data` is a flat byte buffer with a space after each word, where word i starts at `offsets[i]`. Text t has
    `counts[t]` words, starting at word index `bounds[t]`.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, alphabet: bytes = NON_SPACE):
        binary_texts = (
            texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
        )
        buffer = np.frombuffer(
            b"\n".join([*binary_texts, b""]).translate(alphabet), np.uint8
        )
        keep_mask = buffer != _SPACE
        boundaries = np.flatnonzero(np.diff(keep_mask, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        keep_mask[ends] = True
        self.data = buffer[keep_mask]
        self.offsets = lengths_to_offsets(ends - starts + 1)
        self.bounds = np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in binary_texts])
        )
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def array(self) -> pa.Array:
        """Return the words as a binary array, each with its trailing space."""
        return to_binary_array(self.data, self.offsets)

    def passages(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the given spans of consecutive words as a binary array, with a space after each word."""
        sizes = self.offsets[starts + lengths] - self.offsets[starts]
        return to_binary_array(
            self.data[concat_ranges(self.offsets[starts], sizes)],
            lengths_to_offsets(sizes),
        )

    def hashes(self) -> np.ndarray:
        """Return a fast 64-bit polynomial hash of each word. Use for partitioning and estimates, never for equality."""
        size = len(self.data)
        powers = np.cumprod(np.broadcast_to(np.uint64(_HASH_MULTIPLIER), size))
        sums = np.add.reduceat(powers * self.data, self.offsets[:-1])
        # Normalize the exponents so that a word's hash is independent of its position and the batch size.
        return mix_bits(
            sums
            * powers[size - 1 - self.offsets[:-1]]
            * np.uint64(pow(_HASH_MULTIPLIER, -size, 1 << 64))
        )


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each word. Hashes of n-grams that extend past the end of their text are invalid."""
    combined = hashes.copy()
    for step in range(1, ngram_size):
        combined *= np.uint64(_HASH_MULTIPLIER)
        combined[:-step] += hashes[step:]
    return mix_bits(combined)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply an avalanche mix (hash finalizer) to unsigned 64-bit values."""
    values = (values ^ (values >> 32)) * np.uint64(_HASH_MULTIPLIER)
    return values ^ (values >> 29)
