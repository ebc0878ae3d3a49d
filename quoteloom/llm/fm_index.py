"""A compressed word-level FM-index of one shard, with search vectorized across query texts.

The index stores neither the text nor its suffix array: only the vocabulary, the Burrows-Wheeler transform in a
Huffman-shaped wavelet tree, and a second wavelet tree over the document that each suffix belongs to.
"""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc

from quoteloom.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from quoteloom.llm.wavelets import HuffmanWaveletTree, WaveletTree
from quoteloom.llm.words import Words

_SEPARATOR, _UNKNOWN, _FIRST_WORD = range(3)


class FMIndex:
    """An FM-index over one or more texts, where `doc_ids` gives the document id of each text."""

    def __init__(self, words: Words, doc_ids: np.ndarray):
        encoded = words.array().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.doc_ids, doc_ranks = np.unique(doc_ids, return_inverse=True)
        text = np.insert(
            encoded.indices.to_numpy() + _FIRST_WORD, words.bounds[1:], _SEPARATOR
        )
        self.size, alphabet = len(text), np.arange(len(self.vocabulary) + _FIRST_WORD)

        suffix_array = _build_suffix_array(text)
        self.transform = HuffmanWaveletTree(text[suffix_array - 1], len(alphabet))
        self.documents = WaveletTree(
            np.repeat(doc_ranks, words.counts + 1)[suffix_array], len(self.doc_ids)
        )
        symbol_offsets = lengths_to_offsets(self.transform.counts)[:-1]
        self.leaf_to_suffixes = symbol_offsets - self.transform.descend(
            alphabet, np.zeros_like(alphabet)
        )

    def matching_statistics(
        self, words: Words, doc_ids: np.ndarray, min_length: int = 1
    ) -> np.ndarray:
        """Return the length of the longest match starting at each word, among indexed texts with a smaller id.

        Lengths below `min_length` are reported as 0. A text that matches in full needs one backward search. Any other
        needs one per possible end of a long enough match, so long texts are best streamed in overlapping passages.
        """
        vocab_indices = pc.index_in(words.array(), self.vocabulary)
        symbols = pc.add(vocab_indices, _FIRST_WORD).fill_null(_UNKNOWN).to_numpy()
        doc_ranks = np.searchsorted(self.doc_ids, doc_ids)
        starts, ends = words.bounds[:-1], words.bounds[1:]

        max_ends = np.zeros(len(words) + 1, np.int64)
        match_starts = self._search_backward(symbols, starts, ends, doc_ranks)
        np.maximum.at(max_ends, match_starts, ends)

        n_extra_ends = np.where(
            match_starts > starts, np.maximum(words.counts - min_length, 0), 0
        )
        text_idx = parent_indices(n_extra_ends)
        ends = concat_ranges(starts + min_length, n_extra_ends)
        np.maximum.at(
            max_ends,
            self._search_backward(symbols, starts[text_idx], ends, doc_ranks[text_idx]),
            ends,
        )

        lengths = np.maximum.accumulate(max_ends)[:-1] - np.arange(len(words))
        return np.where(lengths >= min_length, lengths, 0)

    def _search_backward(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        doc_ranks: np.ndarray,
    ) -> np.ndarray:
        """For each end, return the start of the longest match in a lower-ranked document, no earlier than `starts`."""
        match_starts = ends.copy()
        active = np.flatnonzero(ends > starts)
        intervals = np.repeat([[0], [self.size]], len(active), axis=1)
        while len(active):
            symbol = symbols[match_starts[active] - 1]
            occurrences = intervals[1] - intervals[0]
            intervals = (
                self.transform.descend(symbol, intervals)
                + self.leaf_to_suffixes[symbol]
            )
            is_match = intervals[0] < intervals[1]
            # Recheck only narrowed intervals: a match with the same occurrence count is still in the same documents.
            narrowed = np.flatnonzero(
                is_match & (intervals[1] - intervals[0] < occurrences)
            )
            is_match[narrowed] = (
                self.documents.smallest(intervals.take(narrowed, axis=1))
                < doc_ranks[active[narrowed]]
            )
            match_starts[active[is_match]] -= 1
            can_extend = is_match & (match_starts[active] > starts[active])
            active = active[can_extend]
            intervals = intervals.compress(can_extend, axis=1)
        return match_starts


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. Separators rank by position, so comparisons never cross a text boundary."""
    size, prefix_length = len(text), 1
    keys = np.where(text == _SEPARATOR, np.arange(size) - size, text)
    while True:
        unique_keys, ranks = np.unique(keys, return_inverse=True)
        if len(unique_keys) == size:
            suffix_array = np.empty(size, np.int64)
            suffix_array[ranks] = np.arange(size)
            return suffix_array
        keys = ranks * size + np.roll(ranks, -prefix_length)
        prefix_length *= 2
