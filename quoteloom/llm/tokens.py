"""Pretrained tokenizers, broadcast to the executors and applied to batches of untruncated texts."""

from __future__ import annotations

import base64
import hashlib
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from quoteloom.llm.arrays import to_binary_array, map_texts
from quoteloom.llm.rows import sanitize_text
from quoteloom.llm.words import Words

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
ID_TYPE = np.dtype("<u4")

# Pre-tokenization regex applied before BPE merges. Rank files do not store it.
_RANK_FILE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PROBE_TEXT = " One  word,\tIt's\r\n2 MORE!? \x0b\x0c."
_WORD_CACHE_SIZE = 500_000
_EMPTY_WORD_CACHE = dict.fromkeys(["words", "ids"], pa.array([], pa.binary()))
_WORDS_PER_TEXT = 64
_WORD_SEPARATOR = b"\x01 "


class Tokenizer:
    """A tokenizer loaded from a `tokenizers` JSON file or a `.tiktoken` rank file. Only the driver reads the file.

    With `by_word`, each worker caches token ids per word, which produces the same ids several times faster. This
    requires a JSON tokenizer that ignores case and whitespace and never merges a letter with trailing punctuation.
    """

    def __init__(
        self,
        spark: SparkSession,
        file_name: str,
        folder: str | None = None,
        by_word: bool = False,
    ):
        path = Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], file_name)
        content = path.read_bytes()
        self.version = f"{path.stem}@{hashlib.sha256(content).hexdigest()[:12]}"
        if path.suffix == ".tiktoken":
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, content.splitlines())
            }
            model = tiktoken.Encoding(
                path.stem,
                pat_str=_RANK_FILE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
        else:
            model = tokenizers.Tokenizer.from_buffer(content)
            model.no_truncation()
            model.no_padding()
        if by_word and _encode_by_word(model, pa.array([_PROBE_TEXT]), {})[
            0
        ].as_py() != _encode_text(model, _PROBE_TEXT):
            raise ValueError(
                f"{file_name} encodes case or white space, so it cannot be applied word by word"
            )
        # Workers reuse broadcast values across tasks, so the word cache stored in this dict is reused too.
        self._shipped = spark.sparkContext.broadcast((model, {} if by_word else None))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed little-endian uint32 token ids, adding no special tokens. Nulls are not allowed."""
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Each Spark task has a single core
        model, cache = self._shipped.value
        if cache is None:
            return pa.array(
                [_encode_text(model, text) for text in texts.to_pylist()], pa.binary()
            )
        return _encode_by_word(model, texts, cache)

    def count(self, text: Column | str) -> Column:
        """Return the number of tokens in `text`, or 0 if it is null."""

        def count_slice_tokens(texts: pa.Array) -> pa.Array:
            return pc.divide(
                pc.binary_length(self.encode(texts)).cast(pa.int64()), ID_TYPE.itemsize
            )

        return arrow_udf(lambda texts: map_texts(count_slice_tokens, texts), "long")(
            sanitize_text(text)
        )


def _encode_text(model: tokenizers.Tokenizer | tiktoken.Encoding, text: str) -> bytes:
    if isinstance(model, tiktoken.Encoding):
        return np.array(model.encode_ordinary(text), ID_TYPE).tobytes()
    return np.array(
        model.encode_batch_fast([text], add_special_tokens=False)[0].ids, ID_TYPE
    ).tobytes()


def _encode_by_word(
    model: tokenizers.Tokenizer, texts: pa.Array, cache: dict[str, pa.Array]
) -> pa.Array:
    """Encode texts word by word. `cache` is an LRU cache of `words` and their token `ids`, updated in place."""
    words = _normalize_words(texts)
    encoded = words.array().dictionary_encode()
    distinct = encoded.dictionary
    cached = pa.table(cache or _EMPTY_WORD_CACHE)
    positions = pc.index_in(cached["words"], distinct)
    hits = positions.drop_null().to_numpy()
    misses = np.delete(np.arange(len(distinct)), hits)
    new_entries = pa.table(
        {
            "words": distinct.take(misses),
            "ids": _encode_word_batch(model, distinct.take(misses)),
        }
    )

    batch_entries = pa.concat_tables([cached.filter(positions.is_valid()), new_entries])
    recent_entries = pa.concat_tables(
        [batch_entries, cached.filter(positions.is_null())]
    ).slice(0, _WORD_CACHE_SIZE)
    cache.update(
        {
            name: recent_entries[name].combine_chunks()
            for name in recent_entries.column_names
        }
    )

    ids = (
        batch_entries["ids"]
        .combine_chunks()
        .take(np.argsort(np.concatenate([hits, misses])))
        .take(encoded.indices)
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(pa.array(words.bounds, pa.int32()), ids), b""
    )


def _normalize_words(texts: pa.Array) -> Words:
    """Split texts into words, lowercasing initial capitals and separating trailing punctuation.

    For example, "Word," becomes "word" and ",". This halves the number of distinct words. Only ASCII is modified, and
    only where doing so cannot affect Unicode composition of accents or create or break a special token.
    """
    words = Words(texts)
    data = words.data
    word_starts = words.offsets[:-1]
    text_ends = words.offsets[words.bounds]
    is_letter = ((data >= ord("a")) & (data <= ord("z"))) | (
        (data >= ord("A")) & (data <= ord("Z"))
    )
    data[word_starts[is_letter[word_starts] & is_letter[word_starts + 1]]] |= ord(
        "a"
    ) - ord("A")
    splits = (
        np.flatnonzero(is_letter[:-1] & (data[1:] >= ord("!")) & (data[1:] <= ord(".")))
        + 1
    )
    return Words(
        to_binary_array(
            np.insert(data, splits, ord(" ")),
            text_ends + np.searchsorted(splits, text_ends),
        )
    )


def _encode_word_batch(model: tokenizers.Tokenizer, distinct: pa.Array) -> pa.Array:
    """Encode words in separator-delimited chunks, falling back to one call per word if the separator is ambiguous."""
    words = distinct.to_numpy(zero_copy_only=False)
    sep_ids = np.frombuffer(_encode_text(model, _WORD_SEPARATOR.decode()), ID_TYPE)
    chunks = (
        words[start : start + _WORDS_PER_TEXT]
        for start in range(0, len(words), _WORDS_PER_TEXT)
    )
    ids = np.frombuffer(
        b"".join(
            _encode_text(model, _WORD_SEPARATOR.join([*chunk, b""]).decode())
            for chunk in chunks
        ),
        ID_TYPE,
    )
    sep_pos = np.flatnonzero(np.isin(ids, sep_ids))
    if len(sep_ids) != 1 or len(sep_pos) != len(words):
        return pa.array(
            [_encode_text(model, word.decode()) for word in words], pa.binary()
        )
    return to_binary_array(
        np.delete(ids, sep_pos),
        np.concatenate([[0], sep_pos - np.arange(len(sep_pos))]),
    )
