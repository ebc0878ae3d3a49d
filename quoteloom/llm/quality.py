"""Document quality classifier: gradient-boosted trees over features computed only from each document's full text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from quoteloom.llm.arrays import flat, map_texts, parent_indices, concat_ranges, runs
from quoteloom.llm.boosting import BoostedTrees, fit_boosted_trees
from quoteloom.llm.rows import select_id_and_text
from quoteloom.llm.words import Words, ngram_hashes

MAX_TRAINING_ROWS = 50_000
THRESHOLD = 0.5

_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "lower_case": string.ascii_lowercase.encode(),
    "digits": string.digits.encode(),
    "beyond_ascii": bytes(range(128, 256)),
    "full_stops": b".",
    "pauses": b",;:",
    "outcries": b"!?",
    "dividers": b"|/\\_=-",
    "symbols": b"#$%&*+<>@[]^{}~",
}
FEATURE_NAMES = (
    "words",
    "mean_word_bytes",
    "word_bytes_deviation",
    "short_words",
    "long_words",
    "capitalised_words",
    "commonest_word",
    "repeated_words",
    "repeated_pairs",
    "repeated_five_word_runs",
    "words_per_line",
    "repeated_lines",
    "finished_lines",
    *_BYTE_CLASSES,
)
# Byte translation table that makes each line tokenize as a single word.
_LINES_TO_WORDS_TABLE = bytes.maketrans(b"\n\r ", b"  _")


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> BoostedTrees:
    """Train on `labels.quality` (0 or 1, keyed by `doc_id`) using at most `max_training_rows` hash-sampled documents.

    Features are collected to the driver, but texts are not. Null ids, null labels and labels with no matching document
    are ignored. Multiple labels for an id are averaged, and an id with multiple texts yields one training example.
    With no labels, the model predicts 0.5 for every text.
    """
    texts = select_id_and_text(docs)
    sampled_labels = (
        labels.filter(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(avg(col("quality").cast("double")).alias("label"))
        .join(texts, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_training_rows)
    )
    features_udf = arrow_udf(
        lambda texts: map_texts(_extract_feature_lists, texts), "array<double>"
    )
    examples = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", features_udf("text").alias("statistics"))
        .groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    return fit_boosted_trees(
        flat(examples["statistics"])[0].reshape(-1, len(FEATURE_NAMES)),
        examples["label"].to_numpy(),
    )


def quality_score(model: BoostedTrees, text: Column | str = "text") -> Column:
    """Return the probability that a text is high quality. Null is scored as empty text, whose features are all 0."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_text_features(texts)))

    return arrow_udf(lambda texts: map_texts(score_batch, texts), "double")(text)


def drop_low_quality(
    docs: DataFrame, model: BoostedTrees, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score at least `threshold`, preserving all columns. Each row is scored independently."""
    return docs.filter(quality_score(model, col("text").cast("string")) >= threshold)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text, in `FEATURE_NAMES` order. Most are ratios over words, lines or word bytes."""
    words = Words(texts)
    lines = Words(texts, _LINES_TO_WORDS_TABLE)
    word_lengths = np.diff(words.offsets) - 1
    hashes = words.hashes()
    first_bytes = words.data[words.offsets[:-1]]
    mean_length = _mean_per_text(words, word_lengths)
    repeated_word_ratio, top_word_ratio = _ngram_repetition_ratios(words, hashes, 1)
    features = {
        "words": words.counts,
        "mean_word_bytes": mean_length,
        "word_bytes_deviation": np.sqrt(
            np.maximum(_mean_per_text(words, word_lengths**2) - mean_length**2, 0)
        ),
        "short_words": _mean_per_text(words, word_lengths <= 3),
        "long_words": _mean_per_text(words, word_lengths > 20),
        "capitalised_words": _mean_per_text(
            words, (first_bytes >= ord("A")) & (first_bytes <= ord("Z"))
        ),
        "commonest_word": top_word_ratio,
        "repeated_words": repeated_word_ratio,
        "repeated_pairs": _ngram_repetition_ratios(words, hashes, 2)[0],
        "repeated_five_word_runs": _ngram_repetition_ratios(words, hashes, 5)[0],
        "words_per_line": words.counts / np.maximum(lines.counts, 1),
        "repeated_lines": _ngram_repetition_ratios(lines, lines.hashes(), 1)[0],
        "finished_lines": _mean_per_text(
            lines, np.isin(lines.data[lines.offsets[1:] - 2], list(b'.!?"'))
        ),
    }
    bytes_by_text = np.split(words.data, words.offsets[words.bounds[1:-1]])
    byte_counts = np.array(
        [np.bincount(text_bytes, minlength=256) for text_bytes in bytes_by_text]
    )
    word_bytes = np.maximum(byte_counts.sum(axis=1) - words.counts, 1)
    for name, class_bytes in _BYTE_CLASSES.items():
        features[name] = byte_counts[:, list(class_bytes)].sum(axis=1) / word_bytes
    return np.column_stack([features[name] for name in FEATURE_NAMES])


def _mean_per_text(words: Words, values: np.ndarray) -> np.ndarray:
    return np.bincount(
        parent_indices(words.counts), values, len(words.counts)
    ) / np.maximum(words.counts, 1)


def _ngram_repetition_ratios(
    words: Words, hashes: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fractions of n-grams that repeat any earlier one and that repeat the most frequent one."""
    counts = np.maximum(words.counts - n + 1, 0)
    rows = parent_indices(counts)
    ngrams = ngram_hashes(hashes, n)[concat_ranges(words.bounds[:-1], counts)]
    starts, freqs = runs(np.sort(rows << 40 | (ngrams >> 24).view(np.int64)))
    max_repeats = np.zeros(len(counts), np.int64)
    np.maximum.at(max_repeats, rows[starts], freqs - 1)
    return np.bincount(rows[starts], freqs - 1, len(counts)) / np.maximum(
        counts, 1
    ), max_repeats / np.maximum(counts, 1)


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    feature_lists = pa.FixedSizeListArray.from_arrays(
        extract_text_features(texts).ravel(), len(FEATURE_NAMES)
    )
    return feature_lists.cast(pa.list_(pa.float64()))
