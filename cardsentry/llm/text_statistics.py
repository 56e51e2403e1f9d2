"""Text statistics and the derived features used by the quality models."""

import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType

from cardsentry.llm.rows import with_struct_fields
from cardsentry.llm.words import hash_shingles, hash_words, sorted_counts
from cardsentry.llm.workers import map_texts
from cardsentry.schemas import DOUBLE, LONG, build_schema

REPEAT_WINDOW_WORDS = 5

# Maps each statistic to the characters it counts.
CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".,;:",
    "n_exclamations": b"!?",
}

STATISTICS_SCHEMA = build_schema(
    n_words=LONG,
    word_chars=LONG,
    n_distinct_words=LONG,
    n_top_word=LONG,
    n_repeat_words=LONG,
    n_lines=LONG,
    n_dup_lines=LONG,
    **dict.fromkeys(CHARACTER_CLASSES, LONG),
    features=ArrayType(DOUBLE),
)

# Each feature is a (numerator, denominator) pair of counts. Lengths get a log transform and ratios a square root
# transform so that outliers do not dominate distance calculations.
_LENGTH_FEATURES = {
    "length": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
}
_RATIO_FEATURES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stop_share": ("n_stops", "word_chars"),
    "exclamation_share": ("n_exclamations", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
}
FEATURES = (*_LENGTH_FEATURES, *_RATIO_FEATURES)

# Removing whitespace and UTF-8 continuation bytes leaves one byte per code point in each word.
_WHITESPACE_AND_CONTINUATION_BYTES = string.whitespace.encode() + bytes(
    range(0x80, 0xC0)
)


def with_statistics(docs_df: DataFrame) -> DataFrame:
    """Add the ``STATISTICS_SCHEMA`` columns for ``text`` without a shuffle. All values are 0 for empty text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Blank lines are ignored, and
    a line is a duplicate if it equals an earlier one. ``n_top_word`` is the count of the most frequent word.
    ``n_repeat_words`` counts the words covered by repeated 5-grams, including their first occurrence.
    """
    return with_struct_fields(docs_df, map_texts(describe, STATISTICS_SCHEMA))


def describe(text: bytes) -> dict:
    """Compute the ``STATISTICS_SCHEMA`` fields for a single text."""
    hashes = hash_words(text.split())
    _, word_counts = sorted_counts(hashes)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    counts = {
        "n_words": len(hashes),
        "word_chars": len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES)),
        "n_distinct_words": len(word_counts),
        "n_top_word": int(word_counts.max(initial=0)),
        "n_repeat_words": _count_repeat_words(hashes),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
    } | {
        name: len(text) - len(text.translate(None, chars))
        for name, chars in CHARACTER_CLASSES.items()
    }

    def ratio(numerator: str, denominator: str | None) -> float:
        return counts[numerator] / (counts.get(denominator) or 1)

    length_features = [
        math.log1p(ratio(*operands)) for operands in _LENGTH_FEATURES.values()
    ]
    return counts | {
        "features": length_features
        + [math.sqrt(ratio(*operands)) for operands in _RATIO_FEATURES.values()]
    }


def feature_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert an Arrow batch of feature vectors to a NumPy matrix with one vector per row."""
    return vectors.flatten().to_numpy().reshape(-1, len(FEATURES))


def quality_labels(labels_df: DataFrame) -> DataFrame:
    """Return one binary ``label`` per labelled ``doc_id``. Null labels are ignored, and conflicts resolve to 0."""
    non_null_df = labels_df.where("doc_id IS NOT NULL AND quality IS NOT NULL")
    return non_null_df.groupBy("doc_id").agg(
        F.min((col("quality") > 0).cast("double")).alias("label")
    )


def _count_repeat_words(word_hashes: np.ndarray) -> int:
    shingles = hash_shingles(word_hashes, REPEAT_WINDOW_WORDS)
    sorted_shingles = np.sort(shingles)
    duplicates = sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]]
    if not len(duplicates):
        return 0
    starts = np.flatnonzero(
        duplicates.take(duplicates.searchsorted(shingles), mode="clip") == shingles
    )
    return (
        int(np.minimum(np.diff(starts), REPEAT_WINDOW_WORDS).sum())
        + REPEAT_WINDOW_WORDS
    )
