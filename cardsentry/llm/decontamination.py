"""Detect benchmark contamination with a prefix-filtered set similarity join (Xiao et al., WWW 2008).

Each window of a benchmark item is a set of shingles with their offsets. A passage that contains ``needed`` of its
``n`` shingles must contain at least one of any ``n - needed + 1``, so only that many are joined, choosing the
rarest in the corpus. Length and positional filters then prune candidates that cannot reach the required overlap,
and the rest are verified word by word.

Bloom filters drop nearly all of the corpus's shingles before the shuffles. The filters are capped in size and
the benchmark is only used in joins, so it can be arbitrarily large.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    asc_nulls_first,
    coalesce,
    collect_set,
    expr,
    flatten,
    get,
    least,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    transform,
)
from pyspark.sql.types import ArrayType

from cardsentry.llm.bloom import BloomFilter
from cardsentry.llm.rows import DOC_KEY, doc_key_columns, join_packed, alias_columns
from cardsentry.llm.spans import bind
from cardsentry.llm.words import hash_shingles, hash_words
from cardsentry.llm.workers import map_partitions, utf8_text
from cardsentry.operators.joins import join_on_keys
from cardsentry.schemas import INT, LONG, TEXT, build_schema
from cardsentry.sources.scratch import materialize

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_COUNT_BATCH_SIZE = 2048

_ITEM_WINDOW_SCHEMA = build_schema(
    item_id=TEXT, words=ArrayType(TEXT), shingles=ArrayType(LONG)
)
_FREQUENCY_SCHEMA = build_schema(shingle=LONG, frequency=LONG)
# One row per document with a null position, plus one per candidate prefix shingle with its surrounding words.
_PROBE_SCHEMA = build_schema(
    doc_id=LONG,
    text_hash=LONG,
    n_words=LONG,
    position=INT,
    shingle=LONG,
    nearby=ArrayType(TEXT),
)


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark windows against documents.

    A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter. A passage matches
    if at least a ``containment`` fraction of the shingles appear at the same offsets; 1 requires an exact match.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: Fraction = Fraction(1)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find benchmark matches, returning ``doc_id``, ``n_words``, ``hit_words`` and ``item_ids`` for each input row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. ``hit_words`` holds the
    sorted, zero-based positions of words in any matched window. ``item_ids`` holds the distinct IDs of the matched
    items, as sorted strings. Both are empty for uncontaminated, empty or null text. Items without words match
    nothing, and items with a null ID contribute only to ``hit_words``. Rows with null or duplicate IDs are each
    matched on their own text. Other columns are ignored.
    """
    word_counts, hits = _search_corpus(docs, benchmark, config)
    hit_columns = (
        coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids")
    )
    return join_on_keys(word_counts, hits, DOC_KEY, "left").select(
        "doc_id", "n_words", *hit_columns
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, leaving the columns unchanged."""
    _, hits = _search_corpus(docs, benchmark, config)
    return join_packed(
        docs, doc_key_columns(), hits.select(*DOC_KEY), "left_anti"
    ).select("row.*")


def _search_corpus(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the word count of every row and the hits for each contaminated document."""
    shingles = _explode_window_shingles(benchmark, config)
    widths = [width for [width] in shingles.select("width").distinct().collect()]
    prefixes = _select_prefix_shingles(
        shingles,
        _count_shingle_frequencies(docs, BloomFilter.of(shingles, "shingle"), widths),
    )
    probes = _build_probes(
        docs, BloomFilter.of(prefixes, "shingle"), widths, config.window_words
    )
    candidates = join_on_keys(
        probes.where("position IS NOT NULL"), prefixes, ["shingle"], "inner"
    )
    positions = expr(
        "sequence(greatest(position - offset, 0), least(position - offset + size(words), n_words) - 1)"
    )
    hit_columns = {"hit_words": positions, "item_ids": F.col("item_ids")}
    hits = (
        _verify_candidates(
            _filter_by_length_and_position(candidates), config.window_words
        )
        .groupBy(*DOC_KEY)
        .agg(
            *(
                sort_array(array_distinct(flatten(collect_set(col)))).alias(name)
                for name, col in hit_columns.items()
            )
        )
    )
    return probes.where("position IS NULL").select(*DOC_KEY, "n_words"), materialize(
        hits
    )


def _explode_window_shingles(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return one row per shingle of each distinct window, with the window's ``words`` and ``item_ids``."""

    def generate_windows(items: Iterator[tuple]) -> Iterator[tuple]:
        for item_id, text in items:
            if words := _tokenize(text):
                window_size = min(config.window_words, len(words))
                width = min(config.shingle_words, window_size)
                [shingles] = _hash_shingles_by_width(words, [width])
                for start in range(len(words) - window_size + 1):
                    yield item_id, words[start : start + window_size], shingles[
                        start : start + window_size - width + 1
                    ]

    threshold = config.containment
    return materialize(
        map_partitions(
            benchmark.select(F.col("item_id").cast("string"), utf8_text()),
            generate_windows,
            _ITEM_WINDOW_SCHEMA,
        )
        .groupBy("words", "shingles")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        .selectExpr(
            "words",
            "item_ids",
            "size(shingles) AS n_shingles",
            "size(words) - size(shingles) + 1 AS width",
            f"(size(shingles) * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator} AS needed",
            "posexplode(shingles) AS (offset, shingle)",
        )
    )


def _count_shingle_frequencies(
    docs: DataFrame, bloom_filter: BloomFilter, widths: Sequence[int]
) -> DataFrame:
    """Count corpus-wide occurrences of each shingle that passes ``bloom_filter``."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def count_shingles(rows: Iterator[tuple]) -> Iterator[tuple[int, int]]:
        for batch in batched(rows, _COUNT_BATCH_SIZE):
            counts = Counter()
            for [text] in batch:
                for shingles in _hash_shingles_by_width(_tokenize(text), widths):
                    counts.update(
                        shingles[broadcast_filter.value.admitted(shingles)].tolist()
                    )
            yield from counts.items()

    partial_counts = map_partitions(
        docs.select(utf8_text()), count_shingles, _FREQUENCY_SCHEMA
    )
    return materialize(
        partial_counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))
    )


def _select_prefix_shingles(shingles: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Select each window's rarest shingles as its prefix, then drop those absent from the corpus.

    Any matching passage must contain at least one prefix shingle.
    """
    rank_window = Window.partitionBy("words").orderBy(
        asc_nulls_first("frequency"), "shingle", "offset"
    )
    ranked = join_on_keys(shingles, frequencies, ["shingle"], "left").withColumn(
        "rank", row_number().over(rank_window)
    )
    prefixes = ranked.where("rank <= n_shingles - needed + 1 AND frequency IS NOT NULL")
    return materialize(prefixes.drop("rank", "frequency"))


def _build_probes(
    docs: DataFrame, bloom_filter: BloomFilter, widths: Sequence[int], context_size: int
) -> DataFrame:
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def probe_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *key, text in rows:
            words = _tokenize(text)
            yield *key, len(words), None, None, None
            for shingles in _hash_shingles_by_width(words, widths):
                for pos in broadcast_filter.value.admitted(shingles).tolist():
                    yield *key, len(words), pos, shingles[pos], words[
                        max(pos - context_size, 0) : pos + context_size
                    ]

    return materialize(
        map_partitions(
            docs.select(*alias_columns(doc_key_columns()), utf8_text()),
            probe_partition,
            _PROBE_SCHEMA,
        )
    )


def _filter_by_length_and_position(candidates: DataFrame) -> DataFrame:
    """Keep candidates whose document length and match position allow the required shingle overlap."""
    n_doc_shingles = expr("n_words - width + 1")
    max_overlap = least("position", "offset") + least(
        n_doc_shingles - F.col("position"), expr("n_shingles - offset")
    )
    return candidates.where(
        (n_doc_shingles >= F.col("needed")) & (max_overlap >= F.col("needed"))
    )


def _verify_candidates(candidates: DataFrame, context_size: int) -> DataFrame:
    """Align each window with its document and keep candidates where enough shingles match word for word."""
    window_start = expr(f"least(position, {context_size}) - offset")
    word_matches = transform(
        "words", lambda word, i: word.eqNullSafe(get("nearby", window_start + i))
    )

    def count_matching_shingles(match_flags):
        starts = sequence(lit(1), "n_shingles")
        return size(
            F.filter(
                starts,
                lambda start: array_min(F.slice(match_flags, start, F.col("width"))),
            )
        )

    return candidates.where(
        bind(word_matches, count_matching_shingles) >= F.col("needed")
    )


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def _hash_shingles_by_width(
    words: Sequence[bytes], widths: Sequence[int]
) -> list[np.ndarray]:
    hashes = hash_words(words)
    return [hash_shingles(hashes, width).view(np.int64) for width in widths]
