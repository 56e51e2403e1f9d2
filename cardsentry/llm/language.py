"""Compression-based language identification: a text compresses best with a dictionary in the same language."""

import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    substring,
    xxhash64,
)

from cardsentry.llm.rows import text_or_empty, with_struct_fields
from cardsentry.llm.workers import map_batches
from cardsentry.schemas import DOUBLE, TEXT, build_schema
from cardsentry.sources.small import collect_bounded

UNDETERMINED = "und"
PASSAGES_PER_LANGUAGE = 400
PASSAGE_CHARS = 300
MAX_LANGUAGES = 500
MIN_MARGIN = 0.03
# Each language is pre-sampled in this many groups, so the final task reads at most that many partial samples.
SAMPLING_GROUPS = 512

# The fast preset classifies most texts. The slower, more thorough one is used only when there is no clear winner.
_COMPRESSION_PRESETS = (
    {"strategy": zstandard.STRATEGY_DFAST, "hash_log": 16, "chain_log": 16},
    {
        "strategy": zstandard.STRATEGY_LAZY2,
        "hash_log": 17,
        "chain_log": 17,
        "search_log": 5,
    },
)
_DECISIVE_MARGIN_BYTES = 64
# The dictionary loses its effect as the compressor consumes input, so each block is compressed independently.
_BLOCK_BYTES = 64 * 1024
# Digits, punctuation and whitespace carry no language signal.
_SEPARATOR_BYTES = (string.digits + string.punctuation + string.whitespace).encode()
_TO_SPACES = bytes.maketrans(_SEPARATOR_BYTES, b" " * len(_SEPARATOR_BYTES))
_LETTER_PATTERN = r"\p{L}"

_PREDICTION_SCHEMA = build_schema(
    language=TEXT, closest_language=TEXT, margin=DOUBLE, score=DOUBLE
)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier that uses each language's sample text as a zstandard raw-content dictionary."""

    dictionaries: Mapping[str, bytes]

    def identify(self, docs: DataFrame, min_margin: float = MIN_MARGIN) -> DataFrame:
        """Add language predictions by compressing the full ``text`` with every dictionary. Requires no shuffle.

        ``closest_language`` has the smallest compressed size, with ties broken alphabetically. ``margin`` is its
        relative size reduction over the runner-up. ``language`` equals ``closest_language``, or ``und`` if the margin
        is below ``min_margin``. ``score`` is the closest language's normalised weight, from 0 to 1, where each extra
        compressed byte halves a language's weight. If the text has no letters or the model has no languages, both
        language columns are ``und`` and both numeric columns are 0.
        """
        dictionaries_bc = docs.sparkSession.sparkContext.broadcast(
            dict(sorted(self.dictionaries.items()))
        )

        def classify(texts: pa.Array) -> Iterator[tuple]:
            languages = list(dictionaries_bc.value)
            compressors_by_preset = [
                [
                    _build_compressor(sample, preset)
                    for sample in dictionaries_bc.value.values()
                ]
                for preset in _COMPRESSION_PRESETS
            ]
            for text, has_letter in zip(
                _normalise_texts(texts),
                pc.match_substring_regex(texts, _LETTER_PATTERN).to_pylist(),
            ):
                if has_letter and languages:
                    yield _predict_language(
                        _compressed_sizes(text, compressors_by_preset),
                        languages,
                        min_margin,
                    )
                else:
                    yield UNDETERMINED, UNDETERMINED, 0.0, 0.0

        return with_struct_fields(
            docs, map_batches(classify, _PREDICTION_SCHEMA, text_or_empty())
        )


def fit_language_model(
    docs: DataFrame,
    passages_per_language: int = PASSAGES_PER_LANGUAGE,
    passage_chars: int = PASSAGE_CHARS,
) -> LanguageModel:
    """Build a compression dictionary for each ``lang`` from a deterministic random sample of its texts.

    Each sample has at most ``passages_per_language`` passages of ``passage_chars`` characters, each taken at a random
    offset in a different document, then deduplicated. The limit is applied per task and then per group of tasks,
    so a dominant language cannot overload a shuffle or a task. The sample is independent of input partitioning.
    Rows with a null language or no letters are ignored.
    """
    start = 1 + pmod(
        xxhash64("text"), greatest(length("text") - passage_chars + 1, lit(1))
    )
    passage = substring("text", start.cast("int"), lit(passage_chars))
    passages = docs.select(
        "lang", xxhash64("doc_id", "text").alias("lot"), passage.alias("passage")
    )
    valid_passages = passages.where(
        col("lang").isNotNull() & col("passage").rlike(_LETTER_PATTERN)
    )
    sampled = valid_passages.withColumn("group", spark_partition_id() % SAMPLING_GROUPS)
    for partition_cols in (["lang", "group"], ["lang"]):
        ranked = sampled.withColumn(
            "rank",
            row_number().over(Window.partitionBy(*partition_cols).orderBy("lot")),
        )
        sampled = ranked.where(col("rank") <= passages_per_language)
    samples = sampled.groupBy("lang").agg(
        array_join(sort_array(collect_set("passage")), " ")
    )
    samples_by_lang = dict(collect_bounded(samples, MAX_LANGUAGES, "languages"))
    return LanguageModel(
        dict(
            zip(
                samples_by_lang,
                _normalise_texts(pa.array(samples_by_lang.values(), pa.string())),
            )
        )
    )


def _normalise_texts(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as lowercase, space-separated words, with a leading and a trailing space."""
    for text in pc.utf8_lower(texts).cast(pa.large_binary()):
        yield b" ".join([b"", *text.as_py().translate(_TO_SPACES).split(), b""])


def _build_compressor(
    sample: bytes, preset: Mapping[str, int]
) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(**preset, min_match=4, window_log=21)
    dictionary = zstandard.ZstdCompressionDict(
        sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compressed_sizes(
    text: bytes, compressors_by_preset: Sequence[Sequence[zstandard.ZstdCompressor]]
) -> list[int]:
    blocks = [
        memoryview(text)[start : start + _BLOCK_BYTES]
        for start in range(0, len(text), _BLOCK_BYTES)
    ]
    for compressors in compressors_by_preset:
        sizes = [
            sum(len(compressor.compress(block)) for block in blocks)
            for compressor in compressors
        ]
        if np.count_nonzero(np.array(sizes) < min(sizes) + _DECISIVE_MARGIN_BYTES) == 1:
            break
    return sizes


def _predict_language(
    sizes: Sequence[int], languages: Sequence[str], min_margin: float
) -> tuple[str, str, float, float]:
    min_size, *other_sizes = sorted(sizes)
    closest = languages[sizes.index(min_size)]
    margin = 1 - min_size / other_sizes[0] if other_sizes else 1.0
    score = 1 / np.exp2(min_size - np.array(sizes)).sum()
    return closest if margin >= min_margin else UNDETERMINED, closest, margin, score
