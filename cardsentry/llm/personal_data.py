"""Redact personal data (PII) and terms that could re-identify it (based on Sánchez and Batet, JASIST 2016).

Regular expressions detect the protected entities: email and IP addresses, card and phone numbers. Masking an entity
is not enough if another term in the same text, such as a rare name, can re-identify it. The disclosure of an entity
``e`` by a term ``t`` is estimated from the corpus as their pointwise mutual information,
``log(p(t, e) / (p(t) p(e)))``, divided by the entity's information content, ``-log p(e)``. A term above the
disclosure threshold is generalised to its prefix in every document, or removed if the prefix is above it too.

Only built-in Spark functions are used; no Python runs on the executors.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_union,
    bit_xor,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    forall,
    format_string,
    least,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from cardsentry.llm.rows import (
    join_packed,
    struct_of,
    text_or_empty,
    unpack_with_fields,
    with_struct_fields,
)
from cardsentry.llm.spans import bind, find_matches, replace_spans
from cardsentry.operators.joins import join_on_keys
from cardsentry.sources.scratch import materialize

TERM_KIND = "term"
REMOVED = "[REMOVED]"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
# Spark map lookups are linear scans, so each text's replacements are bucketed into this many smaller maps.
_TERM_BUCKETS = 256


class Detector(NamedTuple):
    """A regex pattern and a validator for its matches. Invalid matches are dropped without retrying a shorter match."""

    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_valid_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (1 + index_from_right % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(regexp_extract_all(reverse(value), lit("[0-9]"), 0), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
    return length(_extract_digits(value)).between(13, 19) & passes_luhn


# The possessive quantifiers and lookbehinds do not change what matches. They prevent quadratic backtracking and
# stack overflows on long inputs. Every pattern requires a digit or an at sign.
DETECTORS: Mapping[str, Detector] = {
    "email": Detector(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: lit(True),
    ),
    "ip": Detector(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_valid_ipv4),
    "card": Detector(r"[0-9](?:[ -]?[0-9])++", _is_valid_card_number),
    "phone": Detector(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
}


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings for detecting and generalising terms that disclose an entity.

    A term and an entity co-occur if they appear anywhere in the same document, and one co-occurrence is enough.
    ``max_disclosure`` is the largest fraction of an entity's information content that a term may reveal.
    A generalised term keeps its first ``stem_chars`` characters.
    """

    max_disclosure: float = 0.95
    stem_chars: int = 3


def entities(text: Column) -> Column:
    """Return the valid PII matches in a text with their ``kind``, in ``DETECTORS`` order and then by position."""

    def detect(kind: str, detector: Detector) -> Column:
        valid_matches = F.filter(
            find_matches(text, detector.pattern),
            lambda match: detector.is_valid(match["value"]),
        )
        return transform(
            valid_matches, lambda match: match.withField("kind", lit(kind))
        )

    matches = concat(*(detect(kind, detector) for kind, detector in DETECTORS.items()))
    return when(text.rlike("[0-9@]"), matches).otherwise(array())


def find_revealing_terms(
    corpus: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Find terms that exceed the disclosure threshold for at least one entity.

    Returns the lowercase ``term``, its ``disclosure`` and its ``replacement``. Probabilities are computed over all
    corpus rows, including duplicates. A disclosure equal to the threshold is allowed. An entity that appears in
    every row has zero information content, so no term can disclose it.
    """
    n_docs = corpus.count()
    texts = corpus.select(text_or_empty().alias("text"))

    def to_stem(term: Column) -> Column:
        return concat(substring(term, 1, policy.stem_chars), lit("*"))

    def compute_disclosure(n_cooccurrences: Column) -> Column:
        information_content = log(n_docs / col("n_entity"))
        return try_divide(
            information_content + log(n_cooccurrences / col("n_term")),
            information_content,
        )

    terms_and_stems = bind(
        _extract_distinct_terms(),
        lambda terms: array_union(terms, transform(terms, to_stem)),
    )
    docs_with_entities = materialize(
        with_struct_fields(
            texts,
            struct_of(
                entities=array_distinct(transform(entities(col("text")), _entity_key))
            ),
        )
        .where(size("entities") > 0)
        .select(
            monotonically_increasing_id().alias("doc"),
            "entities",
            terms_and_stems.alias("terms"),
        )
    )
    mentions = docs_with_entities.select("doc", explode("entities").alias("entity"))
    term_counts = (
        texts.select(explode(terms_and_stems).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("n_term"))
    )
    doc_terms = _with_counts(
        docs_with_entities.select("doc", explode("terms").alias("term")),
        term_counts,
        "term",
    )
    # A pair's co-occurrence count is at most its smaller document frequency. Skip counting pairs that stay within
    # the threshold even at that upper bound.
    could_reveal = (
        compute_disclosure(least("n_entity", "n_term")) > policy.max_disclosure
    )
    revealing_terms = materialize(
        join_on_keys(
            doc_terms,
            _with_counts(mentions, _entity_counts(mentions), "entity"),
            ["doc"],
            "inner",
        )
        .where(could_reveal)
        .groupBy("term", "n_term", "entity", "n_entity")
        .agg(count("*").alias("n_both"))
        .groupBy("term")
        .agg(F.max(compute_disclosure(col("n_both"))).alias("disclosure"))
        .where(col("disclosure") > policy.max_disclosure)
    )
    terms = revealing_terms.where(~col("term").endswith("*")).withColumn(
        "stem", to_stem(col("term"))
    )
    stem_is_safe = col("stem_disclosure").isNull() & (
        length("term") > policy.stem_chars
    )
    return terms.join(
        revealing_terms.toDF("stem", "stem_disclosure"), "stem", "left"
    ).select(
        "term",
        "disclosure",
        when(stem_is_safe, col("stem")).otherwise(REMOVED).alias("replacement"),
    )


def sanitise(docs: DataFrame, revealing_terms: DataFrame) -> DataFrame:
    """Add the redaction ``spans`` and the ``sanitised`` text, using the output of ``find_revealing_terms``.

    Each span has a ``kind``, ``start``, ``end`` and ``replacement``. Entity spans come first, followed by spans of
    kind ``term`` for all revealing terms, including those inside entities. A null text has no spans and stays null.
    Document ids are not used.
    """
    join_key = {"text_hash": xxhash64("text")}
    terms = docs.select(
        join_key["text_hash"].alias("text_hash"),
        explode(_extract_distinct_terms()).alias("term"),
    )
    replacements_by_text = (
        join_on_keys(
            terms,
            materialize(revealing_terms.select("term", "replacement")),
            ["term"],
            "inner",
        )
        .groupBy("text_hash", _term_bucket(col("term")).alias("bucket"))
        .agg(
            map_from_entries(collect_set(struct("term", "replacement"))).alias(
                "by_term"
            )
        )
        .groupBy("text_hash")
        .agg(
            map_from_entries(collect_list(struct("bucket", "by_term"))).alias(
                "replacements"
            )
        )
    )
    text = col("row.text")
    replacements = col("replacements")

    def build_span(match: Column, kind: Column, replacement: Column) -> Column:
        return struct_of(
            kind=kind, start=match["start"], end=match["end"], replacement=replacement
        )

    def build_term_span(match: Column) -> Column:
        term = lower(match["value"])
        return build_span(match, lit(TERM_KIND), replacements[_term_bucket(term)][term])

    entity_spans = transform(
        entities(text),
        lambda match: build_span(
            match, match["kind"], format_string("[%S]", match["kind"])
        ),
    )
    term_spans = F.filter(
        transform(find_matches(text, _TERM_PATTERN), build_term_span),
        lambda span: span["replacement"].isNotNull(),
    )
    spans = concat(
        entity_spans, when(replacements.isNotNull(), term_spans).otherwise(array())
    )
    result = bind(
        spans,
        lambda bound_spans: struct_of(
            spans=bound_spans, sanitised=replace_spans(text, bound_spans)
        ),
    )
    return unpack_with_fields(
        join_packed(docs, join_key, materialize(replacements_by_text), "left"), result
    )


def _with_counts(pairs: DataFrame, counts: DataFrame, join_key: str) -> DataFrame:
    """Join ``counts`` onto the materialized ``pairs``. Frequent terms and entities are hot keys, so they are salted."""
    matching_counts = materialize(
        counts.join(pairs.select(join_key).distinct(), join_key, "left_semi")
    )
    return materialize(join_on_keys(pairs, matching_counts, [join_key], "inner"))


def _entity_counts(mentions: DataFrame) -> DataFrame:
    """Count the documents that contain each ``entity``.

    Entities that occur in exactly the same documents have identical scores, so only one representative is kept.
    """
    entity_stats = mentions.groupBy("entity").agg(
        count("*").alias("n_entity"),
        F.min("doc").alias("first_doc"),
        bit_xor(xxhash64("doc")).alias("docs_hash"),
    )
    grouped_by_doc_set = entity_stats.groupBy("n_entity", "first_doc", "docs_hash")
    return grouped_by_doc_set.agg(F.min("entity").alias("entity")).select(
        "entity", "n_entity"
    )


def _extract_distinct_terms() -> Column:
    return array_distinct(regexp_extract_all(lower("text"), lit(_TERM_PATTERN), 0))


def _term_bucket(term: Column) -> Column:
    return pmod(F.hash(term), lit(_TERM_BUCKETS))


def _entity_key(match: Column) -> Column:
    """Hash a match's kind and normalised value, so all formatting variants of an entity share one key."""
    kind, value = match["kind"], match["value"]
    return xxhash64(
        kind,
        when(kind.isin("card", "phone"), _extract_digits(value)).otherwise(
            lower(value)
        ),
    )
