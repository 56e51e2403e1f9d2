"""Tests for detecting and redacting PII and terms that reveal it. All names, addresses and numbers are synthetic."""

import math
import random

import pytest

from cardsentry.llm.personal_data import (
    DisclosurePolicy,
    find_revealing_terms,
    sanitise,
)
from tests.builders import create_df
from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.corpus import documents, edge_case_rows, prose

CARD = "4111 1111 1111 1111"
PHONE = "+1 (555) 010-0199"


def empty_terms_df(spark):
    return create_df(spark, "term string, replacement string", [])


def test_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = [
        *"@.+-_ ()🛒\n",
        "a",
        "b.c",
        "1",
        "25",
        "256",
        "0007",
        "1.2.",
        "3.4",
        "x@y.z",
        CARD,
        PHONE,
        "0" * 13,
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(1_500)]
    rows = [
        *enumerate([*texts, "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "9" * 400 + ".1.1.1"]),
        *edge_case_rows(20_000),
    ]
    actual = (
        sanitise(documents(spark, rows), empty_terms_df(spark))
        .select("doc_id", "spans")
        .collect()
    )
    expected = [(doc_id, plain.find_personal_data(text)) for doc_id, text in rows]
    assert_same_rows(
        [(doc_id, [span[:3] for span in spans]) for doc_id, spans in actual], expected
    )
    assert {kind for _, spans in expected for kind, *_ in spans} == set(
        plain.PERSONAL_DATA_PATTERNS
    )


def test_sanitise_handles_long_and_adversarial_texts(spark):
    cases = {
        None: None,
        "": "",
        f"🛒\ufeff jo@example.com\ufeff, {CARD}.": "🛒\ufeff [EMAIL]\ufeff, [CARD].",
        "+10.20.30.40 555 and 1.2.3.4@x.yz": "[PHONE] and [EMAIL]",
        "é 1.2.3.4, " * 30_000: "é [IP], " * 30_000,
        "a@b" + ".c" * 200_000: "[EMAIL]",
    } | {text: text for text in ("7" * 500_000, "a" * 500_000 + " @", "1-" * 250_000)}
    sanitised_df = sanitise(documents(spark, enumerate(cases)), empty_terms_df(spark))
    assert [
        row.sanitised
        for row in sorted(sanitised_df.select("doc_id", "sanitised").collect())
    ] == list(cases.values())
    assert "Python" not in sanitised_df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [
        "ask the Zyxwell clinic at jo@example.com",
        "JO@example.com is the clinic of Zyxwell",
        "the Zyxwell case",
        f"the Bakersfield line {PHONE}",
        "+15550100199 rings in Bakersfield",
        *["a copied note names Quill at 10.0.0.1"] * 3,
        *(f"the clinic line {prose(seed, 10)} baker" for seed in range(92)),
    ]
    return documents(spark, enumerate(texts))


def test_disclosure_is_mutual_information_over_information_content(corpus):
    actual = {
        row.term: row[1:]
        for row in find_revealing_terms(
            corpus, DisclosurePolicy(max_disclosure=0.5)
        ).collect()
    }
    partial_disclosure = math.log((2 / 100) / (3 / 100 * 2 / 100)) / math.log(100 / 2)
    single_entity_terms = "ask is of rings in a copied note names quill".split()
    single_entity_terms += "jo example com 555 010 0199 15550100199 10 0".split()
    assert actual == dict.fromkeys(
        single_entity_terms, (pytest.approx(1), "[REMOVED]")
    ) | {
        "zyxwell": (pytest.approx(partial_disclosure), "[REMOVED]"),
        "bakersfield": (pytest.approx(1), "bak*"),
        "1": (pytest.approx(math.log(100 / 4) / math.log(100 / 3)), "[REMOVED]"),
        "at": (pytest.approx(math.log(100 / 4) / math.log(100 / 3)), "[REMOVED]"),
    }


def test_skewed_entities_and_terms_are_fully_counted_without_broadcast(
    spark, nothing_fits_a_broadcast
):
    hot_entity_texts = [
        f"{verb} name{n} at desk@example.com"
        for n in range(100)
        for verb in ("ask", "tell")
    ]
    hot_term_texts = [
        f"{verb} me at user{n}@example.com"
        for n in range(200)
        for verb in ("ask", "tell")
    ]
    docs = documents(spark, enumerate(hot_entity_texts + hot_term_texts))
    actual = {
        row.term: row.disclosure
        for row in find_revealing_terms(
            docs, DisclosurePolicy(max_disclosure=0.05)
        ).collect()
    }
    single_entity_terms = [
        "desk",
        *(f"name{n}" for n in range(100)),
        *(f"user{n}" for n in range(200)),
    ]
    assert actual == pytest.approx(
        dict.fromkeys(single_entity_terms, 1)
        | {"me": math.log(600 / 400) / math.log(600 / 2)}
    )


def test_redacts_revealing_terms_across_corpus_and_preserves_clean_documents(corpus):
    sanitised_df = sanitise(
        corpus, find_revealing_terms(corpus, DisclosurePolicy(max_disclosure=0.8))
    )
    changed = {
        row.doc_id: row for row in sanitised_df.where("sanitised != text").collect()
    }
    assert sorted(changed) == list(range(8)) and changed[0].kept == "mine"
    assert changed[0].sanitised == "[REMOVED] the [REMOVED] clinic [REMOVED] [EMAIL]"
    assert changed[2].spans == [("term", 4, 11, "[REMOVED]")]
    assert changed[3].sanitised == "the bak* line [PHONE]"
    assert changed[5].sanitised == "[REMOVED] " * 6 + "[IP]"


def sanitise_in_corpus(spark, texts: list[str], background_text: str) -> list[str]:
    """Sanitise ``texts`` alongside many copies of ``background_text``, asserting that the copies are unchanged."""
    docs = documents(spark, enumerate([*texts, *[background_text] * 50]))
    rows = sorted(
        sanitise(docs, find_revealing_terms(docs))
        .select("doc_id", "sanitised")
        .collect()
    )
    assert {row.sanitised for row in rows[len(texts) :]} == {background_text}
    return [row.sanitised for row in rows[: len(texts)]]


def test_single_mention_and_repeated_signature_are_scored(spark):
    topics = ("rent", "fees", "loans")
    closing = "that is all for now, with kind regards"
    texts = [
        f"call Zyxwell on {PHONE}",
        *(f"{topic}: {closing} Quill jo@example.com" for topic in topics),
    ]
    expected = [
        "call [REMOVED] on [PHONE]",
        *(f"{topic}: {closing} [REMOVED] [EMAIL]" for topic in topics),
    ]
    assert (
        sanitise_in_corpus(spark, texts, f"call on rent, fees, loans: {closing}")
        == expected
    )


def test_cooccurrence_covers_entire_document_including_long_lists(spark):
    body = "and so on " * 100
    cases = {
        f"Dear Quill, {body} jo@example.com": f"Dear [REMOVED], {body} [EMAIL]",
        f"Zyxwell, 42, card {CARD}": "[REMOVED], 42, card [CARD]",
        "".join(
            f"name{n} user{n}@example.org\n" for n in range(10_000)
        ): "[REMOVED] [EMAIL]\n"
        * 10_000,
    }
    assert sanitise_in_corpus(spark, list(cases), "Dear card 42 and so on") == list(
        cases.values()
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "one x@y.z"), (None, "one more x@y.z")], edge_case_rows(1_000)]
)
def test_corpus_without_revealing_terms_has_no_term_spans(spark, rows):
    docs = documents(spark, rows)
    sanitised = sanitise(docs, find_revealing_terms(docs)).collect()
    assert len(sanitised) == len(rows) and not [
        span for row in sanitised for span in row.spans if span.kind == "term"
    ]
