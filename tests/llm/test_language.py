"""Tests for language identification using three synthetic languages."""

import pytest
from pyspark.sql.functions import lit

from cardsentry.llm.language import LanguageModel, fit_language_model
from tests.builders import create_df
from tests.llm.corpus import SYLLABLES, documents, edge_case_rows, prose

LANGUAGES = {
    "one": SYLLABLES,
    "two": ("ba", "ke", "sch", "ung", "ter", "ein", "lich", "auf", "mo"),
    "три": ("да", "но", "ст", "ли", "ве", "ра", "ко"),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, prose(n, 60, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for n in range(100)
    ]
    rows += [
        (None, None, "void"),
        (1, "123", "digits"),
        (2, "no language", None),
        rows[0],
    ]
    return fit_language_model(
        create_df(spark, "doc_id long, text string, lang string", rows),
        passages_per_language=60,
    )


def test_dictionaries_are_bounded_and_exclude_languages_without_text(model):
    assert set(model.dictionaries) == set(LANGUAGES)
    assert all(
        10_000 < len(sample.decode()) <= 60 * 301 + 1
        for sample in model.dictionaries.values()
    )


def test_sampling_is_independent_of_partitioning(spark):
    rows = [(n, prose(n, 20), "common" if n % 50 else "rare") for n in range(600)]
    docs = create_df(spark, "doc_id long, text string, lang string", rows)
    single_partition_model, multi_partition_model = (
        fit_language_model(docs.repartition(n), passages_per_language=5)
        for n in (1, 40)
    )
    assert single_partition_model == multi_partition_model and set(
        single_partition_model.dictionaries
    ) == {"common", "rare"}


def test_identifies_unseen_texts_regardless_of_case_and_symbols(spark, model):
    lang_by_text = {
        prose(n, n % 30 + 12, syllables): lang
        for lang, syllables in LANGUAGES.items()
        for n in range(500, 560)
    }
    lang_by_text |= {
        text.upper().replace(" ", "!! 1 "): lang for text, lang in lang_by_text.items()
    }
    predictions = model.identify(documents(spark, enumerate(lang_by_text))).collect()
    assert all(
        row.closest_language == lang_by_text[row.text] and 0.5 < row.score <= 1
        for row in predictions
    )
    assert sum(
        row.language == lang_by_text[row.text] for row in predictions
    ) > 0.97 * len(lang_by_text)


def test_long_text_is_classified_by_full_content_not_prefix(spark, model):
    prefix = prose(1, 300_000, LANGUAGES["one"])
    body = prose(2, 900_000, LANGUAGES["two"])
    assert len(prefix.encode()) > 2 << 20
    assert (
        model.identify(documents(spark, [(1, prefix + body)]))
        .select("closest_language")
        .first()[0]
        == "two"
    )


def test_handles_edge_case_rows(spark, model):
    rows = [*edge_case_rows(), (1, "12 + 34 ...")]
    predictions = model.identify(documents(spark, rows)).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (row.closest_language in LANGUAGES, row.score > 0) == (
            has_letter,
            has_letter,
        )
    assert {
        row.closest_language for row in predictions if row.doc_id in (-8, -9, None)
    } == {"one"}


def test_tie_is_undetermined_and_closest_language_is_first_alphabetically(spark, model):
    tied_model = LanguageModel(dict.fromkeys("ba", model.dictionaries["one"]))
    prediction = tied_model.identify(documents(spark, [(1, prose(999))])).first()
    assert (
        prediction.language,
        prediction.closest_language,
        prediction.margin,
        prediction.score,
    ) == ("und", "a", 0, 0.5)


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    docs = documents(spark, [(1, "text")])
    empty_model = fit_language_model(docs.where(lit(False)))
    assert (
        empty_model.identify(docs).first().language == "und"
        and empty_model.identify(docs.limit(0)).isEmpty()
    )
