"""Tests that run the corpus queries on a source directory and check them against SQL, reference code or held-out labels."""

import zlib
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import pandas as pd
import pytest

from cardsentry.llm import queries, queries_sql
from cardsentry.llm.tokens import Encoder, pack_ids
from cardsentry.sources.scratch import materialize
from tests.compare import assert_matches_sql
from tests.llm import plain

QUERIES_WITH_SQL = ("near_duplicate_groups", "benchmark_contamination", "url_verdicts")
QUERIES_WITHOUT_SQL = (
    "quality_verdicts",
    "quality_scores",
    "language_predictions",
    "packed_pieces",
    "personal_data_spans",
    "secret_findings",
)


@pytest.fixture(scope="module")
def results(spark, medium_source):
    """Yield a future for each materialized query. Queries run concurrently because each mostly waits on small Spark jobs."""

    def run_query(name: str):
        return materialize(getattr(queries, name)(spark, medium_source))

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name)
            for name in QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL
        }


@pytest.fixture(scope="module")
def with_documents(results, medium_source):
    """Return a function that joins a query's result to the documents and labels."""
    docs, labels = (
        pd.read_parquet(f"{medium_source}/{name}.parquet")
        for name in ("documents", "labels")
    )

    def join_documents(name: str) -> pd.DataFrame:
        df = results[name].result().toPandas()
        assert set(df.doc_id) == set(docs.doc_id)
        return df.merge(docs).merge(labels, how="left")

    return join_documents


def hash_buckets(doc_ids: pd.Series, n_buckets: int) -> pd.Series:
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_buckets)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(results, medium_source, name):
    assert_matches_sql(
        results[name].result(), getattr(queries_sql, name.upper()), medium_source
    )


def test_quality_verdicts(with_documents):
    df = with_documents("quality_verdicts")
    counts = df[["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]]
    assert list(counts.itertuples(index=False)) == list(
        map(plain.base_statistics, df.text)
    )
    labelled = df[~df.base_failed].dropna()
    assert (labelled.kept == labelled.quality).all()


def test_quality_scores(with_documents):
    df = with_documents("quality_scores")
    assert (df.held_out == (hash_buckets(df.doc_id, 5) == 0)).all() and (
        df.predicted == (df.score >= 0.3)
    ).all()
    held_out = df[df.held_out].dropna()
    assert (held_out.predicted == held_out.quality).mean() > 0.9


def test_language_predictions(with_documents):
    df = with_documents("language_predictions")
    assert (df.held_out == (hash_buckets(df.doc_id, 4) == 2)).all()
    assert (df.lang_pred == df.lang)[df.held_out].mean() > 0.9


def test_packed_pieces(with_documents):
    df = with_documents("packed_pieces")
    encoded = Encoder.load(queries.TOKENIZER_FILE).encode(
        [text.encode() for text in df.text]
    )
    for piece, ids in zip(df.itertuples(), encoded):
        assert piece.ids_crc32 == zlib.crc32(
            (ids + pack_ids([2]))[4 * piece.start :][: 4 * piece.length]
        )
    assert (df.groupby("doc_id").length.transform("sum") == df.doc_tokens).all()
    assert set(df.groupby("sequence_id").length.sum().iloc[:-1]) == {4096}


def test_personal_data_spans(with_documents):
    for row in with_documents("personal_data_spans").itertuples():
        spans = plain.find_personal_data(row.text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row.base_sha256 == sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [
            serialized.count(kind) for kind in plain.PERSONAL_DATA_PATTERNS
        ]


def test_secret_findings(with_documents):
    df = with_documents("secret_findings")
    assert (
        df.n_secrets.sum() > 0
        and (df.n_secrets == df.text.str.count('(?i)token = "')).all()
    )
