"""Tests for each stage of the corpus pipeline. The credential used here is synthetic."""

from hashlib import sha1

import pytest

import corpus_pipeline
from cardsentry.llm import packing, queries
from cardsentry.llm.tokens import Encoder, pack_ids
from cardsentry.sources.scratch import materialize
from tests.builders import create_df
from tests.llm.corpus import documents, junk, edge_case_rows, prose, words

QUESTION = " ".join(words(900, 25))
GOOD = [(n, prose(n + 10, 150)) for n in range(60)]
JUNK = [(n, junk(n)) for n in range(100, 130)]
DUPLICATES = [(200, GOOD[0][1]), (201, GOOD[1][1] + "and more")]
CONTAMINATED = [(300, prose(300) + QUESTION)]
SECRET_TEMPLATE = prose(400) + 'token = "{}"'


@pytest.fixture
def source(spark, tmp_path):
    labels = [(doc_id, 1) for doc_id, _ in GOOD[:40]] + [
        (doc_id, 0) for doc_id, _ in JUNK[:20]
    ]
    create_df(spark, "doc_id long, quality int", labels).coalesce(1).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    create_df(spark, "item_id long, text string", [(1, QUESTION)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_applies_and_preserves_clean_documents(spark, source):
    rows = (
        GOOD
        + JUNK
        + DUPLICATES
        + CONTAMINATED
        + [(400, SECRET_TEMPLATE.format(sha1(b"made up").hexdigest())), (500, None)]
    )
    docs, dropped_ids = documents(spark, rows), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, source))
        assert output_df.dtypes == docs.dtypes
        dropped_ids.append(
            sorted(
                {row.doc_id for row in docs.collect()}
                - {row.doc_id for row in output_df.collect()}
            )
        )
        docs = output_df
    assert dropped_ids == [[*range(100, 130), 500], [200, 201], [300], []]
    assert docs.where("n_chars = length(text) AND kept = 'mine'").count() == 61

    expected_texts = dict(GOOD) | {400: SECRET_TEMPLATE.format("[SECRET]")}
    token_ids_by_doc = {}
    for piece in (
        packing.pieces(corpus_pipeline.pack(spark, docs, source))
        .orderBy("start")
        .collect()
    ):
        token_ids_by_doc[piece.doc_id] = (
            token_ids_by_doc.get(piece.doc_id, b"") + piece.ids
        )
    encoded = Encoder.load(queries.TOKENIZER_FILE).encode(
        [text.encode() for text in expected_texts.values()]
    )
    assert token_ids_by_doc == {
        doc_id: ids + pack_ids([2]) for doc_id, ids in zip(expected_texts, encoded)
    }


def test_each_stage_handles_edge_case_rows(spark, source):
    docs = documents(spark, edge_case_rows(long_words=5_000))
    assert [
        stage(spark, docs, source).count() for _, stage in corpus_pipeline.STAGES[:-1]
    ] == [4, 10, 11, 11]
    assert (
        packing.pieces(corpus_pipeline.pack(spark, docs, source))
        .where("start = 0")
        .count()
        == 11
    )


def test_empty_corpus_produces_no_sequences(spark, source):
    documents(spark, []).write.parquet(f"{source}/documents.parquet")
    assert corpus_pipeline.run(spark, source).isEmpty()
