"""Tests for the secret scanner. All credentials are synthetic and grant no access."""

from hashlib import sha1

import pytest
from pyspark.sql.functions import col, struct

from cardsentry.errors import InsufficientTrainingDataError
from cardsentry.llm.secret_scan import (
    CODE_WORDS,
    REDACTED,
    build_corpus_dictionary,
    fit_secret_forest,
)
from cardsentry.llm.starter_findings import generate_starter_findings
from tests.builders import create_df
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, edge_case_rows

HEX_TOKEN = sha1(b"made up").hexdigest()
ALPHANUMERIC_TOKEN = "q8Zr2LmX0vTb7KcW4yHn9PdA"
FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


@pytest.fixture(scope="module")
def forest(spark):
    return fit_secret_forest(generate_starter_findings(spark, CODE_WORDS))


def classify_findings(forest, findings_df):
    votes = forest.votes(struct("value", "before", "after"), col("path"))
    return findings_df.select("is_secret", (votes >= 0.5).alias("flagged")).toPandas()


def test_forest_generalises_to_unseen_findings(spark, forest):
    predictions = classify_findings(
        forest, generate_starter_findings(spark, CODE_WORDS, n_rows=1_000, seed=7)
    )
    assert (predictions.is_secret == predictions.flagged).mean() > 0.97


def test_redacts_secrets_and_preserves_non_secrets(spark, forest):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\n"
        + f"{ALPHANUMERIC_TOKEN}\n" * 30
        + "-----END RSA PRIVATE KEY-----"
    )
    secrets = {
        '🛒 token = "{}" and on': HEX_TOKEN,
        'TOKEN = "{}"!!': HEX_TOKEN.upper(),
        "https://example.com/a?api_key={}&page=2": ALPHANUMERIC_TOKEN,
        "I pasted {}.": f"ghp_{ALPHANUMERIC_TOKEN}",
        "password: {}": "Tr0ub4dor!73",
        "{}\nthe end": private_key,
    }
    non_secrets = [
        f"commit {HEX_TOKEN}",
        'api_key = "YOUR_API_KEY_HERE"',
        "token = settings.access_token",
        'secret: "xxxxxxxxxxxxxxxxxxxx"',
        "write to jo@mail4.example.com about src/client/handler2.html",
        f'token = "{REDACTED}"',
    ]
    texts = [
        template.format(secret) for template, secret in secrets.items()
    ] + non_secrets
    scanned_df = forest.scan(documents(spark, enumerate(texts)), "source")
    rows = sorted(
        scanned_df.select("doc_id", "redacted", "n_candidates", "secrets").collect()
    )
    assert [row.redacted for row in rows] == [
        template.format(REDACTED) for template in secrets
    ] + non_secrets
    assert [row.n_candidates for row in rows[-6:]] == [1, 1, 1, 1, 2, 0]
    assert (rows[0].secrets[0].start, rows[0].secrets[0].end) == (11, 51)
    assert "Python" not in scanned_df._jdf.queryExecution().executedPlan().toString()


def test_redacts_secrets_in_urls_aligned_assignments_and_armoured_keys(spark, forest):
    key_body = f"\nVersion: Made up 2.1 (test)\n\n{ALPHANUMERIC_TOKEN}\n{ALPHANUMERIC_TOKEN}\n=q8Zr\n"
    secrets = {
        "postgres://app:{}@db.example.com:5432/shop": "n7Kq2vXw9Lp",
        "redis://:{}@localhost": "marmot4471",
        "git clone https://x-access-token:{}@example.com/a.git": ALPHANUMERIC_TOKEN,
        'password        = "{}"': "v9#Qe2!xTk",
        "passwd:    {}": "Walrus!2291",
        'apiKey := "{}"': ALPHANUMERIC_TOKEN[:12],
        "'password' => '{}',": "otter%8812",
        'headers["token"] = "{}"': ALPHANUMERIC_TOKEN[:14],
        "{}\nthe end": f"-----BEGIN PGP PRIVATE KEY BLOCK-----{key_body}-----END PGP PRIVATE KEY BLOCK-----",
    }
    non_secrets = [
        "postgres://user:password@localhost/shop",
        "postgres://app:${DB_PASSWORD}@localhost/shop",
        "https://example.com:8443/@someone",
        "mailto:josephine.marmot1984@example.com",
        "if token == expected_token1: pass",
        'password    = os.environ["DB_PASSWORD"]',
        f"checksum    = {HEX_TOKEN}",
    ]
    redacted = [template.format(REDACTED) for template in secrets]
    texts = (
        [template.format(secret) for template, secret in secrets.items()]
        + non_secrets
        + redacted
    )
    rows = sorted(
        forest.redact(documents(spark, enumerate(texts)))
        .select("doc_id", "text")
        .collect()
    )
    assert [row.text for row in rows] == redacted + non_secrets + redacted


def test_redacts_short_secrets_and_entire_quoted_values(spark, forest):
    # These passwords are synthetic.
    quoted_values = (
        "hunter2",
        "k9&Qe2xTk77",
        "Xk29dPq1&zzTop99",
        "v9 Qe2,xT;k4",
        "Xk29'dPq1",
        r"Xk29\"dPq1",
        "Xk29dPq1\nzT9x",
    )
    secrets = [
        *(('password = "{}" and "more"', value) for value in quoted_values),
        ("'pwd' => '{}',", 'k9"Qe2;xTk77'),
        ("DB_PASSWORD={}", "hunter2"),
        ("redis://:{}@localhost", "k9Qe2"),
        ('token = "{} and no closing quote', ALPHANUMERIC_TOKEN),
        ("auth: Bearer {}", ALPHANUMERIC_TOKEN),
    ]
    non_secrets = [
        "token = None",
        "auth: true",
        "token = self[0]",
        'password = ""',
        'key = "your user name"',
    ]
    non_secrets.append('input("password: ")\nget("")')
    redacted = [template.format(REDACTED) for template, _ in secrets]
    embedded_token_text = (
        'key = "' + "your user name " * 20 + f'ghp_{ALPHANUMERIC_TOKEN} here"'
    )
    texts = (
        [template.format(secret) for template, secret in secrets]
        + non_secrets
        + redacted
        + [embedded_token_text]
    )
    scanned_df = forest.scan(documents(spark, enumerate(texts)))
    *rows, embedded_token_row = sorted(
        scanned_df.select("doc_id", "redacted", "secrets").collect()
    )
    assert [row.redacted for row in rows] == redacted + non_secrets + redacted
    assert (
        all(len(row.secrets) == 1 for row in rows[: len(secrets)])
        and ALPHANUMERIC_TOKEN not in embedded_token_row.redacted
    )


def test_redaction_changes_only_secrets(spark, forest):
    def make_rows(secret: str) -> list[tuple]:
        adversarial_texts = [
            "a" * 300_000,
            "a-" * 150_000,
            "://a:" * 60_000,
            "key" + " " * 300_000,
        ]
        return [
            *edge_case_rows(),
            (1, f'é token="{secret}"\n' * 1_000),
            *enumerate(adversarial_texts, 2),
        ]

    assert_same_rows(
        forest.redact(documents(spark, make_rows(ALPHANUMERIC_TOKEN))),
        documents(spark, make_rows(REDACTED)),
    )
    assert forest.redact(documents(spark, [])).isEmpty()


def test_forest_learns_path_features_from_custom_labels(spark):
    rows = [
        (f"{HEX_TOKEN}{n}", None, "", path, path == ".env")
        for n in range(50)
        for path in (".env", "tests/a.py", None)
    ]
    findings_df = create_df(spark, FINDINGS_SCHEMA, [*rows, (None,) * 5])
    predictions = classify_findings(
        fit_secret_forest(findings_df), findings_df
    ).dropna()
    assert (predictions.is_secret == predictions.flagged).all()
    with pytest.raises(InsufficientTrainingDataError):
        fit_secret_forest(findings_df.where("is_secret"))


def test_dictionary_selects_words_by_document_frequency(spark):
    docs = documents(
        spark, enumerate(["rare rare rare zebra", "zebra yak apple", "yak apple", None])
    )
    assert set(build_corpus_dictionary(docs, n_words=2)) - set(CODE_WORDS) == {
        "apple",
        "yak",
    }
    assert build_corpus_dictionary(docs.limit(0)) == sorted(CODE_WORDS)
