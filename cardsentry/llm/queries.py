"""Jobs that run each corpus operator on a source directory and return the columns compared in an audit.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages``, each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, sha2, size

from cardsentry.functions.numbers import flag
from cardsentry.llm import packing, personal_data
from cardsentry.llm.decontamination import find_contamination
from cardsentry.llm.language import fit_language_model
from cardsentry.llm.minhash import MinHash
from cardsentry.llm.near_duplicates import group_near_duplicates
from cardsentry.llm.quality_classifier import fit_quality_classifier
from cardsentry.llm.quality_rules import fit_quality_trees, evaluate_quality
from cardsentry.llm.secret_scan import (
    SecretForest,
    build_corpus_dictionary,
    fit_secret_forest,
)
from cardsentry.llm.spans import format_spans
from cardsentry.llm.starter_findings import generate_starter_findings
from cardsentry.llm.text_statistics import with_statistics
from cardsentry.llm.tokens import Encoder
from cardsentry.llm.url_filter import RULE_SCHEMA, UrlFilter
from cardsentry.sources.scratch import materialize
from cardsentry.sources.small import create_local_df

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
MIN_QUALITY_SCORE = 0.3

# Each rule is (host, path prefix, action).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the source directory."""
    return spark.read.parquet(f"{str(source_dir).rstrip('/')}/{name}.parquet")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's statistics, base rule result, boosted tree score and ``kept`` flag."""
    docs = read_table(spark, source_dir, "documents")
    evaluated_df = evaluate_quality(
        docs, fit_quality_trees(docs, read_table(spark, source_dir, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "tree_score"
    )


def training_sequences(docs: DataFrame) -> DataFrame:
    """Encode documents with the standard tokenizer and pack them into 4,096-token sequences."""
    return packing.pack_sequences(
        docs, Encoder.load(TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and a checksum of its token IDs."""
    chunks = packing.pieces(
        training_sequences(read_table(spark, source_dir, "documents"))
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group near-duplicates by word bigrams at a similarity threshold of 0.8, flagging the document to keep."""
    docs = read_table(spark, source_dir, "documents")
    return group_near_duplicates(docs, MinHash(shingle_words=2)).drop("text_hash")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark 10-grams, and summarise the matching items."""
    contamination_df = find_contamination(
        read_table(spark, source_dir, "documents"),
        read_table(spark, source_dir, "benchmark"),
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate each page against ``URL_RULES``. Pages that match no rule are allowed."""
    evaluated_df = UrlFilter.build(
        create_local_df(spark, URL_RULES, RULE_SCHEMA)
    ).judge(read_table(spark, source_dir, "pages"))
    return evaluated_df.select("page_id", "host", "path", "rule", "verdict")


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's spans of PII and PII-revealing terms, and a hash of the sanitised text."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return personal_data.sanitise(
        docs, personal_data.find_revealing_terms(docs)
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in personal_data.DETECTORS
        ),
        sha2(format_spans(filter_spans(*personal_data.DETECTORS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        sha2("sanitised", 256).alias("sanitised_sha256"),
    )


def starter_secret_forest(docs: DataFrame) -> SecretForest:
    """Fit the secret scanner on the synthetic starter findings, using a dictionary built from ``docs``."""
    dictionary = build_corpus_dictionary(docs)
    return fit_secret_forest(
        generate_starter_findings(docs.sparkSession, dictionary), dictionary
    )


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's candidate and secret counts, secret spans and a hash of the redacted text."""
    docs = read_table(spark, source_dir, "documents")
    scanned_df = starter_secret_forest(docs).scan(docs, path_column="source")
    return scanned_df.select(
        "doc_id",
        "n_candidates",
        size("secrets").cast("long").alias("n_secrets"),
        format_spans(col("secrets")).alias("spans"),
        sha2("redacted", 256).alias("redacted_sha256"),
    )


def language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language and flag ambiguous predictions, training on 75% of the documents."""
    docs = read_table(spark, source_dir, "documents")
    held_out = _in_fold(2, of=4)
    return (
        fit_language_model(docs.where(~held_out))
        .identify(docs)
        .select(
            "doc_id",
            held_out.alias("held_out"),
            col("closest_language").alias("lang_pred"),
            "score",
            "margin",
            (col("language") != col("closest_language")).alias("too_close"),
        )
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's calibrated probability of being good, training on 80% of the labels."""
    docs = read_table(spark, source_dir, "documents")
    held_out = _in_fold(0, of=5)
    stats_df = materialize(with_statistics(docs).select("doc_id", "features"))
    classifier = fit_quality_classifier(
        stats_df, read_table(spark, source_dir, "labels").where(~held_out)
    )
    predicted = flag(col("score") >= MIN_QUALITY_SCORE).alias("predicted")
    return classifier.with_scores(stats_df).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` modulo ``of`` equals ``fold``. Null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
