"""Build training sequences from raw documents: filter, deduplicate, decontaminate, redact and pack.

Each stage takes the previous stage's output, and the source directory for its other inputs. All but the last
preserve their input columns, including extra ones. Every stage returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from cardsentry.llm.decontamination import drop_contaminated
from cardsentry.llm.near_duplicates import drop_near_duplicates
from cardsentry.llm.quality_rules import drop_low_quality, fit_quality_trees
from cardsentry.llm.queries import read_table, starter_secret_forest, training_sequences
from cardsentry.session import build_session
from cardsentry.sources.scratch import scratch_path, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base rules or the trees fitted on ``labels``, including null and empty texts."""
    return drop_low_quality(
        docs, fit_quality_trees(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate group, using five-word shingles and a 0.8 similarity threshold.

    Identical rows are kept once. Rows with no words or no ID are not grouped and are retained.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row that shares ten consecutive words with ``benchmark``. Null and empty texts are retained."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``. All rows are retained; null texts stay null."""
    return (
        starter_secret_forest(docs)
        .redact(docs, "source")
        .withColumn("n_chars", length("text").cast("long"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences of 4,096 token IDs, each with its document boundaries and ``doc_ids``."""
    return training_sequences(docs).withColumn("doc_ids", col("boundaries.doc_id"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source directory's ``documents`` table, writing each stage's output as Parquet.

    A stage's intermediate files are cleaned up as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    """Run the pipeline from a shell or ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--source", required=True, help="the folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    args = parser.parse_args()
    run(build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
