"""Build training sequences from raw documents: filter toxicity, deduplicate, redact and pack.

Each stage takes the SparkSession, the previous stage's output and the corpus directory. Every stage
except the last preserves its input columns, regardless of their names. Null text is treated as
empty but stays null, the second stage removes duplicate rows, and empty input yields empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.frames import read_table
from tillhouse.llm.jaccard import drop_near_duplicates
from tillhouse.llm.packing import write_buckets
from tillhouse.llm.queries import read_training_labels, build_training_sequences
from tillhouse.llm.secret_scan import redact_secrets
from tillhouse.llm.toxicity import drop_toxic, fit_toxicity_model
from tillhouse.session import open_session
from tillhouse.storage.scratch import IterationCheckpoint


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels in `sf_dir` and drop the documents it scores as toxic."""
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_training_labels(spark, sf_dir))
    )


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the highest document ID."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def with_masked_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping any documents."""
    return redact_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents into token sequences with power-of-two lengths."""
    return build_training_sequences(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("secret_scan", with_masked_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint()
    for _, stage in STAGES:
        docs, _ = checkpoint.advance(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description="Turn a corpus into training sequences.")
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the sequences, one subfolder per length"
    )
    args = parser.parse_args()
    write_buckets(run(open_session("corpus-pipeline"), args.corpus), args.output)


if __name__ == "__main__":
    main()
