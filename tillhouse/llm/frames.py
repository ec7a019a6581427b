"""Helpers for reading corpus tables and joining results back to their documents."""

from __future__ import annotations

import os
import pickle
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import with_columns_no_pushdown
from tillhouse.operators.lookup import lookup_join
from tillhouse.session import apply_tuning_defaults
from tillhouse.storage.scratch import materialize

# Cap the Arrow batch size to limit Python worker memory on long texts. Does not affect results.
TEXT_SPARK_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

BROADCAST_BYTES = 32 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action. Use in blocks that materialize their results."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object and its code via cloudpickle. Each Python worker loads it only once."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return wrap_original_rows(docs).drop("original")


def wrap_original_rows(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, a non-null `text`, and the full input row as an `original` struct.

    Nesting avoids name collisions with intermediate columns; select `original.*` to unwrap it.
    """
    apply_tuning_defaults(docs.sparkSession, TEXT_SPARK_CONF)
    return docs.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.struct("*").alias("original"),
    )


def with_doc_key(texts: DataFrame) -> DataFrame:
    """Add a `doc_key` join key that distinguishes documents even with null or duplicate ids."""
    return with_columns_no_pushdown(
        texts, doc_key=F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    )


def join_findings(
    texts: DataFrame, findings: DataFrame, how: str = "left"
) -> DataFrame:
    """Join full-text rows to their findings on `doc_key`.

    The findings are materialized first to estimate their size. Up to `BROADCAST_BYTES` they are
    broadcast to avoid shuffling the texts; above that both sides are shuffled.
    """
    findings = materialize(findings)
    size_bytes = (
        findings.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    lookup_df = F.broadcast(findings) if size_bytes <= BROADCAST_BYTES else findings
    return lookup_join(with_doc_key(texts), lookup_df, "doc_key", how=how)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` labelled documents by hash, returning `doc_id`, `text` and `label`.

    Labels with a null id or value are skipped. Duplicate ids are resolved by taking the maximum
    label and the maximum text.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).dropna()
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    matched_labels = deduped_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    labelled_docs = select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    return labelled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
