"""Queries that run the operators with production settings on a corpus directory.

The directory contains `documents.parquet` and, for the trained operators, `labels.parquet`
(`doc_id`, `quality`, `toxic`). Large outputs such as token ids are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    byte_bpe,
    exact_dedup,
    jaccard,
    licenses,
    packing,
    quality,
    toxicity,
)
from tillhouse.llm.frames import read_table, resolve_tokenizer_path
from tillhouse.llm.license_templates import KEY_PHRASES
from tillhouse.llm.secret_rules import GENERIC_RULES
from tillhouse.llm.secret_scan import find_secrets

BYTE_BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_TOKEN_ID = 2

JUNK, READABLE, CLEAN = range(3)


def held_out() -> Column:
    """Return a predicate for the 25% holdout split, whose labels must not be used for training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def read_training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "labels").filter(~held_out())


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign documents to connected components at 85% Jaccard similarity of four-word shingles."""
    docs = read_table(spark, source_dir, "documents")
    return jaccard.find_near_duplicate_groups(docs, width=4, threshold=0.85)


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    return exact_dedup.find_duplicate_groups(read_table(spark, source_dir, "documents"))


def license_mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's license labels, with the count and positions of key phrases."""
    scanned = licenses.scan_licenses(read_table(spark, source_dir, "documents"))
    key_phrases = F.filter("spans", lambda span: span["template"] < len(KEY_PHRASES))
    return scanned.withColumn("base", key_phrases).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.start)) AS first_word",
        "bigint(array_max(base.start)) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def byte_token_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.read(
        resolve_tokenizer_path(BYTE_BPE_RANKS_FILE, tokenizer_dir)
    )
    encoded = byte_bpe.encode(read_table(spark, source_dir, "documents"), vocabulary)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), vocabulary.pieces), 256).alias(
            "decoded_sha256"
        ),
    )


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of up to 4,096 token `ids`, with provenance columns."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER_FILE, tokenizer_dir)
    return packing.pack(docs, tokenizer_path, end_id=END_OF_DOCUMENT_TOKEN_ID).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mapping of document chunks to training sequences."""
    return build_training_sequences(read_table(spark, source_dir, "documents")).drop(
        "ids"
    )


def quality_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's expected grade and the probability that it is at least readable.

    The labels map to three grades: junk, readable but toxic, and clean.
    """
    docs = read_table(spark, source_dir, "documents")
    readable_grade = F.when(F.col("toxic") == 1, READABLE).when(
        F.col("toxic") == 0, CLEAN
    )
    grade = F.when(F.col("quality") == 0, JUNK).when(
        F.col("quality") == 1, readable_grade
    )
    model = quality.fit_quality_model(
        docs, read_training_labels(spark, source_dir).withColumn("grade", grade)
    )
    return quality.score_quality(docs, model, READABLE).withColumn(
        "held_out", held_out()
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it reaches the rejection threshold."""
    docs = read_table(spark, source_dir, "documents")
    model = toxicity.fit_toxicity_model(docs, read_training_labels(spark, source_dir))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, and count and hash the generic matches."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    generic_spans = F.filter("spans", lambda span: span["rule"] < len(GENERIC_RULES))
    return find_secrets(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        *(count_spans(rule.kind).alias(f"n_{rule.kind}") for rule in GENERIC_RULES),
        F.sha2(format_spans(generic_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
