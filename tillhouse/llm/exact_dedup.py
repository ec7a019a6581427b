"""Exact deduplication that avoids skew by resolving hot keys before the shuffle.

A Misra-Gries summary finds candidate hot digests. An exact count confirms them and picks the ids to
keep, which are broadcast. Only the remaining rows are shuffled by digest, so no task receives a
group larger than `hot_fraction` of the corpus.

Texts are duplicates if they are identical after ASCII lowercasing, with null treated as empty. The
highest `doc_id` is kept; a null id ranks below any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import with_columns_no_pushdown
from tillhouse.llm.expressions import ascii_lower
from tillhouse.llm.frames import select_texts, wrap_original_rows
from tillhouse.operators.lookup import lookup_join
from tillhouse.storage.scratch import materialize

HOT_KEY_FRACTION = 0.0005

# Cap the number of partial summaries because a single task merges them.
_MAX_SUMMARIES = 1000


def find_duplicate_groups(
    docs: DataFrame, hot_fraction: float = HOT_KEY_FRACTION
) -> DataFrame:
    """Return each row's `doc_id`, its group's `keep_id`, `group_size`, `kept` and `text_sha256`.

    Repeated rows count towards the group size, and are all marked as kept if their id is `keep_id`.
    """
    digests = _compute_digests(docs)
    hot_keys = F.broadcast(aggregate_hot_digests(digests, hot_fraction))
    cold_rows = digests.join(hot_keys, "digest", "anti")
    resolved = digests.join(hot_keys, "digest").unionByName(
        lookup_join(cold_rows, _aggregate_digests(cold_rows), "digest")
    )
    return resolved.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "digest AS text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, hot_fraction: float = HOT_KEY_FRACTION
) -> DataFrame:
    """Keep exactly one row per duplicate group, with all its columns, even if `doc_id` is tied."""
    hot_keys = F.broadcast(aggregate_hot_digests(_compute_digests(docs), hot_fraction))
    joined = with_columns_no_pushdown(wrap_original_rows(docs), digest=_digest()).join(
        hot_keys, "digest", "left"
    )
    candidates = joined.filter("group_size IS NULL OR doc_id <=> keep_id")
    dedup_window = Window.partitionBy("digest").orderBy(
        F.desc("doc_id"), F.xxhash64("text")
    )
    ranked = candidates.withColumn("place", F.row_number().over(dedup_window))
    return ranked.filter("place = 1").select("original.*")


def aggregate_hot_digests(digests: DataFrame, hot_fraction: float) -> DataFrame:
    """Return `keep_id` and `group_size` for each `digest` in more than `hot_fraction` of the rows.

    There are fewer than 1 / `hot_fraction` of them. Spark's `freqItems` is a mergeable Misra-Gries
    summary: it has no false negatives, and the exact count removes its false positives.
    """
    summary = digests.coalesce(_MAX_SUMMARIES).freqItems(["digest"], hot_fraction)
    candidates = summary.select(F.explode("digest_freqItems").alias("digest"))
    groups = _aggregate_digests(digests.join(F.broadcast(candidates), "digest", "semi"))
    return materialize(
        groups.filter(F.col("group_size") > hot_fraction * digests.count())
    )


def _digest() -> Column:
    return F.sha2(ascii_lower("text"), 256)


def _compute_digests(docs: DataFrame) -> DataFrame:
    return materialize(select_texts(docs).select("doc_id", _digest().alias("digest")))


def _aggregate_digests(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
