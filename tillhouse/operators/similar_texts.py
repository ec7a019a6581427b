"""Exact similarity join for texts at edit distance 1, without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup_join
from tillhouse.storage.scratch import materialize


def one_edit_links(texts: DataFrame) -> DataFrame:
    """Return edges (`a`, `b`) connecting all texts one insertion, deletion or substitution apart.

    `texts` has an `id` for each distinct `scope` and non-empty `text`; edges stay within a scope.

    Two such texts are equal once the edited position is masked, so the masked text is the join
    key. All texts sharing a key are mutually similar, so linking each to the minimum id suffices.
    To avoid copying long texts once per position, a blocking step first matches them with a whole
    chunk masked. Individual positions are then expanded only within the chunks that matched.
    """
    chunks = _filter_shared_keys(
        _build_blocking_keys(texts), "scope", "size", "start", "around"
    )
    chunks = materialize(
        chunks.drop("scope", "around").withColumnRenamed("first", "context")
    )

    candidates = chunks.withColumn("at", F.explode(F.sequence(F.lit(1), "width")))
    masked = F.overlay("piece", F.lit(""), "at", 1 - F.col("missing"))
    matches = _filter_shared_keys(
        candidates.withColumn("rest", masked), "context", "size", "start", "at", "rest"
    )
    edges = matches.select(F.col("first").alias("a"), F.col("id").alias("b"))
    return edges.filter(F.col("a") != F.col("b")).distinct()


def _build_blocking_keys(texts: DataFrame) -> DataFrame:
    """Split each text into chunks twice: at its own length, and as if `missing` one character."""
    text = F.col("text")
    size = F.col("size")
    start = F.col("start")
    missing = F.col("missing")
    chunk_size = F.ceil(2 * F.sqrt(size)).cast("int")
    chunks = (
        texts.withColumn("missing", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("size", F.length(text) + missing)
        .withColumn("start", F.explode(F.sequence(F.lit(1), size, chunk_size)))
        .withColumn("width", F.least(chunk_size, size - start + 1))
    )
    actual_width = F.col("width") - missing
    chunk_columns = {
        "piece": F.substr(text, start, actual_width),
        "around": F.overlay(text, F.lit(""), start, actual_width),
    }
    return chunks.withColumns(chunk_columns).drop("text")


def _filter_shared_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Keep rows whose keys occur more than once, adding the group's minimum id as `first`."""
    groups = df.groupBy(*keys).agg(
        F.min("id").alias("first"), F.count("*").alias("members")
    )
    return lookup_join(df, groups.filter(F.col("members") > 1).drop("members"), *keys)
