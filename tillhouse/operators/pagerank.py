"""Weighted PageRank, iterated to convergence.

Nodes are hash-partitioned into blocks, and the edges from one block to another are packed once into
a tile of arrays. Each iteration multiplies every tile by its source block's score vector and sums
the results per target block, so it shuffles score vectors instead of one row per edge.
"""

from __future__ import annotations

from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup_join
from tillhouse.storage.scratch import IterationCheckpoint, materialize

# Iterations within one query plan reuse a single shuffle of the edges.
_STEPS_PER_PLAN = 6
# Approximate maximum edges per tile, so a hub with more is split across tasks.
HUB_LINKS = 1_000_000
_LINKS_PER_ROW = 65_536

_TILE = ["source_block", "target_block"]
_PACKED_EDGE_DTYPES = {
    "source_index": "int32",
    "target_index": "int32",
    "share": "float64",
}


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute `out_weight`, `in_weight` and `score` per `node` from (source, target, weight) edges.

    Dangling nodes distribute their score evenly over all nodes. This only changes the constant term
    each node receives, and hence only the scale of the solution. No iteration has to wait for a
    global sum, and scores are normalized to sum to one at the end. Iteration stops when no score's
    relative change exceeds `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    edges = materialize(edges)
    checkpoint = IterationCheckpoint()
    aggregates = {
        "nodes": F.count("*"),
        "score": F.sum("score"),
        "passed_on": F.sum(F.when(F.col("out_weight") > 0, F.col("score") * damping)),
    }
    blocks = max(1, ceil(sqrt(edges.count() / HUB_LINKS)))
    nodes = _with_block_index(_node_weights(edges), blocks)
    ranks, metrics = checkpoint.advance(
        nodes.withColumn("score", F.lit(1.0)), **aggregates
    )
    if not metrics["nodes"]:
        return ranks.drop("block", "index")
    tiles = materialize(_build_edge_blocks(edges, ranks, damping))

    max_relative_change = F.max(
        F.abs(F.col("score") - F.col("last_score")) / F.col("score")
    )
    while metrics.get("movement", 1) > tolerance:
        constant = (metrics["score"] - metrics["passed_on"]) / metrics["nodes"]
        next_ranks = _iterate_ranks(ranks, tiles, constant, blocks)
        ranks, metrics = checkpoint.advance(
            next_ranks, movement=max_relative_change, **aggregates
        )
    score = (F.col("score") / metrics["score"]).alias("score")
    return ranks.select("node", "out_weight", "in_weight", score)


def _node_weights(edges: DataFrame) -> DataFrame:
    endpoints = edges.unpivot("weight", ["source", "target"], "end", "node")
    is_outgoing = F.col("end") == "source"
    return endpoints.groupBy("node").agg(
        F.sum(F.when(is_outgoing, F.col("weight")).otherwise(0)).alias("out_weight"),
        F.sum(F.when(is_outgoing, 0).otherwise(F.col("weight"))).alias("in_weight"),
    )


def _with_block_index(nodes: DataFrame, blocks: int) -> DataFrame:
    """Add each node's `block` and its `index` in that block's score vector."""
    with_blocks = nodes.withColumn(
        "block", F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int")
    )
    block_window = Window.partitionBy("block").orderBy("node")
    return with_blocks.withColumn("index", F.row_number().over(block_window) - 1)


def _build_edge_blocks(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Pack edges into arrays of endpoint indexes and damped transition probabilities (`share`)."""

    def pack_tile(tile: pa.Table) -> pa.Table:
        offsets = np.arange(0, len(tile), _LINKS_PER_ROW)
        columns = {name: tile[name].take(offsets) for name in _TILE}
        for name, dtype in _PACKED_EDGE_DTYPES.items():
            chunks = np.split(tile[name].to_numpy().astype(dtype), offsets[1:])
            columns[name] = [chunk.tobytes() for chunk in chunks]
        return pa.table(columns)

    def select_endpoint(name: str, *extra_cols: str) -> DataFrame:
        indexed_nodes = nodes.select("node", "block", "index", *extra_cols)
        return indexed_nodes.toDF(name, f"{name}_block", f"{name}_index", *extra_cols)

    indexed_edges = lookup_join(
        lookup_join(edges, select_endpoint("source", "out_weight"), "source"),
        select_endpoint("target"),
        "target",
    )
    indexed_edges = indexed_edges.withColumn(
        "share", damping * F.col("weight") / F.col("out_weight")
    )
    schema = ", ".join(
        [f"{name} int" for name in _TILE]
        + [f"{name} binary" for name in _PACKED_EDGE_DTYPES]
    )
    return (
        indexed_edges.select(*_TILE, *_PACKED_EDGE_DTYPES)
        .groupBy(_TILE)
        .applyInArrow(pack_tile, schema)
    )


def _iterate_ranks(
    ranks: DataFrame, tiles: DataFrame, constant: float, blocks: int
) -> DataFrame:
    """Run `_STEPS_PER_PLAN` iterations, keeping the second-to-last scores as `last_score`."""
    score_vector = F.sort_array(F.collect_list(F.struct("index", "score")))["score"]
    scores = ranks.groupBy("block").agg(score_vector.alias("scores"))
    for _ in range(_STEPS_PER_PLAN):
        previous_scores = scores
        scores = _step(scores, tiles, constant, blocks)
    ranks = ranks.drop("score", "last_score")
    for name, block_scores in {"score": scores, "last_score": previous_scores}.items():
        node_scores = block_scores.select(
            "block", F.posexplode("scores").alias("index", name)
        )
        # Force a sort-merge join: the optimizer underestimates the arrays and would broadcast them.
        ranks = ranks.join(node_scores.hint("merge"), ["block", "index"])
    return ranks


def _step(
    scores: DataFrame, tiles: DataFrame, constant: float, blocks: int
) -> DataFrame:
    """Compute each block's next `scores` as `constant` plus the contributions from all tiles."""

    def multiply_tile(key: tuple, tile: pa.Table, source: pa.Table) -> pa.Table:
        source_indexes, target_indexes, weights = (
            np.frombuffer(b"".join(tile[name].to_pylist()), dtype)
            for name, dtype in _PACKED_EDGE_DTYPES.items()
        )
        source_scores = source["scores"][0].values.to_numpy()
        # Diagonal tiles emit a full-length vector to cover nodes without incoming edges.
        target_sums = np.bincount(
            target_indexes,
            weights * source_scores[source_indexes],
            len(source_scores) if key[0] == key[1] else 0,
        )
        values = pa.ListArray.from_arrays(
            [0, len(target_sums)], target_sums.astype("float64")
        )
        return pa.table({"block": source["target_block"], "scores": values})

    target_blocks = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    replicated_scores = scores.select("block", target_blocks, "scores").toDF(
        *_TILE, "scores"
    )
    by_tile = tiles.groupBy(_TILE).cogroup(replicated_scores.groupBy(_TILE))
    next_scores = F.reduce(
        F.collect_list("scores"),
        F.array().cast("array<double>"),
        lambda acc, vector: F.zip_with(
            acc,
            vector,
            lambda total, value: F.coalesce(total, F.lit(constant))
            + F.zeroifnull(value),
        ),
    )
    contributions = by_tile.applyInArrow(
        multiply_tile, "block int, scores array<double>"
    )
    return contributions.groupBy("block").agg(next_scores.alias("scores"))
