"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup_join
from tillhouse.storage.scratch import IterationCheckpoint, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the (`a`, `b`) edge list with the smallest node in its `component`.

    Each iteration merges every node into its neighbour with the lowest random priority. This
    shrinks the graph by a constant factor, so the iteration count is logarithmic in path length.
    Fully contracted components drop out of later iterations.
    """
    checkpoint, mappings = IterationCheckpoint(), []
    edges = materialize(edges)
    for iteration in count():
        mappings.append(materialize(_select_leaders(edges, iteration)))
        edges, metrics = checkpoint.advance(
            _contract_edges(edges, mappings[-1]), links=F.count("*")
        )
        if not metrics["links"]:
            break

    roots = mappings.pop()
    for mapping in reversed(mappings):
        leader_roots = roots.select(
            F.col("node").alias("leader"), F.col("leader").alias("last")
        )
        resolved = lookup_join(mapping, leader_roots, "leader", how="left")
        roots = resolved.select("node", F.coalesce("last", "leader").alias("leader"))
    roots = materialize(roots) if mappings else roots
    component_ids = roots.groupBy("leader").agg(F.min("node").alias("component"))
    return lookup_join(roots, component_ids, "leader").select("node", "component")


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    def priority(node_col: str) -> Column:
        return F.xxhash64(F.lit(iteration), node_col)

    preferred_endpoint = F.when(priority("a") < priority("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), preferred_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", priority("offer")).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, leaders.toDF(endpoint, f"leader_{endpoint}"), endpoint
        )
    leader_cols = ("leader_a", "leader_b")
    contracted = edges.select(
        F.least(*leader_cols).alias("a"), F.greatest(*leader_cols).alias("b")
    )
    return contracted.filter(F.col("a") != F.col("b")).distinct()
