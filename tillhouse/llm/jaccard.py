"""Near-duplicate detection using an exact Jaccard self-join over word shingles.

Identical shingle sets are deduplicated first. The sets are indexed by the signatures from
`prefixes`, and candidates that pass the length and positional filters are verified on their tokens.

Null texts and texts without words match nothing. Each row is compared by its own text, even if its
`doc_id` is duplicated. A group's id is null only if all of its `doc_id` values are null.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import join_findings, releasing_shuffles, wrap_original_rows
from tillhouse.llm.prefixes import compute_signatures
from tillhouse.llm.shingles import build_shingle_sets
from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import lookup_join
from tillhouse.storage.scratch import materialize

# Skewed signatures are split into tiles of about this many sets per side, one join key per tile.
_TILE = 500
_LINKS_PER_TASK = 500_000


def find_near_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each row.

    Two documents are linked if their sets of `width`-word shingles have a Jaccard similarity of at
    least `threshold`. `component_id` is the minimum `doc_id` in the connected component.
    """
    return _assign_groups(docs, width, threshold).drop("doc_key")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the rows with the minimum `doc_id` in each near-duplicate group, with all columns.

    Rows that tie on that id are all kept.
    """
    groups = _assign_groups(docs, width, threshold)
    duplicates = groups.filter("NOT doc_id <=> component_id").select("doc_key")
    return join_findings(wrap_original_rows(docs), duplicates, how="anti").select(
        "original.*"
    )


def find_similar_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct shingle sets, and each document's set membership.

    Links are (`class_a`, `class_b`, `similarity`), with the smaller class id first. Memberships are
    (`doc_id`, `class_id`, `n_links`): `class_id` is the minimum `doc_id` with that shingle set, and
    `n_links` counts the other linked documents, including exact duplicates. A group of n
    near-duplicates has about n * n / 2 links, so prefer `find_near_duplicate_groups` unless the
    individual links are needed.
    """
    min_jaccard = _to_fraction(threshold)
    members, sets, postings = _index(docs, width, min_jaccard)
    singletons = postings.withColumn("component", F.col("set_id"))
    links = materialize(
        _verify_pairs(
            _find_cross_component_candidates(singletons, min_jaccard), sets, min_jaccard
        )
    )

    classes = members.filter("size > 0").groupBy("set_id")
    classes = materialize(
        classes.agg(
            F.min("doc_key.doc_id").alias("class_id"), F.count("*").alias("rows")
        )
    )
    for side in ("a", "b"):
        links = lookup_join(
            links, classes.toDF(side, f"class_{side}", f"rows_{side}"), side
        )
    link_counts = links.selectExpr(
        "stack(2, a, rows_b, b, rows_a) AS (set_id, partners)"
    )
    link_counts = link_counts.groupBy("set_id").agg(F.sum("partners").alias("partners"))
    member_stats = lookup_join(
        members, classes.join(link_counts, "set_id", "left"), "set_id", how="left"
    )
    return (
        links.selectExpr(
            "least(class_a, class_b) AS class_a",
            "greatest(class_a, class_b) AS class_b",
            "similarity",
        ),
        member_stats.selectExpr(
            "doc_key.doc_id",
            "coalesce(class_id, doc_key.doc_id) AS class_id",
            "coalesce(rows - 1, 0) + coalesce(partners, 0) AS n_links",
        ),
    )


def _assign_groups(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    min_jaccard = _to_fraction(threshold)
    members, sets, postings = _index(docs, width, min_jaccard)
    labelled = _with_component(members, _cluster_sets(sets, postings, min_jaccard))
    min_doc_ids = labelled.groupBy("component").agg(
        F.min("doc_key.doc_id").alias("least_id")
    )
    return lookup_join(labelled, min_doc_ids, "component").selectExpr(
        "doc_key.doc_id",
        "size AS n_shingles",
        "if(size = 0, doc_key.doc_id, least_id) AS component_id",
        "doc_key",
    )


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _index(
    docs: DataFrame, width: int, min_jaccard: Fraction
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return set memberships, the sets with enough shared tokens to match, and their postings."""
    can_match = (
        F.size("tokens").cast("bigint") * min_jaccard.denominator
        >= F.col("size") * min_jaccard.numerator
    )
    with releasing_shuffles(docs.sparkSession):
        shingled = build_shingle_sets(docs, width)
        sets = materialize(shingled.ranked.filter(can_match))

    @F.arrow_udf("map<bigint, int>")
    def signatures_udf(tokens: pa.Array, sizes: pa.Array) -> pa.Array:
        rows = zip(tokens.to_numpy(zero_copy_only=False), sizes.to_pylist())
        signatures = [
            compute_signatures(set_tokens.tolist(), size, min_jaccard)
            for set_tokens, size in rows
        ]
        return pa.array(signatures, pa.map_(pa.int64(), pa.int32()))

    postings = sets.select(
        "set_id",
        "size",
        (F.col("size") - F.size("tokens")).alias("unshared"),
        F.explode_outer(signatures_udf("tokens", "size")).alias("signature", "lacking"),
    )
    return shingled.members, sets, materialize(postings)


def _cluster_sets(
    sets: DataFrame, postings: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Find connected components without comparing all pairs within a near-duplicate group.

    The first pass compares each set with one centre per signature, which connects most of a group.
    The second pass verifies all cross-component candidates to find any remaining connections.
    """
    centre_links = _verify_pairs(
        _pair_with_centres(postings, min_jaccard), sets, min_jaccard
    ).select("a", "b")
    components = _merge_components(centre_links)
    candidates = _find_cross_component_candidates(
        _with_component(postings, components), min_jaccard
    )
    cross_links = materialize(
        _verify_pairs(candidates, sets, min_jaccard).select("a", "b")
    )
    if cross_links.isEmpty():
        return components
    return _merge_components(cross_links.union(components))


def _merge_components(links: DataFrame) -> DataFrame:
    """Reduce each partition's links to star graphs, then merge components across partitions."""
    links = materialize(links)
    num_partitions = links.count() // _LINKS_PER_TASK + 1
    star_links = materialize(
        links.repartition(num_partitions).mapInArrow(
            _reduce_to_stars, "a bigint, b bigint"
        )
    )
    return (
        star_links
        if num_partitions == 1
        else materialize(connected_components(star_links))
    )


def _reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each set to the minimum set id in its connected component within this partition."""
    pairs = [
        np.empty((2, 0), np.int64),
        *([batch["a"], batch["b"]] for batch in batches),
    ]
    nodes, edges = np.unique(np.hstack(pairs).ravel(), return_inverse=True)
    roots = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while (roots[edges[0]] != roots[edges[1]]).any():
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    yield pa.record_batch({"a": nodes, "b": nodes[roots]})


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = lookup_join(
        rows, components.toDF("set_id", "component"), "set_id", how="left"
    )
    return labelled.withColumn("component", F.coalesce("component", "set_id"))


def _pair_with_centres(postings: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Pair each set with its signature's centre, the set with the fewest unshared tokens."""
    posting = F.struct("unshared", "set_id", "size", "lacking")
    centres = postings.groupBy("signature").agg(
        F.min(posting).alias("b"), F.count("*").alias("sets")
    )
    pairs = lookup_join(
        postings.withColumn("a", posting), centres.filter("sets > 1"), "signature"
    )
    return _filter_candidates(pairs.filter("a.set_id != b.set_id"), min_jaccard)


def _find_cross_component_candidates(
    postings: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return candidate pairs that share a signature but belong to different components.

    At least one set in each pair is outside the signature's largest component, so only those sets
    are needed on the probe side of the join.
    """
    component_sizes = postings.groupBy("signature", "component").agg(
        F.count("*").alias("sets")
    )
    signature_stats = component_sizes.groupBy("signature").agg(
        F.max(F.struct("sets", "component"))["component"].alias("largest"),
        F.ceil((F.sum("sets") - F.max("sets")) / _TILE).alias("tiles_a"),
        F.ceil(F.sum("sets") / _TILE).alias("tiles_b"),
    )
    candidate_postings = materialize(
        lookup_join(postings, signature_stats.filter("tiles_a > 0"), "signature")
    )

    def with_tile_keys(rows: DataFrame, side: str, other: str) -> DataFrame:
        return rows.selectExpr(
            "signature",
            f"pmod(set_id, tiles_{side}) AS tile_{side}",
            f"explode(sequence(0L, tiles_{other} - 1)) AS tile_{other}",
            f"struct(set_id, size, lacking, component, component != largest AS probes) AS {side}",
        )

    pairs = with_tile_keys(
        candidate_postings.filter("component != largest"), "a", "b"
    ).join(
        with_tile_keys(candidate_postings, "b", "a"), ["signature", "tile_a", "tile_b"]
    )
    return _filter_candidates(
        pairs.filter("NOT b.probes OR a.component < b.component"), min_jaccard
    )


def _filter_candidates(pairs: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return the distinct pairs whose maximum possible overlap meets the threshold.

    The upper bound assumes that the matched signature is the first one the pair shares.
    """
    max_overlap = F.expr("least(a.size - a.lacking, b.size - b.lacking)")
    candidates = pairs.filter(
        _meets_threshold(max_overlap, F.expr("a.size + b.size"), min_jaccard)
    )
    id_cols = "a.set_id, b.set_id"
    return candidates.selectExpr(
        f"least({id_cols}) AS a", f"greatest({id_cols}) AS b"
    ).distinct()


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, sets.toDF(side, f"size_{side}", f"tokens_{side}"), side
        )
    overlap = F.size(F.array_intersect("tokens_a", "tokens_b")).cast("bigint")
    total_size = F.expr("size_a + size_b")
    similar_pairs = pairs.filter(_meets_threshold(overlap, total_size, min_jaccard))
    return similar_pairs.select(
        "a", "b", (overlap / (total_size - overlap)).alias("similarity")
    )


def _meets_threshold(
    overlap: Column, total_size: Column, min_jaccard: Fraction
) -> Column:
    """Check overlap / (total_size - overlap) >= min_jaccard using integer arithmetic."""
    return (
        overlap * (min_jaccard.numerator + min_jaccard.denominator)
        >= total_size * min_jaccard.numerator
    )
