"""Compare distributed operators with brute-force implementations on multi-partition input."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, combinations
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.compare import collect_rows
from tillhouse.functions.columns import create_literal_df
from tillhouse.operators import cooccurrence
from tillhouse.operators.components import connected_components
from tillhouse.operators.pagerank import _step, pagerank
from tillhouse.operators.similar_texts import one_edit_links

pytestmark = pytest.mark.usefixtures("scattered")


def numbers(spark, rows, *column_names: str):
    return create_literal_df(spark, rows, dict.fromkeys(column_names, "bigint"))


def create_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return numbers(spark, rows, "basket", "item")


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(1000, 1300)]
    edges += [(2**63 - 1, leaf) for leaf in range(-200, 0)]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(150)] + [
        (500, 500)
    ] * 2
    actual = collect_rows(connected_components(numbers(spark, edges, "a", "b")))
    assert sorted(actual) == sorted(brute_force.components(edges).items())


@pytest.mark.parametrize("hub_links", [2, 1000])
def test_pagerank_handles_hub_dangling_nodes_and_cycle(spark, monkeypatch, hub_links):
    monkeypatch.setattr("tillhouse.operators.pagerank.HUB_LINKS", hub_links)
    rng = random.Random(3)
    edges = [
        (rng.randrange(30), rng.choice([0, rng.randrange(40)])) for _ in range(150)
    ]
    weights = Counter(edges)
    weights |= {(50, 51): 1, (51, 50): 4, (3, 50): 1}
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = numbers(spark, rows, "source", "target", "weight")
    scores = dict(collect_rows(pagerank(edges_df, damping=0.5).select("node", "score")))
    assert scores == pytest.approx(brute_force.pagerank(weights, damping=0.5), rel=1e-8)


def test_pagerank_iterates_over_packed_edge_blocks(spark, monkeypatch):
    step_spy = Mock(wraps=_step)
    monkeypatch.setattr("tillhouse.operators.pagerank._step", step_spy)
    monkeypatch.setattr("tillhouse.operators.pagerank.HUB_LINKS", 2000)
    monkeypatch.setattr("tillhouse.operators.pagerank._LINKS_PER_ROW", 500)
    weights = {(a, b): 1 + a * b % 7 for a, b in combinations(range(100), 2)}
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = numbers(spark, rows, "source", "target", "weight")
    scores = dict(collect_rows(pagerank(edges_df, damping=0.1).select("node", "score")))

    assert scores == pytest.approx(brute_force.pagerank(weights, damping=0.1), rel=1e-8)
    edge_blocks_df = step_spy.call_args.args[1]
    assert edge_blocks_df.select("source_block", "target_block").distinct().count() == 4
    assert 10 <= edge_blocks_df.count() <= 13


@pytest.mark.parametrize(("minimum", "large_basket"), [(1, 4), (2, 1), (3, 4), (3, 64)])
def test_pair_counts_are_independent_of_large_basket_threshold(
    spark, minimum, large_basket
):
    rng = random.Random(4)
    baskets = [
        rng.sample(range(30), rng.choice([1, 2, 3, 5, 12, 25])) for _ in range(25)
    ]
    occurrences_df = cooccurrence.pair_occurrences(
        create_basket_items_df(spark, baskets), minimum, large_basket=large_basket
    )
    pairs_df = cooccurrence.frequent_pairs(occurrences_df, minimum)
    actual = collect_rows(pairs_df.select(F.array("item_a", "item_b"), "baskets"))
    assert sorted(actual) == sorted(
        brute_force.frequent_itemsets(baskets, minimum, 2).items()
    )


def test_full_catalog_basket_is_counted_without_generating_its_pairs(spark):
    baskets = [range(50_000), range(0, 50_000, 2), [1, 2, 4], [1, 2], [5, 7]]
    singletons = [[item] for item in range(50_000)] * 2
    occurrences_df = cooccurrence.pair_occurrences(
        create_basket_items_df(spark, baskets + singletons), 3
    )
    assert occurrences_df.count() == 10
    pairs_df = cooccurrence.frequent_pairs(occurrences_df, 3).select(
        "item_a", "item_b", "baskets"
    )
    assert sorted(collect_rows(pairs_df)) == [(1, 2, 3), (2, 4, 3)]


def test_items_below_min_support_are_not_paired(spark):
    occurrences_df = cooccurrence.pair_occurrences(
        create_basket_items_df(spark, [[1, 2, 3], [1, 2, 4]]), 2
    )
    assert collect_rows(occurrences_df.select("item_a", "item_b")) == [(1, 2)] * 2


def test_frequent_itemsets_with_large_baskets(spark):
    rng = random.Random(5)
    baskets = [range(70), range(80), *([0, item] for item in range(1, 70))]
    baskets += [rng.sample(range(12), 4) for _ in range(20)]
    actual = collect_rows(
        cooccurrence.frequent_sets(create_basket_items_df(spark, baskets), 3, 3)
    )
    assert sorted(actual) == sorted(
        brute_force.frequent_itemsets(baskets, 3, 3).items()
    )


def test_one_edit_links_yield_same_components_as_all_pairs_comparison(spark):
    rng, texts = random.Random(6), set()
    for scope in range(120):
        word = "".join(
            rng.choices("aё😀", k=rng.choice([1, 2, 3, 4, 9, 16, 17, 30, 2000]))
        )
        texts.add((scope, word))
        for _ in range(3):
            pos = rng.choice([0, len(word), rng.randrange(len(word))])
            edited = (
                word[:pos]
                + rng.choice(["", "a", "z", "zz"])
                + word[pos + rng.randrange(3) :]
            )
            texts.add((scope, edited or "q"))
    rows = [(text_id, *text) for text_id, text in enumerate(sorted(texts))]
    similar_pairs = {
        (a, b)
        for (a, scope_a, left), (b, scope_b, right) in combinations(rows, 2)
        if scope_a == scope_b and brute_force.within_one_edit(left, right)
    }
    schema = {"id": "bigint", "scope": "int", "text": "string"}
    edges = set(collect_rows(one_edit_links(create_literal_df(spark, rows, schema))))
    assert edges <= similar_pairs
    assert brute_force.components(edges) == brute_force.components(similar_pairs)
