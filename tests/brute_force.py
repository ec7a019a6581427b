"""Brute-force reference implementations of the distributed algorithms."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from itertools import combinations

import numpy as np


def components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    groups: dict[int, set[int]] = {}
    for a, b in edges:
        merged = groups.get(a, {a}) | groups.get(b, {b})
        groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) <= 1
    if len(longer) > len(shorter) + 1:
        return False
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def pagerank(
    weights: Mapping[tuple[int, int], int], damping: float = 0.85
) -> dict[int, float]:
    nodes = sorted({node for edge in weights for node in edge})
    n = len(nodes)
    node_index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((n, n))
    for (source, target), weight in weights.items():
        transitions[node_index[source], node_index[target]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(n) - damping * transitions.T, np.full(n, (1 - damping) / n)
    )
    return dict(zip(nodes, scores))


def frequent_itemsets(
    baskets: Iterable[Iterable[int]], min_count: int, max_size: int
) -> dict:
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, max_size + 1)
        for itemset in combinations(sorted(basket), size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_count}


def area_under_roc(labeled_scores: Iterable[tuple[bool, float]]) -> float:
    labels, scores = map(np.array, zip(*labeled_scores))
    margins = scores[labels][:, None] - scores[~labels][None, :]
    return float(np.mean((np.sign(margins) + 1) / 2))
