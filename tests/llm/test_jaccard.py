from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.compare import assert_matches_sql, row_multiset, collect_rows
from tests.llm.corpora import EDGE_CASE_DOCS, Doc, ascii_lower, random_text
from tillhouse.llm import frames, jaccard, prefixes, queries
from tillhouse.llm.shingles import TOKEN_BITS
from tillhouse.llm.statements import NEAR_DUPLICATE_COMPONENTS_SQL


def shingles(text: str | None, width: int) -> frozenset:
    words = ascii_lower(text).encode().split()
    count = max(len(words) - width + 1, min(len(words), 1))
    return frozenset(tuple(words[i : i + width]) for i in range(count))


def brute_force_pairs(
    rows: list[Doc], width: int, threshold: str
) -> dict[tuple[int, int], float]:
    sets = [shingles(text, width) for _, text in rows]
    non_empty = [i for i, shingle_set in enumerate(sets) if shingle_set]
    overlaps = {(a, b): len(sets[a] & sets[b]) for a, b in combinations(non_empty, 2)}
    scores = {
        (a, b): Fraction(n, len(sets[a]) + len(sets[b]) - n)
        for (a, b), n in overlaps.items()
    }
    return {
        pair: float(score)
        for pair, score in scores.items()
        if score >= Fraction(threshold)
    }


def brute_force_groups(rows: list[Doc], width: int, threshold: str) -> Counter:
    labels = list(range(len(rows)))
    for a, b in brute_force_pairs(rows, width, threshold):
        labels = [labels[a] if label == labels[b] else label for label in labels]

    def get_min_id(group: int) -> int | None:
        ids = (
            doc_id
            for (doc_id, _), g in zip(rows, labels)
            if g == group and doc_id is not None
        )
        return min(ids, default=None)

    return Counter(
        (doc_id, len(shingles(text, width)), get_min_id(g))
        for (doc_id, text), g in zip(rows, labels)
    )


def generate_near_duplicates(seed: int) -> list[Doc]:
    """Generate edit chains and clusters near the threshold, about a third from one base text."""
    rng, texts = random.Random(seed), []
    footer = random_text(rng, 12)
    for n_variants, length in [
        (90, 60),
        *((rng.randint(1, 9), rng.randint(1, 90)) for _ in range(36)),
    ]:
        variants = [f"{random_text(rng, length)} {footer * rng.randrange(2)}".split()]
        for _ in range(n_variants):
            words = list(rng.choice([variants[0], variants[-1]]))
            for _ in range(rng.randrange(3)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randrange(2)] = random_text(
                    rng, rng.randrange(2)
                ).split()
            variants.append(words)
        texts += map(" ".join, variants)
    return list(enumerate(rng.sample(texts, len(texts))))


@pytest.mark.parametrize(
    ("width", "threshold", "share"), [(4, "0.85", 20), (1, "0.6", 10**6)]
)
def test_groups_match_brute_force(
    docs, scattered, monkeypatch, width, threshold, share
):
    monkeypatch.setattr(jaccard, "_TILE", 7)
    monkeypatch.setattr(jaccard, "_LINKS_PER_TASK", share)
    rows = generate_near_duplicates(width) + EDGE_CASE_DOCS
    actual_df = jaccard.find_near_duplicate_groups(docs(rows), width, float(threshold))
    assert row_multiset(actual_df) == brute_force_groups(rows, width, threshold)


def test_finds_all_edges_between_distinct_texts_across_multiple_passes(
    docs, monkeypatch
):
    monkeypatch.setattr("tillhouse.llm.shingles._TOKENS_PER_BUCKET", 200)
    monkeypatch.setattr("tillhouse.llm.shingles._BUCKETS_PER_SWEEP", 2)
    rows = generate_near_duplicates(5)
    first_ids = {shingles(text, 5): doc_id for doc_id, text in reversed(rows)}
    set_ids = [
        first_ids[shingles(text, 5)] if text else doc_id for doc_id, text in rows
    ]
    expected = brute_force_pairs(rows, 5, "0.8")
    degrees = Counter(node for pair in expected for node in pair)

    edges_df, members_df = jaccard.find_similar_pairs(docs(rows))
    edges = {
        (*sorted(set_ids[node] for node in pair), score)
        for pair, score in expected.items()
    }
    assert sorted(collect_rows(edges_df)) == sorted(
        edge for edge in edges if edge[0] != edge[1]
    )
    assert sorted(collect_rows(members_df)) == [
        (node, set_ids[node], degrees[node]) for node, _ in rows
    ]


@pytest.mark.parametrize("threshold", ["0.5", "0.8", "0.85", "1"])
def test_similar_sets_share_signature_that_passes_positional_filter(threshold):
    rng = random.Random(threshold)
    min_jaccard = Fraction(threshold)
    for _ in range(1500):
        levels = rng.sample([1, 3, 4, 9, 10, 20], rng.randint(1, 3))
        overlap = rng.choice([1, 2, 3, 4, 5, 8, 13, 17, 30, 120])
        n_diff = int(overlap / min_jaccard) - overlap
        tokens = [
            rng.choice(levels) << TOKEN_BITS | rng.getrandbits(56)
            for _ in range(overlap + n_diff)
        ]
        tokens.sort(key=rng.choice([int.__neg__, lambda _: rng.random()]))
        split_index = overlap + rng.randint(0, n_diff)
        left, right = sorted(tokens[:split_index]), sorted(
            tokens[:overlap] + tokens[split_index:]
        )
        a, b = (
            prefixes.compute_signatures(side, len(side), min_jaccard)
            for side in (left, right)
        )
        assert any(
            min(len(left) - a[key], len(right) - b[key]) >= overlap
            for key in a.keys() & b.keys()
        )


def test_frequent_tokens_are_not_indexed_individually():
    rare = [1 << TOKEN_BITS | i for i in range(2)]
    frequent = [level << TOKEN_BITS | i**5 for level in (6, 11) for i in range(20)]
    signatures = prefixes.compute_signatures(rare + frequent, 42, Fraction("0.8"))
    assert set(rare) < set(signatures) and not set(frequent) & set(signatures)


def test_deduplicates_pair_at_exact_threshold_without_broadcast(docs, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    rows = [(1, "a b c d e f g h"), (2, "a b c d e f g h i")]
    rows += [(3, "z y x w v u t"), (4, "z y x w v u t s")]
    input_df = docs([*rows, (5, None), (6, None)])
    deduped_df = jaccard.drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert row_multiset(deduped_df) == row_multiset(input_df.filter("doc_id != 2"))


def test_empty_input_returns_no_groups(docs):
    assert jaccard.find_near_duplicate_groups(docs([])).isEmpty()


def test_corpus_results_match_reference_sql(spark, corpus):
    assert_matches_sql(
        queries.near_duplicate_components(spark, corpus),
        NEAR_DUPLICATE_COMPONENTS_SQL,
        corpus,
    )
