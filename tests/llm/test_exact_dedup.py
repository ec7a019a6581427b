from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from tests.compare import assert_matches_sql, row_multiset, collect_rows
from tests.llm.corpora import EDGE_CASE_DOCS, ascii_lower
from tillhouse.llm import exact_dedup, queries
from tillhouse.llm.statements import EXACT_DUPLICATES_SQL

ROWS = EDGE_CASE_DOCS + [
    (n, "Hot" if n % 3 == 0 else f"text {n // 4}") for n in range(300)
]
ROWS.append((297, "HOT"))


def expected_groups() -> dict[str, tuple[int | None, int]]:
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[ascii_lower(text)].append(doc_id)
    return {
        text: (max(set(ids) - {None}, default=None), len(ids))
        for text, ids in groups.items()
    }


@pytest.mark.parametrize("hot_share", [0.0005, 0.1, 0.9])
def test_results_are_independent_of_hot_key_threshold(docs, scattered, hot_share):
    expected, groups = Counter(), expected_groups()
    for doc_id, text in ((doc_id, ascii_lower(text)) for doc_id, text in ROWS):
        expected[
            doc_id,
            *groups[text],
            doc_id == groups[text][0],
            sha256(text.encode()).hexdigest(),
        ] += 1
    assert (
        row_multiset(exact_dedup.find_duplicate_groups(docs(ROWS), hot_share))
        == expected
    )

    deduped_df = exact_dedup.drop_exact_duplicates(docs(ROWS), hot_share)
    actual = Counter(
        (ascii_lower(text), doc_id) for doc_id, text, *_ in collect_rows(deduped_df)
    )
    assert actual == Counter((text, doc_id) for text, (doc_id, _) in groups.items())
    assert deduped_df.columns == docs(ROWS).columns


def test_selects_exactly_the_hot_digests_for_broadcast(spark):
    digest = (
        "string(CASE WHEN id % 3 = 0 THEN -1 WHEN id > 8000 THEN -2 ELSE id DIV 9 END)"
    )
    df = spark.range(9000, numPartitions=7).selectExpr(
        "id AS doc_id", f"{digest} AS digest"
    )
    hot_digests_df = exact_dedup.aggregate_hot_digests(df, 0.05)
    assert sorted(collect_rows(hot_digests_df)) == [
        ("-1", 8997, 3000),
        ("-2", 8999, 666),
    ]


def test_empty_input_returns_no_rows(docs):
    assert exact_dedup.find_duplicate_groups(docs([])).isEmpty()
    assert exact_dedup.drop_exact_duplicates(docs([])).isEmpty()


def test_corpus_results_match_reference_sql(spark, corpus):
    assert_matches_sql(
        queries.exact_copies(spark, corpus), EXACT_DUPLICATES_SQL, corpus
    )
