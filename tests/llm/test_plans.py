"""Tests for the physical plan properties that determine performance on large corpora."""

from __future__ import annotations

import re

import pytest

from tillhouse.llm import queries, secret_scan
from tillhouse.llm.fingerprints import fingerprint
from tillhouse.llm.frames import read_table


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query", [queries.exact_copies, queries.license_mentions, queries.secret_spans]
)
def test_scans_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, corpus, query
):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", executed_plan(query(spark, corpus))
    )


def test_per_document_transforms_avoid_hash_shuffle(spark, corpus):
    docs = read_table(spark, corpus, "documents")
    for df in (
        queries.byte_token_round_trip(spark, corpus),
        fingerprint(docs),
        secret_scan.redact_secrets(docs),
    ):
        assert "Exchange hash" not in executed_plan(df)


def test_trigram_index_filters_and_prunes_columns_before_shuffle(spark, corpus):
    index_df = secret_scan.build_trigram_index(read_table(spark, corpus, "documents"))
    _, pre_shuffle_plan = executed_plan(index_df.where("trigram = 'aki'")).split(
        "Exchange"
    )
    assert (
        "= aki" in pre_shuffle_plan
        and "struct<doc_id:bigint,text:string>" in pre_shuffle_plan
    )
