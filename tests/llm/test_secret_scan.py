"""All credentials in these tests are fake."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.compare import row_multiset, collect_rows
from tests.llm.corpora import EDGE_CASE_DOCS, ascii_lower
from tillhouse.llm import frames, queries, secret_scan
from tillhouse.llm.secret_rules import FORMAT_RULES, RULES, SecretRule
from tillhouse.llm.trigram_queries import build_trigram_query

# Reference versions of the generic rules: match greedily, then filter by minimum length.
REFERENCE_RULES = (
    RULES[0],
    SecretRule("access", "AKIA[A-Z0-9]+", 18),
    SecretRule("hex", "[0-9a-f]+", 16),
    *FORMAT_RULES,
)

SAMPLES = [
    "Authorization: BEARER " + "x" * 24,
    "ghp_" + "Z" * 36,
    "AIza" + "Q" * 35,
    "eyJ" + "x" * 9 + ".eyJ" + "y" * 9 + "." + "z" * 9,
    "-----BEGIN TEST PRIVATE KEY-----\nxxxx\n-----END TEST PRIVATE KEY-----",
    "xoxb-" + "x" * 12,
    "sk_live_" + "x" * 20,
    "ftp://nobody:made-up@host.example",
    "token=secret: abcdefghijklmnop",
    "﻿😀 API_KEY' : '0123456789abcdef01'﻿",
    "0123456789abcdef " * 4000,
]
TEXT_FRAGMENTS = [
    "Token",
    "passwd",
    "apikey",
    "=",
    " : ",
    '"',
    "AKIA",
    "ABCDEFG",
    "01234567",
    "é😀",
    " ",
    "secret",
]
ROWS = EDGE_CASE_DOCS + [(None, sample) for sample in SAMPLES] + [(7, SAMPLES[1])] * 2
ROWS += [
    (n, "".join(random.Random(n).choices(TEXT_FRAGMENTS, k=n % 40))) for n in range(600)
]


def expected_spans(text: str | None) -> list[tuple[int, int, int, str]]:
    return sorted(
        (match.start(), rule_index, match.end(), rule.kind)
        for rule_index, rule in enumerate(REFERENCE_RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )


def masked(text: str | None) -> str | None:
    secret_offsets = {
        offset
        for start, _, end, _ in expected_spans(text)
        for offset in range(start, end)
    }
    runs = groupby(
        enumerate(text or ""), lambda indexed_char: indexed_char[0] in secret_offsets
    )
    return text and "".join(
        "#" if is_secret else "".join(c for _, c in run) for is_secret, run in runs
    )


def span_multiset(spans_df) -> Counter:
    return Counter(
        (row.doc_id, tuple(map(tuple, row.spans))) for row in spans_df.collect()
    )


@pytest.mark.parametrize("broadcast_bytes", [0, frames.BROADCAST_BYTES])
def test_spans_match_brute_force_scan(docs, scattered, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    expected = Counter((doc_id, tuple(expected_spans(text))) for doc_id, text in ROWS)
    assert {span[3] for _, spans in expected for span in spans} == {
        rule.kind for rule in RULES
    }
    assert span_multiset(secret_scan.find_secrets(docs(ROWS))) == expected


def test_redaction_changes_only_secrets(docs):
    input_df = docs(ROWS).withColumn("n_chars", F.lit(-1))
    redacted_df = secret_scan.redact_secrets(input_df, mask="#")
    assert redacted_df.dtypes == input_df.dtypes
    assert row_multiset(redacted_df) == Counter(
        (
            doc_id,
            masked(text),
            *other_values,
            len(masked(text)) if expected_spans(text) else -1,
        )
        for doc_id, text, *other_values, _ in collect_rows(input_df)
    )


def test_stored_index_determines_candidate_docs(spark, docs, tmp_path):
    input_df = docs([(1, "token=0123456789abcdef"), (2, "token=0123456789abcdef")])
    secret_scan.build_trigram_index(input_df.filter("doc_id = 1")).write.parquet(
        str(tmp_path / "index")
    )
    spans_df = secret_scan.find_secrets(
        input_df, index=spark.read.parquet(str(tmp_path / "index"))
    )
    assert dict(collect_rows(spans_df.select("doc_id", "spans.kind"))) == {
        1: ("assign", "hex"),
        2: ("hex",),
    }


@pytest.mark.parametrize(
    ("pattern", "trigrams"),
    [
        ("AKIA[A-Z0-9]+", {"aki", "kia"}),
        ("ab?cd", {"acd", "abc", "bcd"}),
        (r"abc\d+(xyz|uvw.*)", {"abc", "xyz", "uvw"}),
        ("[0-9a-f]{16}", None),
        ("abc|x", None),
        ("(abc)*", None),
        (r"\p{L}abc", None),
        ("[x[yz]]ab", None),
    ],
)
def test_mandatory_trigrams(pattern, trigrams):
    query = build_trigram_query(pattern)
    assert (query and query.trigrams()) == trigrams


def test_trigram_query_has_no_false_negatives():
    rng, excluded_count = random.Random(10), 0

    def generate_pattern(depth: int) -> str:
        if not depth:
            return rng.choice(
                ["a", "b", "C", "ab", "bCa", "[ab]", "[^a]", ".", "é", r"\b"]
            )
        template = rng.choice(
            [
                "{}{}",
                "{}{}",
                "({}|{})",
                "({})?{}",
                "{}({})+",
                "({}){{2,3}}{}",
                "{}({})*",
            ]
        )
        return template.format(generate_pattern(depth - 1), generate_pattern(depth - 1))

    texts = ["".join(rng.choices("aabbCé ", k=12)) for _ in range(150)]
    for regex in (generate_pattern(rng.randint(1, 3)) for _ in range(600)):
        if query := build_trigram_query(regex):
            for text in texts:
                is_candidate = query.evaluate(ascii_lower(text).__contains__)
                assert is_candidate or not re.search(regex, text), (regex, text)
                excluded_count += not is_candidate
    assert excluded_count > 10_000


def test_redaction_handles_empty_input(docs):
    assert secret_scan.redact_secrets(docs([])).isEmpty()


def test_corpus_spans_match_brute_force_scan(spark, corpus, corpus_texts):
    expected = Counter()
    for doc_id, text in corpus_texts.items():
        spans = expected_spans(text)
        kind_counts = Counter(span[3] for span in spans)
        serialized = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        digest = sha256(serialized.encode()).hexdigest()
        expected[
            doc_id,
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest,
            serialized,
        ] += 1
    assert row_multiset(queries.secret_spans(spark, corpus)) == expected
