from __future__ import annotations

import random
import re
from base64 import b64encode
from collections import Counter
from functools import reduce

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.compare import collect_rows
from tests.llm.corpora import EDGE_CASE_DOCS, random_text
from tillhouse.functions.columns import create_literal_df
from tillhouse.llm import fingerprints
from tillhouse.llm.fingerprints import Syncmers


def ngram_hash(tokens: list[int]) -> int:
    """Hash an array as Spark does, seeding each element's hash with the previous hash."""
    return reduce(
        lambda seed, token: xxhash.xxh64_intdigest(token.to_bytes(8, "little"), seed),
        tokens,
        42,
    )


def reference_anchors(text: str | None, scheme: Syncmers) -> tuple:
    tokens = re.findall(scheme.token, text or "", re.ASCII)
    token_hashes = [xxhash.xxh64_intdigest(token.encode(), 42) for token in tokens]
    anchors = []
    smers = (
        token_hashes[i : i + scheme.s] for i in range(len(token_hashes) - scheme.s + 1)
    )
    smer_hashes = [
        reduce(lambda acc, x: (acc << 1 ^ x) % 2**64, smer) for smer in smers
    ]
    for i in range(len(token_hashes) - scheme.k + 1):
        window = smer_hashes[i : i + scheme.k - scheme.s + 1]
        if min(window, key=lambda unsigned: unsigned ^ 1 << 63) in (
            window[0],
            window[-1],
        ):
            anchors.append(
                (i, ngram_hash([*window[: -1 : scheme.s], window[-1]]) >> 24)
            )
    return tuple(anchors or [(0, ngram_hash(token_hashes) >> 24)])


@pytest.mark.parametrize(
    "scheme", [Syncmers(), Syncmers(6, 2, fingerprints.CHARACTER_PATTERN)]
)
def test_anchors_match_reference(docs, scheme):
    rows = EDGE_CASE_DOCS + [(n, random_text(random.Random(n), n)) for n in range(40)]
    actual = fingerprints.fingerprint(docs(rows), scheme).collect()
    assert Counter(
        (doc_id, tuple(map(tuple, anchors))) for doc_id, anchors in actual
    ) == Counter((doc_id, reference_anchors(text, scheme)) for doc_id, text in rows)


def test_finds_shared_passages_regardless_of_surrounding_text(spark, docs):
    rng = random.Random(12)
    scheme = Syncmers()
    rows = []
    lengths = [2 * scheme.k - scheme.s - 1] * 30 + [200]
    for n, length in enumerate(lengths):
        passage = random_text(rng, length)
        rows += [
            (n, f"{random_text(rng, 9)} A {passage} A"),
            (100 + n, f"{random_text(rng, 39)} B {passage}"),
        ]
    pairs = [(n, 100 + n) for n in range(len(lengths))] + [
        (0, 100),
        (0, 101),
        (None, 100),
        (0, 999),
    ]
    pairs = create_literal_df(spark, pairs, {"a": "bigint", "b": "bigint"})
    actual = sorted(
        collect_rows(
            fingerprints.find_shared_passages(
                pairs, fingerprints.fingerprint(docs(rows))
            )
        )
    )
    assert [(a, b - a, start_b - start_a) for a, b, start_a, start_b, *_ in actual] == [
        (n, 100, 30) for n in range(len(lengths))
    ]
    assert 190 <= actual[-1][4] <= 200


def test_similarity_approximates_overlap_ratio(spark):
    first, second, third = (random_text(random.Random(n), 2000) for n in range(3))
    cases = [(None, ""), (f"{first} {second}", f"{third} {first}"), (first, second)]
    df = create_literal_df(spark, cases, {"a": "string", "b": "string"})
    scheme = Syncmers()
    scores_df = df.select(
        fingerprints.likeness(scheme.anchors("a"), scheme.anchors("b"))
    )
    assert [score for (score,) in collect_rows(scores_df)] == pytest.approx(
        [1, 1 / 3, 0], abs=0.03
    )


def compute_similarities(docs, pairs: list[tuple[str, str]]) -> list[float]:
    left_df, right_df = (
        fingerprints.fingerprint(docs(enumerate(texts))) for texts in zip(*pairs)
    )
    joined_df = left_df.join(right_df.toDF("doc_id", "others"), "doc_id")
    scores_df = joined_df.select(
        "doc_id", fingerprints.likeness(F.col("anchors"), F.col("others"))
    )
    return [score for _, score in sorted(collect_rows(scores_df))]


def test_similarity_detects_overlap_in_short_texts_and_long_words(docs):
    rng = random.Random(13)
    # These base64 blobs are synthetic test data generated from random bytes.
    first, second, third = (b64encode(rng.randbytes(3000)).decode() for _ in range(3))
    words = random_text(rng, 47)
    pairs = [
        ("rain falls on green hills", "rain falls on a town"),
        (first + second, third + first),
        (
            f"{random_text(rng, 60)} {first}{second}",
            f"{third}{first} {random_text(rng, 60)}",
        ),
        ("rain falls on green hills", "we bake bread every day"),
        (first, second),
        (words, f"{words} more"),
    ]
    short, blob, embedded, unrelated_short, unrelated_blob, appended = (
        compute_similarities(docs, pairs)
    )
    assert [short, blob, embedded] == pytest.approx([1 / 3] * 3, abs=0.03)
    assert unrelated_short == unrelated_blob == 0
    assert appended > 0.85


def test_subword_anchors_match_reference(docs):
    scheme = fingerprints.LayeredSyncmers()

    def compute_layered_anchors(text: str | None) -> tuple:
        words = re.findall(scheme.token, text or "", re.ASCII)
        anchors = list(reference_anchors(text, scheme))
        for i, word in enumerate(words):
            if len(word) >= scheme.long_word or len(words) < scheme.few_words:
                layer_tag = (1 if len(word) >= scheme.long_word else 2) << 40
                anchors += [
                    (i, h + layer_tag)
                    for _, h in reference_anchors(word, scheme.spelling)
                ]
        return tuple(sorted(anchors))

    rows = EDGE_CASE_DOCS + [
        (n, f"{random_text(random.Random(n), n)} {7**n}") for n in range(60)
    ]
    actual = fingerprints.fingerprint(docs(rows)).collect()
    assert Counter(
        (doc_id, tuple(map(tuple, anchors))) for doc_id, anchors in actual
    ) == Counter((doc_id, compute_layered_anchors(text)) for doc_id, text in rows)


def test_empty_input_returns_no_rows(docs):
    assert fingerprints.fingerprint(docs([])).isEmpty()
