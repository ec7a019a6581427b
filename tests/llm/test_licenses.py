from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tests.compare import collect_rows
from tests.llm.corpora import EDGE_CASE_DOCS, ascii_lower, random_text
from tillhouse.llm import queries
from tillhouse.llm.license_templates import KEY_PHRASES, TEMPLATES, Template
from tillhouse.llm.licenses import scan_licenses

(MIT,) = (t.text for t in TEMPLATES if t.label == "mit" and t.likeness < 1)


def split_words(text: str | None) -> list[str]:
    return re.findall("[0-9a-z\x80-\U0010ffff]+", ascii_lower(text))


def find_phrase_matches(text: str | None, templates) -> tuple[tuple[int, str], ...]:
    words = split_words(text)
    phrases = [(split_words(t.text), t.label) for t in templates]
    return tuple(
        (start, label)
        for start in range(len(words))
        for phrase, label in sorted(phrases, key=lambda entry: len(entry[0]))
        if words[start : start + len(phrase)] == phrase
    )


def test_finds_all_phrase_occurrences(docs, scattered):
    rng = random.Random(1)
    templates = (*KEY_PHRASES, Template("echo", "cc cc"), Template("one", "all"))
    parts = [
        "cc",
        "CC-BY",
        "by",
        "general public",
        "License",
        "all\nrights",
        "reserved",
        "ccé",
        "_",
    ]
    rows = EDGE_CASE_DOCS + [
        (n // 2, " ".join(rng.choices(parts, k=n % 30))) for n in range(200)
    ]
    rows += [(None, "cc by"), (500, "cc by " * 3000), (501, "cc by"), (501, "cc by")]
    actual = Counter(
        (
            row.doc_id,
            row.n_words,
            tuple((span.start, span.label) for span in row.spans),
            row.score,
        )
        for row in scan_licenses(docs(rows), templates).collect()
    )
    expected = (
        (doc_id, len(split_words(text)), find_phrase_matches(text, templates))
        for doc_id, text in rows
    )
    assert actual == Counter((*row, float(bool(row[2]))) for row in expected)


def test_matches_edited_notice_as_single_span_and_ignores_fragment(docs):
    padding = random_text(random.Random(2), 20)
    length = len(split_words(MIT))
    edited = (
        MIT.replace("free of ", "at no ")
        .replace("a copy of ", "")
        .replace("any person", "any natural person")
    )
    texts = [
        f"{padding} {edited} {padding}",
        f"{MIT} {MIT}",
        f"{MIT[:70]} {padding}",
        MIT[11:],
    ]
    actual = {
        row.doc_id: row for row in scan_licenses(docs(enumerate(texts))).collect()
    }
    spans = [
        [(span.start, span.end) for span in actual[doc_id].spans] for doc_id in range(4)
    ]
    assert spans == [
        [(20, 18 + length)],
        [(0, length), (length, 2 * length)],
        [],
        [(0, length - 1)],
    ]
    assert actual[0].labels == ["mit"] and 0.8 <= actual[0].score < actual[1].score == 1


def test_each_template_matches_its_own_text(docs):
    for row in scan_licenses(docs(enumerate(t.text for t in TEMPLATES))).collect():
        assert (row.doc_id, 1.0) in {
            (span.template, span.likeness) for span in row.spans
        }


def test_accepts_empty_input_and_rejects_blank_template(docs):
    assert scan_licenses(docs([])).isEmpty()
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(docs([]), [Template("blank", " - ")])


def test_corpus_results_match_brute_force(spark, corpus, corpus_texts):
    actual = collect_rows(queries.license_mentions(spark, corpus))
    assert len(actual) == len(corpus_texts)
    for doc_id, *stats, base_labels, labels, _ in actual:
        matches = find_phrase_matches(corpus_texts[doc_id], KEY_PHRASES)
        starts = [start for start, _ in matches] or [None]
        assert stats == [
            len(split_words(corpus_texts[doc_id])),
            len(matches),
            starts[0],
            starts[-1],
        ]
        assert base_labels == ",".join(sorted({label for _, label in matches}))
        assert labels == ",".join(
            sorted(
                {
                    label
                    for _, label in find_phrase_matches(corpus_texts[doc_id], TEMPLATES)
                }
            )
        )
