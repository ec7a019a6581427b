from __future__ import annotations

import random

import numpy as np
import pytest

from tests.compare import collect_rows
from tests.llm.corpora import EDGE_CASE_DOCS, random_text
from tillhouse.functions.columns import create_literal_df
from tillhouse.llm import quality, queries
from tillhouse.llm.frames import read_table

RATING_COLUMNS = {"doc_id": "bigint", "grade": "int"}
NOISE_BY_GRADE = {1: 0.8, 2: 0.4, 3: 0.12, 5: 0.0}


def generate_graded_text(rng: random.Random, grade: int) -> str:
    """Generate random text in which lower grades have a higher share of corrupted words."""
    words = random_text(rng, 150).split()
    return " ".join(
        f"{word}###" if rng.random() < NOISE_BY_GRADE[grade] else word for word in words
    )


def test_predicts_grades_for_held_out_docs(spark, docs):
    rng = random.Random(6)
    grades = rng.choices(list(NOISE_BY_GRADE), k=500)
    corpus_df = docs(
        (doc_id, generate_graded_text(rng, grade))
        for doc_id, grade in enumerate(grades)
    )
    model = quality.fit_quality_model(
        corpus_df, create_literal_df(spark, enumerate(grades[:400]), RATING_COLUMNS)
    )
    assert model.grades == tuple(NOISE_BY_GRADE) and list(model.thresholds) == sorted(
        model.thresholds
    )

    held_out_df = corpus_df.filter("doc_id >= 400")
    scored_rows = sorted(
        collect_rows(quality.score_quality(held_out_df, model, min_grade=3))
    )
    assert (
        np.mean(
            [abs(predicted - grades[doc_id]) for doc_id, predicted, _, _ in scored_rows]
        )
        < 0.25
    )
    assert (
        np.mean([keep == (grades[doc_id] >= 3) for doc_id, _, _, keep in scored_rows])
        >= 0.97
    )
    strict_rows = sorted(
        collect_rows(quality.score_quality(held_out_df, model, min_grade=4))
    )
    assert all(
        strict[2] <= baseline[2] for strict, baseline in zip(strict_rows, scored_rows)
    )
    filtered_df = quality.filter_by_quality(held_out_df, model, min_grade=3)
    assert filtered_df.columns == corpus_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        row[0] for row in scored_rows if row[3]
    ]


@pytest.mark.parametrize(
    "ratings",
    [
        [],
        [(-4, 3)],
        [(-1, 0), (-4, 1), (-4, 0), (-6, 2), (-7, 1), (None, 2), (-8, None), (77, 1)],
    ],
)
def test_edge_case_docs_and_ratings_produce_valid_probabilities(spark, docs, ratings):
    model = quality.fit_quality_model(
        docs(EDGE_CASE_DOCS), create_literal_df(spark, ratings, RATING_COLUMNS)
    )
    scored_rows = collect_rows(quality.score_quality(docs(EDGE_CASE_DOCS), model, 1))
    assert len(scored_rows) == len(EDGE_CASE_DOCS)
    assert all(
        0 <= grade <= 3 and 0 <= score <= 1 for _, grade, score, _ in scored_rows
    )
    assert quality.score_quality(docs([]), model, 1).isEmpty()


def test_held_out_accuracy_on_the_corpus(spark, corpus):
    scored_df = queries.quality_grades(spark, corpus).filter("held_out")
    labeled_rows = collect_rows(
        scored_df.join(read_table(spark, corpus, "labels"), "doc_id").select(
            "keep", "quality"
        )
    )
    assert np.mean([keep == label for keep, label in labeled_rows]) >= 0.95
