"""The insults and their obfuscated variants in these tests are synthetic."""

from __future__ import annotations

import math
import random
import shutil
from itertools import product
from string import ascii_lowercase
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.compare import row_multiset, collect_rows
from tests.llm.corpora import EDGE_CASE_DOCS, frame, random_text
from tillhouse.functions.columns import create_literal_df
from tillhouse.llm import queries, toxicity
from tillhouse.llm.character_model import WORD_START, fit_character_model
from tillhouse.llm.deobfuscation import Deobfuscator, build_lattice
from tillhouse.llm.frames import read_table

LABEL_COLUMNS = {"doc_id": "bigint", "toxic": "int"}
INSULTS = ["idiot", "stupid", "loser", "worthless"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "$tup!d!!": "stupid!!",
    "l o s e r": "loser",
    "i.d.i.o.t.": "idiot.",
    "stuuuupiiid": "stupid",
    "l 0 5 3 r": "loser",
    "w0rthlesssss": "worthless",
    "id-iot": "idiot",
    "l000ser": "loser",
    "stu​pid": "stupid",
}


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(7)
    texts = [
        f"{random_text(rng, 40)} {' '.join(rng.sample(INSULTS, 2 * (n % 8 == 0)))}"
        for n in range(800)
    ]
    texts += [f"{texts[0]} harmless quotation {n}" for n in range(40)]
    labels = [(n, int(n % 8 == 0 or n >= 800)) for n in range(840)]
    return frame(spark, enumerate(texts)), create_literal_df(
        spark, labels, LABEL_COLUMNS
    )


@pytest.fixture(scope="module")
def model(training):
    return toxicity.fit_toxicity_model(*training)


def test_restores_obfuscated_text_and_preserves_plain_text(docs, model):
    plain_text = "Call 555-0100 at 10.30, or write to ba@ce.example! Nape  riso."
    restored_df = toxicity.restore_texts(
        docs(enumerate([*OBFUSCATIONS, plain_text])), model
    )
    assert [text for _, text in sorted(collect_rows(restored_df))] == [
        *OBFUSCATIONS.values(),
        plain_text,
    ]


def test_drops_long_doc_with_single_obfuscated_insult(docs, model):
    filler = random_text(random.Random(8), 5000)
    input_df = docs(
        [
            *((n, f"{filler} {insult}") for n, insult in enumerate(OBFUSCATIONS)),
            (99, filler),
            *EDGE_CASE_DOCS,
        ]
    )
    filtered_df = toxicity.drop_toxic(input_df, model)
    assert filtered_df.columns == input_df.columns
    assert row_multiset(filtered_df) == row_multiset(
        input_df.filter("doc_id IS NULL OR doc_id NOT BETWEEN 0 AND 98")
    )


def test_score_counts_every_occurrence_of_term_also_seen_in_clean_docs(spark, docs):
    rng = random.Random(10)
    suffixes = [
        "loser loser idiot" if n % 8 == 0 else "loser" * (n % 100 == 1)
        for n in range(800)
    ]
    texts = [f"{random_text(rng, 40)} {suffix}" for suffix in suffixes]
    labels_df = create_literal_df(
        spark, [(n, int(n % 8 == 0)) for n in range(800)], LABEL_COLUMNS
    )
    fitted_model = toxicity.fit_toxicity_model(docs(enumerate(texts)), labels_df)

    def generate_long_text(interval: int, insult: str) -> str:
        return " ".join(
            f"{random_text(rng, interval - 1)} {insult}"
            for _ in range(200_000 // interval)
        )

    cases = [(40, "loser"), (200_000, ",".join(["loser"] * 5000)), (4000, "loser")]
    frequent_score, unspaced_score, rare_score = fitted_model.score(
        pa.array([generate_long_text(*case) for case in cases])
    )
    assert min(frequent_score, unspaced_score) > 0.99
    assert rare_score < toxicity.THRESHOLD


def test_benign_words_in_toxic_near_duplicates_score_below_threshold(model):
    assert model.score(pa.array(["harmless quotation"]))[0] < toxicity.THRESHOLD


def test_viterbi_finds_minimum_cost_path(training):
    char_model = fit_character_model(training[0])
    rng = random.Random(9)

    def compute_path_cost(path) -> float:
        words = [
            f"{WORD_START}{word} " for word in "".join(step[1] for step in path).split()
        ]
        ngrams = (word[i : i + 4] for word in words for i in range(len(word) - 3))
        return sum(map(char_model.cost, ngrams)) + sum(step[2] for step in path)

    for _ in range(150):
        segment = "".join(rng.choices("ilo10$ .ssd", k=rng.randint(1, 7)))
        paths = [
            (compute_path_cost(path), "".join(step[0] for step in path))
            for path in product(*build_lattice(segment))
        ]
        min_cost = min(paths)[0]
        assert Deobfuscator(char_model).decode(segment) in {
            text for path_cost, text in paths if path_cost < min_cost + 1e-9
        }


def test_character_model_counts_every_word_occurrence(docs):
    char_model = fit_character_model(
        docs([(1, "Ab, ab " * 3000), (2, "ac 7 " * 2000), (3, None)])
    )
    assert math.exp(-char_model.cost("  ab")) == pytest.approx(0.75, abs=0.001)
    assert math.exp(-char_model.cost(" ac ")) == pytest.approx(1, abs=0.001)


def test_character_model_retains_ngram_counts_for_rare_scripts(docs):
    latin_text = " ".join(map("".join, product(ascii_lowercase, repeat=4)))
    char_model = fit_character_model(
        docs([(1, latin_text), (2, latin_text), (3, "жук 한국말")])
    )

    probability = 0.01
    symbol_count = 2 * 5 * 26**4 + 8
    for context_total in (symbol_count, 1, 1, 1):
        probability = (1 + 2 * probability) / (context_total + 2)
    for ngram in (" жук", " 한국말"):
        assert math.exp(-char_model.cost(ngram)) == pytest.approx(probability + 1e-4)
    for unseen_ngram in (" жуж", " жу\U00020000"):
        assert math.exp(-char_model.cost(unseen_ngram)) < 0.001


@pytest.mark.parametrize("rows", [[], EDGE_CASE_DOCS], ids=["empty", "odd"])
def test_edge_case_docs_and_labels_produce_valid_probabilities(spark, docs, rows):
    labels = [
        (-1, 1),
        (-2, 0),
        (-4, None),
        (None, 1),
        (-6, 1),
        (-6, 0),
        (-7, 0),
        (-8, 0),
    ]
    fitted_model = toxicity.fit_toxicity_model(
        docs(rows), create_literal_df(spark, labels, LABEL_COLUMNS)
    )
    scores = [
        score
        for _, score in collect_rows(toxicity.score_toxicity(docs(rows), fitted_model))
    ]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)


def test_held_out_accuracy_on_the_corpus(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    scored_df = queries.toxicity_scores(spark, corpus_dir).filter("held_out")
    labeled_rows = scored_df.join(
        read_table(spark, corpus_dir, "labels"), "doc_id"
    ).collect()
    # Exclude low-quality documents from the AUC: some are labeled toxic but have no abusive words left.
    label_score_pairs = [
        (bool(row.toxic), row.score) for row in labeled_rows if row.quality
    ]
    assert brute_force.area_under_roc(label_score_pairs) >= 0.98
    assert sum(row.predicted != row.toxic for row in labeled_rows) <= 0.01 * len(
        labeled_rows
    )


def test_held_out_labels_do_not_leak_into_scores(spark, data_dir, tmp_path):
    shutil.copy(data_dir / "sf0.001/documents.parquet", tmp_path)
    labels = pq.read_table(data_dir / "sf0.001/labels.parquet").to_pylist()
    for row in labels:
        row["toxic"] ^= crc32(str(row["doc_id"]).encode()) % 4 == 2
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    original_df, flipped_df = (
        queries.toxicity_scores(spark, str(path))
        for path in (data_dir / "sf0.001", tmp_path)
    )
    scores = [
        dict(collect_rows(df.select("doc_id", "score")))
        for df in (original_df, flipped_df)
    ]
    assert scores[0] == pytest.approx(scores[1])
