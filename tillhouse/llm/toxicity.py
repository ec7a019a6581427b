"""Toxicity scoring of deobfuscated text.

A toxic text is modelled as a mixture of ordinary text and abusive words. Those words are detected
by cues (whole words or prefixes) learned from labels; there is no built-in word list. A cue that
never occurs in clean text is enough to flag a text. One that occasionally occurs in clean text must
appear more often than expected for the text's length.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    EncodedWords,
    gather_and_concat,
    list_lengths,
    to_list_array,
    releasing_memory,
    list_parent_indices,
    mix_hashes,
)
from tillhouse.llm.character_model import fit_character_model
from tillhouse.llm.deobfuscation import Deobfuscator
from tillhouse.llm.frames import (
    broadcast_model,
    sample_labelled_docs,
    select_texts,
    wrap_original_rows,
)
from tillhouse.llm.shingles import shingle_tokens
from tillhouse.storage.scratch import materialize

THRESHOLD = 0.3
STEM_LENGTHS = (4, 5, 6, 7)

_NUM_MINHASHES = 9
# Priors: about this many cues are toxic, and their toxic share follows Beta(3, 0.5).
_EXPECTED_CUES = 20
_SHARE_PRIOR = (3.0, 0.5)
_MIN_CUE_CONFIDENCE = 0.05
# Possible values for the mean number of abusive words in a toxic text.
_INTENSITY_LEVELS = 2.0 ** np.arange(9)


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier that assigns each word to its first matching entry in `cues`.

    A cue's strength is its share of all abusive words divided by its rate in clean text.
    `dose_odds` holds the prior odds of a text being toxic at each intensity level.
    """

    restorer: Deobfuscator
    cues: pa.Array
    strengths: np.ndarray
    dose_odds: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        features = _find_cue_mentions(self.restorer.restore_all(texts), self.cues)
        log_odds = np.log(self.dose_odds) + _log_likelihood_ratios(
            features, self.strengths
        )
        return 0.5 + 0.5 * np.tanh(np.logaddexp.reduce(log_odds, axis=1) / 2)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 10_000,
    max_cues: int = 20_000,
) -> ToxicityModel:
    """Fit the character model on all `docs`, and learn cues from `labels` (`doc_id`, `toxic`).

    Labels are taken from a sample of at most `max_rows` documents, and the model has at most
    `max_cues` cues. Without toxic examples it has none, and no text reaches the threshold.
    """
    restorer = Deobfuscator(fit_character_model(docs))
    restorer_broadcast = broadcast_model(docs.sparkSession, restorer)
    examples = materialize(
        sample_labelled_docs(docs, labels, "toxic", max_rows).mapInArrow(
            lambda batches: (
                _build_examples(batch, restorer_broadcast.value) for batch in batches
            ),
            "doc_id bigint, toxic boolean, text string, minhashes array<bigint>, "
            "cues array<struct<cue: string, words: bigint>>",
        )
    )
    restorer_broadcast.destroy()
    examples = examples.join(
        F.broadcast(materialize(_downweight_near_duplicates(examples))), "doc_id"
    )
    cues, confidences = _select_candidate_cues(examples, max_cues)

    def extract_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        features = _find_cue_mentions(batch["text"], cues)
        return features.append_column("toxic", batch["toxic"]).append_column(
            "weight", batch["weight"]
        )

    features = examples.select("text", "toxic", "weight").mapInArrow(
        lambda batches: map(extract_features, batches),
        "length bigint, mentions array<int>, toxic boolean, weight double",
    )
    return ToxicityModel(
        restorer, cues, *_fit_parameters(features.toArrow(), confidences)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and a `score` from 0 to 1. An empty text scores the base rate."""
    return select_texts(docs).select(
        "doc_id", _toxicity_score(docs, model).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return (
        wrap_original_rows(docs)
        .filter(_toxicity_score(docs, model) < threshold)
        .select("original.*")
    )


def restore_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and deobfuscated `text`, as scored, for reviewing rejections."""
    restorer_broadcast = broadcast_model(docs.sparkSession, model.restorer)

    @F.arrow_udf("string")
    def deobfuscate(texts: pa.Array) -> pa.Array:
        return restorer_broadcast.value.restore_all(texts)

    return select_texts(docs).withColumn("text", deobfuscate("text"))


def _toxicity_score(docs: DataFrame, model: ToxicityModel) -> Column:
    model_broadcast = broadcast_model(docs.sparkSession, model)

    @F.arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model_broadcast.value.score(texts))

    return predict_toxicity("text")


def _extract_cues(texts: pa.Array) -> pa.Table:
    """Return `row`, `word`, `place` and `cue` for each run of letters and its `*`-suffixed stems."""
    word_lists = pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\pL\pM]+")
    words = pa.table(
        {
            "row": list_parent_indices(list_lengths(word_lists)),
            "word": word_lists.flatten(),
        }
    )
    words = words.append_column(
        "place", pa.array(np.arange(len(words), dtype=np.int32))
    )
    lengths = pc.utf8_length(words["word"])
    nonempty_words = words.filter(pc.greater(lengths, 0))
    tables = [nonempty_words.append_column("cue", nonempty_words["word"])]
    for length in STEM_LENGTHS:
        long_words = words.filter(pc.greater_equal(lengths, length))
        stems = pc.utf8_replace_slice(long_words["word"], length, 1 << 31, "*")
        tables.append(long_words.append_column("cue", stems))
    return pa.concat_tables(tables)


@releasing_memory
def _find_cue_mentions(texts: pa.Array, cues: pa.Array) -> pa.RecordBatch:
    """Return each text's `length` in words and `mentions`, the cue index of every matching word."""
    chunks = EncodedWords.between_spaces(texts)
    matches = _extract_cues(chunks.distinct)
    matches = matches.append_column(
        "entry", pc.index_in(matches["cue"], cues)
    ).drop_null()
    best_matches = matches.group_by(["row", "place"], use_threads=False).aggregate(
        [("entry", "min")]
    )
    best_matches = best_matches.sort_by("row").combine_chunks()

    match_counts = np.bincount(
        best_matches["row"].to_numpy(), minlength=len(chunks.distinct)
    )
    cue_ids = to_list_array(best_matches["entry_min"].to_numpy(), match_counts)
    mentions = gather_and_concat(cue_ids, chunks.codes, chunks.per_row)
    return pa.record_batch({"length": chunks.per_row, "mentions": mentions})


def _log_likelihood_ratios(
    features: pa.RecordBatch | pa.Table, strengths: np.ndarray
) -> np.ndarray:
    """Return the toxic-to-clean log-likelihood ratio for each text and intensity level."""
    rows = list_parent_indices(list_lengths(features["mentions"]))
    cue_ids = pc.list_flatten(features["mentions"])
    rate_ratios = strengths[cue_ids.to_numpy()] / features["length"].to_numpy()[rows]
    log_ratios = [
        np.bincount(rows, np.log1p(level * rate_ratios), len(features)) - level
        for level in _INTENSITY_LEVELS
    ]
    return np.column_stack(log_ratios)


@releasing_memory
def _build_examples(batch: pa.RecordBatch, restorer: Deobfuscator) -> pa.RecordBatch:
    """Build examples with deobfuscated text, MinHash signatures and distinct word counts per cue."""
    deobfuscated = restorer.restore_all(batch["text"])
    grouped_cues = _extract_cues(deobfuscated).group_by(
        ["row", "cue"], use_threads=False
    )
    cue_counts = grouped_cues.aggregate([("word", "count_distinct")]).sort_by("row")
    fields = [
        cue_counts[name].combine_chunks() for name in ("cue", "word_count_distinct")
    ]
    cues_per_row = np.bincount(cue_counts["row"].to_numpy(), minlength=len(batch))

    tokens, sizes = shingle_tokens(batch["text"], 3)
    hashes = tokens.view(np.uint64)
    rows = list_parent_indices(sizes)
    minhashes = np.full((_NUM_MINHASHES, len(batch)), np.iinfo(np.int64).max)
    for minima in minhashes:
        hashes = mix_hashes(hashes)
        np.minimum.at(minima, rows, hashes.view(np.int64))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "toxic": pc.greater(batch["label"], 0),
            "text": deobfuscated,
            "minhashes": to_list_array(
                minhashes.T.ravel(), np.full(len(batch), _NUM_MINHASHES)
            ),
            "cues": to_list_array(
                pa.StructArray.from_arrays(fields, ["cue", "words"]), cues_per_row
            ),
        }
    )


def _downweight_near_duplicates(examples: DataFrame) -> DataFrame:
    """Weight examples by inverse near-duplicate count so shared words are not mistaken for cues."""
    hashes = examples.select("doc_id", F.posexplode("minhashes")).distinct()
    collision_counts = hashes.withColumn(
        "alike", F.count("*").over(Window.partitionBy("pos", "col"))
    )
    return collision_counts.groupBy("doc_id").agg(
        (1 / F.median("alike")).alias("weight")
    )


def _select_candidate_cues(
    examples: DataFrame, limit: int
) -> tuple[pa.Array, np.ndarray]:
    """Return cues associated with toxicity, most significant first, and their posterior confidence."""
    occurrences = examples.selectExpr("toxic", "weight", "inline(cues)")
    # Words that share a stem are weaker evidence within one text than across separate texts.
    occurrences = occurrences.withColumn(
        "evidence", F.expr("weight * pow(words, 0.75)")
    )
    cue_stats = materialize(
        occurrences.groupBy("cue").agg(
            F.expr("sum(if(toxic, weight, 0)) AS toxic_texts"),
            F.expr("sum(if(toxic, evidence, 0)) AS in_toxic"),
            F.expr("sum(if(toxic, 0, evidence)) AS in_clean"),
        )
    )
    num_cues, toxic_share = cue_stats.selectExpr(
        "count(*)",
        "coalesce((sum(in_toxic) + 1) / (sum(in_toxic + in_clean) + 2), 0.5)",
    ).first()
    candidates = cue_stats.filter(
        f"toxic_texts >= 2 AND in_toxic > {4 * toxic_share / (1 - toxic_share)} * in_clean"
    )
    top_candidates = (
        candidates.orderBy(F.desc("in_toxic"), "cue").limit(limit).collect()
    )

    def log_beta(alpha: float, beta: float) -> float:
        return math.lgamma(alpha) + math.lgamma(beta) - math.lgamma(alpha + beta)

    def log_odds(toxic_count: float, clean_count: float) -> float:
        alpha, beta = _SHARE_PRIOR
        cue_loglik = log_beta(alpha + toxic_count, beta + clean_count) - log_beta(
            alpha, beta
        )
        null_loglik = toxic_count * math.log(toxic_share) + clean_count * math.log1p(
            -toxic_share
        )
        return round(cue_loglik - null_loglik + math.log(_EXPECTED_CUES / num_cues), 6)

    ranked = sorted(
        (-log_odds(row.in_toxic, row.in_clean), row.cue) for row in top_candidates
    )
    posteriors = 0.5 - 0.5 * np.tanh([neg_log_odds / 2 for neg_log_odds, _ in ranked])
    confidences = posteriors[posteriors >= _MIN_CUE_CONFIDENCE]
    return (
        pa.array([cue for _, cue in ranked[: len(confidences)]], pa.string()),
        confidences,
    )


def _fit_parameters(
    features: pa.Table, confidences: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate cue strengths from mention counts, and intensity odds by expectation-maximisation."""
    weights = features["weight"].to_numpy()
    lengths = features["length"].to_numpy()
    toxic_weights = weights * features["toxic"].to_numpy()
    clean_weights = weights - toxic_weights
    rows = list_parent_indices(list_lengths(features["mentions"]))
    cue_ids = pc.list_flatten(features["mentions"])
    toxic_counts, clean_counts = (
        np.bincount(cue_ids, w[rows], len(confidences))
        for w in (toxic_weights, clean_weights)
    )

    # The more often a cue occurs only in toxic texts, the more likely its clean rate is zero.
    clean_rates = (clean_counts + np.exp(-((toxic_counts / 10) ** 2)) + 0.003) / (
        clean_weights @ lengths + 1
    )
    abusive_counts = confidences * np.maximum(
        toxic_counts - clean_rates * (toxic_weights @ lengths), 0
    )
    strengths = abusive_counts / (abusive_counts.sum() + 1) / clean_rates

    ratios = _log_likelihood_ratios(features, strengths)
    ratios = np.exp(ratios - ratios.max(axis=1, keepdims=True))
    level_counts = np.ones(len(_INTENSITY_LEVELS))
    for _ in range(50):
        level_counts = level_counts * (
            toxic_weights / (ratios @ level_counts) @ ratios
        ) + 1 / len(_INTENSITY_LEVELS)
    return strengths, level_counts / (clean_weights.sum() + 1)
