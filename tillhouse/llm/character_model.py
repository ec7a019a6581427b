"""A character n-gram language model fitted on an entire corpus."""

from __future__ import annotations

import math
from array import array
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import lengths_to_offsets, strings_to_numpy
from tillhouse.llm.frames import select_texts

NGRAM_ORDER = 4
BOUNDARY = " "
WORD_START = BOUNDARY * (NGRAM_ORDER - 1)

# Weight of the lower-order estimate, as a pseudocount.
_SMOOTHING = 2.0
# Probability of any character in a foreign word. Keeps the scores of unseen candidates comparable.
_UNKNOWN_CHAR_PROBABILITY = 1e-4
_MAX_CACHE_SIZE = 100_000
_CODE_UNIT_BITS = 16


class _NgramCounts:
    """N-gram counts in 16 bytes each, sorted numerically so shared suffixes are contiguous."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(ngrams)
        distinct, starts = np.unique(ngrams[order], return_index=True)
        self._grams = array("Q", distinct.tobytes())
        self._below = array(
            "q", lengths_to_offsets(np.add.reduceat(counts[order], starts)).tobytes()
        )

    def ending_in(self, suffix: str) -> int:
        encoded = suffix.encode("utf-16-le")
        if len(encoded) > 2 * len(suffix):
            return 0
        width = 1 << _CODE_UNIT_BITS * (NGRAM_ORDER - len(suffix))
        min_key = int.from_bytes(encoded, "little") * width
        start = bisect_left(self._grams, min_key)
        return (
            self._below[bisect_left(self._grams, min_key + width, start)]
            - self._below[start]
        )


class CharacterModel:
    """Models the probability of a lowercase letter or word end given the previous three symbols."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        self._grams = _NgramCounts(ngrams, counts)
        self._contexts = _NgramCounts(ngrams << np.uint64(_CODE_UNIT_BITS), counts)
        self._costs: dict[str, float] = {}
        self._shorter = {"": 0.01}

    def cost(self, ngram: str) -> float:
        """Return the negative log probability of the n-gram's last symbol given its context."""
        cost = self._costs.get(ngram)
        if cost is None:
            cost = -math.log(self._chance(ngram) + _UNKNOWN_CHAR_PROBABILITY)
            if len(self._costs) < _MAX_CACHE_SIZE:
                self._costs[ngram] = cost
        return cost

    def _chance(self, ngram: str) -> float:
        backoff_prob = self._shorter.get(ngram[1:])
        if backoff_prob is None:
            backoff_prob = self._chance(ngram[1:])
            if len(self._shorter) < _MAX_CACHE_SIZE:
                self._shorter[ngram[1:]] = backoff_prob
        count = self._grams.ending_in(ngram)
        context_count = self._contexts.ending_in(ngram[:-1])
        return (count + _SMOOTHING * backoff_prob) / (context_count + _SMOOTHING)


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit a model on the character n-grams of every word, without pruning rare ones.

    Unseen n-grams back off to lower orders. An empty corpus makes all letters equally likely.
    """
    counts = (
        select_texts(docs)
        .select("text")
        .mapInArrow(_count_ngrams, "gram bigint, count bigint")
    )
    totals = counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    return CharacterModel(
        totals["gram"].to_numpy().view(np.uint64), totals["count"].to_numpy()
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams per batch, packing four UTF-16 code units into one little-endian integer."""
    boundary = ord(BOUNDARY)
    symbol_lookup = np.array(
        [unit if chr(unit).isalpha() else boundary for unit in range(1 << 16)], "<u2"
    )
    for batch in batches:
        text = BOUNDARY.join(
            [WORD_START, *strings_to_numpy(pc.utf8_lower(batch["text"])), ""]
        )
        symbols = symbol_lookup[np.frombuffer(text.encode("utf-16-le"), "<u2")]
        windows = np.ndarray(
            len(symbols) - NGRAM_ORDER + 1, "<i8", symbols, strides=symbols.strides
        )
        value_counts = pc.value_counts(np.ascontiguousarray(windows))

        ngrams = (
            value_counts.field("values")
            .to_numpy()
            .copy()
            .view("<u2")
            .reshape(-1, NGRAM_ORDER)
        )
        for column in reversed(range(NGRAM_ORDER - 2)):
            ngrams[ngrams[:, column + 1] == boundary, column] = boundary
        in_word = (ngrams[:, -2:] != boundary).any(axis=1)
        counts = value_counts.field("counts").filter(in_word)
        yield pa.record_batch(
            {"gram": ngrams[in_word].view("<i8").ravel(), "count": counts}
        )
