"""Document fingerprints from closed syncmers (Edgar, PeerJ 2021), using only DataFrame operations.

A k-mer is a sequence of k tokens. It is an anchor if its minimum s-mer is in the first or last
position. This depends only on the k-mer, so a passage has the same anchors wherever it occurs,
and any shared passage of 2k - s - 1 tokens contains at least one. Tokens are words, with a
character-level fallback where words are too few or too long to be informative.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, with_columns_no_pushdown
from tillhouse.llm.expressions import let, extract_matches
from tillhouse.llm.frames import select_texts
from tillhouse.operators.lookup import lookup_join

# Matches words, or single characters in East Asian scripts that are written without spaces.
WORD_PATTERN = r"[^\s\u2e80-\u9fff]+|[\u2e80-\u9fff]"
CHARACTER_PATTERN = r"(?s)."

_HASH_BITS = 40
# Added to a character-level anchor's hash to record why its word was split into characters.
_LONG_WORD_FLAG = 1 << _HASH_BITS
_SHORT_TEXT_FLAG = 2 << _HASH_BITS


@dataclass(frozen=True)
class Syncmers:
    """Selects about 2 / (k - s + 1) of all positions as anchors. `token` is the tokenizer regex."""

    k: int = 8
    s: int = 3
    token: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("s must be positive and less than k")

    def anchors(self, text: ColumnOrName) -> Column:
        """Return the `position` (zero-based token index) and `hash` of each anchor, in order.

        A text too short to contain one, including empty or null text, is hashed as a single anchor.
        """
        return self.anchors_among(self.tokens(text))

    def tokens(self, text: ColumnOrName) -> Column:
        return extract_matches(F.coalesce(text, F.lit("")), self.token)

    def anchors_among(self, tokens: Column) -> Column:
        return let(F.transform(tokens, lambda token: F.xxhash64(token)), self._anchors)

    def _anchors(self, token_hashes: Column) -> Column:
        last = self.k - self.s

        def make_anchor(start: Column, *hashes: Column) -> Column:
            truncated_hash = F.shiftrightunsigned(F.xxhash64(*hashes), 64 - _HASH_BITS)
            return F.struct(start.alias("position"), truncated_hash.alias("hash"))

        def find_closed_syncmers(smers: Column) -> Column:
            def anchor_if_closed(min_hash: Column, i: Column) -> Column:
                covering_smers = (
                    smers[i + offset] for offset in (*range(0, last, self.s), last)
                )
                is_closed = (smers[i] == min_hash) | (smers[i + last] == min_hash)
                return F.when(is_closed, make_anchor(i, *covering_smers))

            n_kmers = F.greatest(F.size(smers) - last, F.lit(0))
            minima = F.slice(_window_minima(smers, last + 1), 1, n_kmers)
            return F.array_compact(F.transform(minima, anchor_if_closed))

        fallback = F.array(make_anchor(F.lit(0), token_hashes))
        return let(
            let(_ngram_hashes(token_hashes, self.s), find_closed_syncmers),
            lambda anchors: F.when(F.size(anchors) > 0, anchors).otherwise(fallback),
        )


@dataclass(frozen=True)
class LayeredSyncmers(Syncmers):
    """Word-level syncmers, plus character-level syncmers for long words and short texts.

    The latter apply to words of at least `long_word` characters, such as base64, and to every word
    of a text with fewer than `few_words` words. A word too short for a syncmer is hashed as a
    single anchor. A character-level anchor takes the position of its word.
    """

    spelling: Syncmers = Syncmers(token=CHARACTER_PATTERN)
    long_word: int = 32
    few_words: int = 48

    def anchors_among(self, tokens: Column) -> Column:
        return let(tokens, self._layers)

    def _layers(self, words: Column) -> Column:
        is_short_text = F.size(words) < self.few_words

        def is_long(word: Column) -> Column:
            return F.length(word) >= self.long_word

        def get_char_anchors(word: Column, i: Column) -> Column:
            def build_flagged_anchors(flag: Column) -> Column:
                return F.transform(
                    self.spelling.anchors(word)["hash"],
                    lambda h: F.struct(i.alias("position"), (h + flag).alias("hash")),
                )

            flag = F.when(is_long(word), _LONG_WORD_FLAG).otherwise(_SHORT_TEXT_FLAG)
            return F.when(
                is_short_text | is_long(word), let(flag, build_flagged_anchors)
            )

        char_anchors = F.flatten(F.array_compact(F.transform(words, get_char_anchors)))
        needs_chars = is_short_text | F.exists(words, is_long)
        return let(
            super().anchors_among(words),
            lambda anchors: F.when(
                needs_chars, F.sort_array(F.concat(anchors, char_anchors))
            ).otherwise(anchors),
        )


def _slice_from(values: Column, start: int) -> Column:
    return F.slice(values, start + 1, F.size(values))


def _ngram_hashes(tokens: Column, size: int) -> Column:
    """Hash every n-gram of `size` tokens by zipping the array with shifted copies of itself."""
    hashes = tokens
    for shift in range(1, size):
        hashes = F.zip_with(
            hashes,
            _slice_from(tokens, shift),
            lambda a, b: F.shiftleft(a, 1).bitwiseXOR(b),
        )
    return F.slice(hashes, 1, F.greatest(F.size(tokens) - size + 1, F.lit(0)))


def _window_minima(values: Column, width: int) -> Column:
    """Compute the minimum of each value and the next `width` - 1 values by window doubling."""
    if width == 1:
        return values
    return let(
        _window_minima(values, width - width // 2),
        lambda mins: F.zip_with(
            mins, _slice_from(mins, width // 2), lambda a, b: F.least(a, b)
        ),
    )


def fingerprint(docs: DataFrame, scheme: Syncmers = LayeredSyncmers()) -> DataFrame:
    """Return the `doc_id` and `anchors` of each document."""
    return with_columns_no_pushdown(
        select_texts(docs), anchors=scheme.anchors("text")
    ).drop("text")


def serialize_fingerprint(anchors: Column) -> Column:
    """Serialize anchors as comma-separated `position:hash` pairs for storage or comparison."""
    formatted = F.transform(
        anchors,
        lambda anchor: F.concat_ws(":", anchor["position"], F.hex(anchor["hash"])),
    )
    return F.array_join(formatted, ",")


def likeness(left_anchors: Column, right_anchors: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, from 0 to 1.

    Short-text anchors are excluded when only one of the two texts is short.
    """

    def jaccard(left: Column, right: Column) -> Column:
        return F.size(F.array_intersect(left, right)) / F.size(
            F.array_union(left, right)
        )

    hashes = left_anchors["hash"], right_anchors["hash"]
    left_is_short, right_is_short = (
        F.array_max(side) >= _SHORT_TEXT_FLAG for side in hashes
    )
    comparable = (
        F.filter(side, lambda value: value < _SHORT_TEXT_FLAG) for side in hashes
    )
    return F.when(left_is_short == right_is_short, jaccard(*hashes)).otherwise(
        jaccard(*comparable)
    )


def find_shared_passages(
    pairs: DataFrame, fingerprints: DataFrame, scheme: Syncmers = Syncmers()
) -> DataFrame:
    """Find the passages shared by each document pair (`a`, `b`) using only their fingerprints.

    Returns one row per passage: `a`, `b`, `start_a`, `start_b`, `length` in tokens, and the number
    of `anchors`. A passage is a contiguous run of matching anchors at a constant offset. Repeated
    anchors are matched by occurrence number, which keeps the join linear. Unknown and null ids
    match nothing. Passages span whole tokens; to locate one inside a word, use a scheme with
    `CHARACTER_PATTERN`.
    """
    anchors = fingerprints.select("doc_id", F.inline("anchors"))
    anchors = anchors.filter(F.col("hash") < _LONG_WORD_FLAG).distinct()
    occurrence = F.row_number().over(
        Window.partitionBy("doc_id", "hash").orderBy("position")
    )
    ranked = anchors.select("doc_id", "position", "hash", occurrence.alias("nth"))
    left = (
        pairs.select("a", "b")
        .distinct()
        .join(ranked.toDF("a", "start_a", "hash", "nth"), "a")
    )
    matches = lookup_join(
        left, ranked.toDF("b", "start_b", "hash", "nth"), "b", "hash", "nth"
    )

    window = Window.partitionBy("a", "b", "shift").orderBy("start_a")
    is_gap = F.col("start_a") - F.lag("start_a").over(window) > scheme.k
    with_gaps = matches.withColumn("shift", F.expr("start_b - start_a")).withColumn(
        "apart", is_gap
    )
    chains = with_gaps.withColumn("chain", F.count_if("apart").over(window))
    passages = chains.groupBy("a", "b", "shift", "chain").agg(
        F.min("start_a").alias("start_a"),
        F.min("start_b").alias("start_b"),
        (F.max("start_a") - F.min("start_a") + scheme.k).alias("length"),
        F.count("*").alias("anchors"),
    )
    return passages.drop("shift", "chain")
