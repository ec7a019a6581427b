"""Byte-level byte-pair encoding (BPE) and decoding, with merges done by Spark's array functions.

Each task splits its texts into words and dictionary-encodes them. Each distinct word is tokenized
once, by folding over its bytes with a literal rank map, and the results are reassembled by
dictionary code. No shuffle is needed. The token ids match tiktoken's without special tokens.
"""

from __future__ import annotations

import json
from base64 import b64decode, b64encode
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    to_binary_array,
    to_utf8_buffer,
    list_lengths,
    to_list_array,
    lengths_to_offsets,
    strings_to_numpy,
)
from tillhouse.llm.expressions import let, extract_matches
from tillhouse.llm.frames import select_texts

# The pre-tokenization pattern used to train the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# During merging, each part of a word is packed into one integer. From high bits to low: the rank of
# its merge with the next part, its byte position, and its token id. The minimum is the next merge.
_ID_BITS, _RANK_SHIFT = 24, 32
_ID_MASK = (1 << _ID_BITS) - 1
_POSITION_MASK = (1 << _RANK_SHIFT) - 1 - _ID_MASK
_NO_MERGE = 1 << 62
_LONG_WORD_THRESHOLD = 200
_NUM_BUCKETS = 32_749


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of each token id, in the order the merges were learned."""

    pieces: Sequence[bytes]
    pattern: str = SPLIT_PATTERN

    @staticmethod
    def read(path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a rank file with one base64-encoded piece and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        by_rank = {int(rank): b64decode(piece) for piece, rank in lines}
        return Vocabulary(
            [by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)], pattern
        )


@dataclass(frozen=True)
class _Alphabet:
    """Lookup tables for byte ids, byte pairs that occur in any piece, and byte-pair merge ranks."""

    ids: np.ndarray
    joinable: np.ndarray
    priorities: np.ndarray

    @staticmethod
    def of(pieces: Sequence[bytes]) -> _Alphabet:
        joinable = np.zeros((256, 256), bool)
        priorities = np.full((256, 256), _NO_MERGE)
        for byte_pair in {pair for piece in pieces for pair in pairwise(piece)}:
            joinable[byte_pair] = True
        for rank, piece in enumerate(pieces):
            if len(piece) == 2:
                priorities[tuple(piece)] = rank << _RANK_SHIFT
        ids = np.array([pieces.index(bytes([byte])) for byte in range(256)])
        return _Alphabet(ids, joinable, priorities)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    docs_per_task: int = 40_000,
    remembered_words: int = 1_200_000,
) -> DataFrame:
    """Tokenize each document, returning `doc_id` and token `ids`. Empty text yields no tokens.

    `id_bytes` holds the same ids as little-endian 32-bit integers, the format trainers read.

    Small partitions are coalesced up to `docs_per_task`, while keeping all cores busy, because a
    larger task sees fewer new words per text. A task resets its word cache once it holds more than
    `remembered_words` entries, which bounds memory use. Neither setting affects the output.
    """
    alphabet = _Alphabet.of(vocabulary.pieces)
    n_tasks = max(
        docs.sparkSession.sparkContext.defaultParallelism, docs.count() // docs_per_task
    )
    words = extract_matches("text", f"(?U){vocabulary.pattern}").alias("words")
    pretokenized = select_texts(docs).coalesce(n_tasks).select("doc_id", words)
    blocks = pretokenized.mapInArrow(
        lambda batches: _dictionary_encode(batches, alphabet, remembered_words),
        "doc_ids array<bigint>, lengths array<int>, numbers binary, known int, "
        "new_words array<array<bigint>>",
    )
    new_ids = let(
        _rank_map(vocabulary.pieces),
        lambda ranks: F.transform("new_words", lambda word: _word_ids(word, ranks)),
    )
    merged = blocks.withColumn("new_ids", new_ids).drop("new_words")
    return merged.mapInArrow(
        _dictionary_decode, "doc_id bigint, ids array<int>, id_bytes binary"
    )


def decode(ids: Column, pieces: Sequence[bytes]) -> Column:
    """Decode an array of token ids to bytes. A null array yields null; an unknown id is an error.

    A piece may end mid-character. This is safe because Spark concatenates strings byte by byte.
    """
    encoded = [b64encode(piece).decode() for piece in pieces]
    lookup = _literal(encoded, "array<binary>").cast("array<string>")
    return F.array_join(F.transform(ids, lambda token_id: lookup[token_id]), "").cast(
        "binary"
    )


def _literal(value: list, sql_type: str) -> Column:
    """Build a large literal as a single plan node. The optimizer constant-folds the parsing."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), sql_type)


def _rank_map(pieces: Sequence[bytes]) -> Column:
    """Build a lookup from each mergeable pair of token ids to its bit-shifted rank.

    Pairs are hashed into many small maps because Spark's map lookup is a linear scan.
    """
    ranks = {piece: rank for rank, piece in enumerate(pieces)}
    buckets: list[dict[int, int]] = [{} for _ in range(_NUM_BUCKETS)]
    for piece, rank in ranks.items():
        for left, right in ((piece[:i], piece[i:]) for i in range(1, len(piece))):
            if left in ranks and right in ranks:
                pair = ranks[left] << _ID_BITS | ranks[right]
                buckets[pair % _NUM_BUCKETS][pair] = rank << _RANK_SHIFT
    return _literal(buckets, "array<map<string, bigint>>").cast(
        "array<map<bigint, bigint>>"
    )


def _merge_priority(left: Column, right: Column, ranks: Column) -> Column:
    pair = F.shiftleft(left, _ID_BITS).bitwiseOR(right)
    return F.coalesce(
        let(pair, lambda key: ranks[key % _NUM_BUCKETS][key]), F.lit(_NO_MERGE)
    )


def _if_else(condition: Column, value: Column, otherwise: Column) -> Column:
    """Call SQL `if`, which is much cheaper than `when` inside a lambda."""
    return F.call_function("if", condition, value, otherwise)


def _word_ids(word: Column, ranks: Column) -> Column:
    """Merge a word's lowest-ranked adjacent pairs, leftmost first, until no merge applies."""
    is_short = F.size(word) <= _LONG_WORD_THRESHOLD
    by_rank = _merge_by_rank(_extract_ids(word), ranks)
    return F.when(is_short, _merge_one_at_a_time(word, ranks)).otherwise(by_rank)


def _extract_ids(parts: Column) -> Column:
    return F.transform(parts, lambda part: part.bitwiseAND(_ID_MASK))


def _merge_one_at_a_time(word: Column, ranks: Column) -> Column:
    """Apply one merge per step, looking up only the two adjacent ranks that change."""

    def merge(parts: Column, min_part: Column) -> Column:
        merged_id = F.shiftright(min_part, _RANK_SHIFT)

        def splice(prev_index: Column) -> Column:
            left_rank = _merge_priority(
                parts[prev_index].bitwiseAND(_ID_MASK), merged_id, ranks
            )
            rank = _merge_priority(
                merged_id, parts[prev_index + 3].bitwiseAND(_ID_MASK), ranks
            )
            updated = F.array(
                left_rank.bitwiseOR(
                    parts[prev_index].bitwiseAND(_POSITION_MASK | _ID_MASK)
                ),
                rank.bitwiseOR(min_part.bitwiseAND(_POSITION_MASK)).bitwiseOR(
                    merged_id
                ),
            )
            suffix = F.slice(parts, prev_index + 4, _LONG_WORD_THRESHOLD)
            return F.flatten(F.array(F.slice(parts, 1, prev_index), updated, suffix))

        # Avoid `array_position`: inside a lambda it exits via an exception, which is slower.
        indices = F.transform(
            parts, lambda part, i: _if_else(part == min_part, i, F.lit(None))
        )
        return _if_else(
            min_part < _NO_MERGE, let(F.array_min(indices) - 1, splice), parts
        )

    sentinel = _NO_MERGE | _ID_MASK
    return F.aggregate(
        word,
        F.flatten(F.array(F.lit([sentinel]), word, F.lit([sentinel]))),
        lambda parts, _: let(
            F.array_min(parts), lambda min_part: merge(parts, min_part)
        ),
        lambda parts: _extract_ids(F.array_remove(parts, sentinel)),
    )


def _merge_by_rank(word: Column, ranks: Column) -> Column:
    """Merge all non-overlapping pairs of one rank per step, so vocabulary size bounds the steps.

    A learned merge never enables a lower-ranked one, so the ids match merging one pair at a time.
    """

    def merge(ids: Column, pair_ranks: Column, min_rank: Column) -> Column:
        flags = F.transform(
            pair_ranks, lambda rank: F.when(rank == min_rank, "1").otherwise("0")
        )
        starts = F.split(
            F.replace(F.array_join(flags, ""), F.lit("11"), F.lit("10")), ""
        )

        def apply_merges(start_flags: Column) -> Column:
            def merge_token(token_id: Column, i: Column) -> Column:
                is_consumed = F.get(start_flags, i - 1).eqNullSafe("1")
                merged_id = F.shiftright(min_rank, _RANK_SHIFT)
                return F.when(start_flags[i] == "1", merged_id).when(
                    ~is_consumed, token_id
                )

            return F.array_compact(F.transform(ids, merge_token))

        return make_state(
            F.when(min_rank < _NO_MERGE, let(starts, apply_merges)).otherwise(ids),
            min_rank,
        )

    def make_state(ids: Column, min_rank: Column) -> Column:
        return F.struct(ids.alias("ids"), (min_rank < _NO_MERGE).alias("open"))

    def step(state: Column, _: Column) -> Column:
        ids = state["ids"]
        next_state = let(
            F.transform(
                ids, lambda left, i: _merge_priority(left, F.get(ids, i + 1), ranks)
            ),
            lambda pair_ranks: let(
                F.array_min(pair_ranks),
                lambda min_rank: merge(ids, pair_ranks, min_rank),
            ),
        )
        return F.when(state["open"], next_state).otherwise(state)

    return F.aggregate(
        word, make_state(word, F.lit(0)), step, lambda state: state["ids"]
    )


def _dictionary_encode(
    batches: Iterator[pa.RecordBatch], alphabet: _Alphabet, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per batch: its texts as dictionary codes, plus the words new to this task."""
    word_to_code: dict[bytes, int] = defaultdict(count().__next__)
    for batch in batches:
        if len(word_to_code) > limit:
            word_to_code = defaultdict(count().__next__)
        n_cached = len(word_to_code)
        words = batch["words"].flatten().dictionary_encode()
        parts = _split_at_merge_boundaries(words.dictionary, alphabet.joinable)
        codes = np.fromiter(
            map(word_to_code.__getitem__, strings_to_numpy(parts.values)), np.int32
        )
        codes_by_word = to_list_array(codes, list_lengths(parts))
        texts = _concat_words(
            codes_by_word, words.indices.to_numpy(), list_lengths(batch["words"])
        )
        # Codes are assigned sequentially, so a word is new wherever the running maximum increases.
        is_new = np.diff(np.maximum.accumulate(np.append(n_cached - 1, codes))) > 0
        new_words = _init_byte_parts(parts.values.filter(is_new), alphabet)
        yield pa.record_batch(
            {
                "doc_ids": to_list_array(batch["doc_id"], [len(batch)]),
                "lengths": to_list_array(list_lengths(texts), [len(batch)]),
                "numbers": [texts.values.to_numpy().tobytes()],
                "known": pa.array([n_cached], pa.int32()),
                "new_words": to_list_array(new_words, [len(new_words)]),
            }
        )


def _split_at_merge_boundaries(words: pa.Array, joinable: np.ndarray) -> pa.ListArray:
    """Split words between bytes that are never adjacent in a piece, as no merge can span them."""
    data, offsets = to_utf8_buffer(words)
    is_split = np.ones(len(data) + 1, bool)
    is_split[1:-1] = ~joinable[data[:-1], data[1:]]
    is_split[offsets] = True
    splits = np.flatnonzero(is_split)
    return to_list_array(
        to_binary_array(data, splits), np.diff(np.searchsorted(splits, offsets))
    )


def _init_byte_parts(words: pa.Array, alphabet: _Alphabet) -> pa.ListArray:
    """Build each word's initial parts: one per byte, packing its rank, position and token id."""
    data, offsets = to_utf8_buffer(words)
    lengths = np.diff(offsets)
    priorities = alphabet.priorities[data, np.roll(data, -1)]
    priorities[offsets[1:] - 1] = _NO_MERGE
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], lengths)
    return to_list_array(
        priorities | ((positions << _ID_BITS) & _POSITION_MASK) | alphabet.ids[data],
        lengths,
    )


def _concat_words(
    words: pa.ListArray, codes: np.ndarray, word_counts: np.ndarray
) -> pa.ListArray:
    """Concatenate each text's words. Arrow's `take` is much faster on values than on tiny lists."""
    word_offsets = words.offsets.to_numpy()
    starts = word_offsets.take(codes)
    lengths = word_offsets[1:].take(codes) - starts
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
    return to_list_array(
        words.values.take(indices), np.diff(offsets[lengths_to_offsets(word_counts)])
    )


def _dictionary_decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand `_dictionary_encode` codes to token ids. Rows stay ordered as both run in one task."""
    ids = pa.array([], pa.list_(pa.int32()))
    for block in (block for batch in batches for block in batch.to_struct_array()):
        new_ids = block["new_ids"].values.cast(ids.type)
        ids = pa.concat_arrays([ids[: block["known"].as_py()], new_ids])
        codes = np.frombuffer(block["numbers"].as_buffer(), np.int32)
        texts = _concat_words(ids, codes, block["lengths"].values.to_numpy())
        packed = to_binary_array(
            texts.values.to_numpy().astype("<u4"), 4 * texts.offsets.to_numpy()
        )
        yield pa.record_batch(
            {"doc_id": block["doc_ids"].values, "ids": texts, "id_bytes": packed}
        )
