"""Tokenization with a `tokenizers` file, caching the token ids of each distinct word."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.batches import (
    EncodedWords,
    to_binary_array,
    to_utf8_buffer,
    gather_and_concat,
    to_list_array,
    releasing_memory,
    strings_to_numpy,
)

# The pre-tokenizer pattern of vocabularies with an end-of-word suffix. It drops whitespace, and no
# match extends from a letter into punctuation.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_WORDS_PER_BATCH = 500
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_PUNCTUATION = np.array([byte in b".,;:!?" for byte in range(256)])


class WordTokenizer:
    """Encodes batches of texts without adding special tokens.

    If the tokenizer lowercases, splits on the word pattern and marks word ends, texts are split at
    boundaries that no token can span, and the ids of up to `remembered_words` words are cached. Any
    other tokenizer falls back to encoding whole texts.
    """

    def __init__(self, path: str | Path, remembered_words: int = 1_000_000) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._word_ends = _word_ends(json.loads(self._definition))
        self._limit = remembered_words
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _TOKEN_IDS_TYPE)

    @releasing_memory
    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._word_ends:
            return self._one_by_one(strings_to_numpy(texts))
        words = EncodedWords.between_spaces(_separate_punctuation(texts))
        # Lowercase only alphabetic words: case can matter before a combining mark or in a special token.
        is_alpha = pc.utf8_is_alpha(words.distinct)
        normalized = pc.if_else(
            is_alpha, pc.ascii_lower(words.distinct), words.distinct
        )
        normalized = normalized.dictionary_encode()
        codes = normalized.indices.to_numpy()[words.codes]
        return gather_and_concat(
            self._remembered(normalized.dictionary), codes, words.per_row
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def _remembered(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding only the cache misses."""
        cache_indices = np.full(len(words), -1)
        matches = pc.index_in(self._words, words)
        cache_indices[matches.drop_null()] = pc.indices_nonzero(matches.is_valid())
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        alpha_misses, other_misses = (
            np.flatnonzero((cache_indices < 0) & mask) for mask in (is_alpha, ~is_alpha)
        )

        batches = np.array_split(
            strings_to_numpy(words.take(alpha_misses)),
            len(alpha_misses) // _WORDS_PER_BATCH + 1,
        )
        encoded = [
            *map(self._in_one_go, batches),
            self._one_by_one(strings_to_numpy(words.take(other_misses))),
        ]
        misses = np.append(alpha_misses, other_misses)
        ids = pa.concat_arrays([self._word_ids, *encoded])
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        if len(self._words) < self._limit:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, words.take(misses)]),
                ids,
            )
        return ids.take(cache_indices)

    def _one_by_one(self, texts: Sequence[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            list(texts), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)

    def _in_one_go(self, words: Sequence[str]) -> pa.ListArray:
        """Encode alphabetic words as one text, then split the ids at end-of-word tokens.

        Falls back to encoding words separately unless there is one end-of-word token per word.
        """
        ids = self._one_by_one([" ".join(words)]).flatten().to_numpy()
        ends = np.flatnonzero(self._is_word_end[ids]) + 1
        if len(ends) != len(words):
            return self._one_by_one(words)
        return to_list_array(ids, np.diff(ends, prepend=0))

    @cached_property
    def _is_word_end(self) -> np.ndarray:
        return np.isin(np.arange(self._tokenizer.get_vocab_size()), self._word_ends)


def _word_ends(definition: dict) -> list[int]:
    """Return the end-of-word token ids, or an empty list if per-word encoding may be unsafe."""
    pre_tokenizers = (definition["pre_tokenizer"] or {}).get("pretokenizers", [])
    normalizers = (definition["normalizer"] or {}).get("normalizers", [])
    suffix = definition["model"].get("end_of_word_suffix")
    if (
        pre_tokenizers[:1] != [_WORD_SPLITTER]
        or {"type": "Lowercase"} not in normalizers
        or not suffix
    ):
        return []
    return [
        token_id
        for token, token_id in definition["model"]["vocab"].items()
        if token.endswith(suffix)
    ]


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between each ASCII letter and a punctuation mark that follows it."""
    data, offsets = to_utf8_buffer(texts)
    punctuation_offsets = np.flatnonzero(_IS_PUNCTUATION[data[1:]]) + 1
    split_points = punctuation_offsets[_IS_LETTER[data[punctuation_offsets - 1]]]
    spaced = to_binary_array(
        np.insert(data, split_points, ord(" ")),
        offsets + np.searchsorted(split_points, offsets),
    )
    return spaced.view(pa.string())
