"""Arrow and NumPy helpers for processing text batches on executors."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def releasing_memory(function: Callable) -> Callable:
    """Release unused Arrow memory after each call, so reused workers do not stay at peak usage."""

    @wraps(function)
    def wrapper(*args):
        result = function(*args)
        pa.default_memory_pool().release_unused()
        return result

    return wrapper


@dataclass(frozen=True)
class EncodedWords:
    """A batch's words in document order, dictionary-encoded as `codes` into `distinct`."""

    rows: np.ndarray
    codes: np.ndarray
    distinct: pa.Array
    per_row: np.ndarray

    @staticmethod
    def of(word_lists: pa.ListArray) -> EncodedWords:
        """Encode one list of words per row, dropping empty strings."""
        words = word_lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        rows = list_parent_indices(list_lengths(word_lists))[non_empty]
        encoded = words.dictionary_encode()
        counts = np.bincount(rows, minlength=len(word_lists))
        return EncodedWords(
            rows, encoded.indices.to_numpy()[non_empty], encoded.dictionary, counts
        )

    @staticmethod
    def between_spaces(texts: pa.Array) -> EncodedWords:
        """Tokenize on ASCII whitespace (space, and tab through carriage return) and encode."""
        return EncodedWords.of(pc.ascii_split_whitespace(texts))


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a 64-bit multiply-xorshift mix so that hashes can be chained."""
    product = hashes * np.uint64(0x9E3779B97F4A7C15)
    return product ^ (product >> np.uint64(29))


def strings_to_numpy(array: pa.Array) -> np.ndarray:
    return array.to_numpy(zero_copy_only=False)


def to_utf8_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the strings and their boundary offsets."""
    offsets = lengths_to_offsets(pc.binary_length(strings).to_numpy())
    joined = pc.binary_join(
        to_list_array(strings.cast(pa.binary()), [len(strings)]), b""
    )
    return np.frombuffer(joined[0].as_buffer(), np.uint8), offsets


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting the bytes of `data` at the given offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(data.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened value, given the list lengths."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def gather_and_concat(
    lists: pa.ListArray, codes: np.ndarray, counts: np.ndarray
) -> pa.ListArray:
    """Gather the lists indexed by `codes`, concatenating `counts[i]` of them for row `i`."""
    gathered = lists.take(codes)
    return pa.ListArray.from_arrays(
        gathered.offsets.take(lengths_to_offsets(counts)), gathered.values
    )
