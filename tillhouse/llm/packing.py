"""Build training sequences by power-of-two decomposition (Pouransari et al., NeurIPS 2024).

Each document is split into maximum-length chunks, and the remainder into power-of-two chunks,
longest first. Each chunk is a separate sequence, bucketed by length. Batches drawn from one bucket
therefore need no padding, and attention never crosses document boundaries.
"""

from __future__ import annotations

import os
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    list_lengths,
    to_list_array,
    lengths_to_offsets,
    list_parent_indices,
)
from tillhouse.llm.frames import broadcast_model, select_texts
from tillhouse.llm.word_tokenizer import WordTokenizer

_POSITION_BITS = 32


def pack(
    docs: DataFrame,
    tokenizer_path: str | Path,
    *,
    end_id: int,
    max_length: int = 4096,
    shards: int = 4096,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into chunks, one sequence per chunk.

    Output columns: `doc_id`, `start`, `length`, `ids`, `ids_crc32` (over little-endian 32-bit ids),
    `doc_tokens`, `shard`, `sequence_id` and `offset` (always 0). Each bucket is hash-partitioned
    into `shards`, which shuffles it for training and spreads a large bucket over many tasks.
    Sequence ids are unique and ordered by length, shard and position in the shard, with gaps
    between shards. An empty text yields one chunk containing `end_id`; duplicate rows get separate
    sequences.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    tokenizer = broadcast_model(docs.sparkSession, WordTokenizer(tokenizer_path))

    def tokenize_and_chunk(batch: pa.RecordBatch) -> pa.RecordBatch:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return _split_into_chunks(
            batch["doc_id"], tokenizer.value.encode(batch["text"]), end_id, max_length
        )

    chunks = select_texts(docs).mapInArrow(
        lambda batches: map(tokenize_and_chunk, batches),
        "doc_id bigint, start bigint, length bigint, ids array<int>, ids_crc32 bigint, "
        "doc_tokens bigint",
    )
    key_cols = ("doc_id", "start", "ids_crc32", "doc_tokens")
    sharded = chunks.withColumn("shard", F.pmod(F.xxhash64(*key_cols), F.lit(shards)))
    position = (
        F.row_number().over(Window.partitionBy("length", "shard").orderBy(*key_cols))
        - 1
    )
    bucket = F.bit_count(F.col("length") - 1).cast("bigint")
    shard_base_id = F.shiftleft(bucket * shards + F.col("shard"), _POSITION_BITS)
    return sharded.withColumns(
        {"sequence_id": shard_base_id + position, "offset": F.lit(0).cast("bigint")}
    )


def write_buckets(sequences: DataFrame, output_dir: str) -> None:
    """Write packed sequences to a new directory as Parquet, partitioned by `length`."""
    ordered = sequences.sortWithinPartitions("length", "sequence_id")
    ordered.write.partitionBy("length").parquet(output_dir)


def _split_into_chunks(
    doc_ids: pa.Array, token_ids: pa.ListArray, end_id: int, max_length: int
) -> pa.RecordBatch:
    token_counts = list_lengths(token_ids).astype(np.int64)
    tokens = np.insert(
        token_ids.flatten().to_numpy(), np.cumsum(token_counts), end_id
    ).astype("<i4")
    doc_lengths = token_counts + 1

    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    chunk_counts = doc_lengths[:, None] // bucket_lengths
    chunk_counts[:, 1:] &= 1
    chunk_lengths = np.repeat(
        np.tile(bucket_lengths, len(doc_lengths)), chunk_counts.ravel()
    )
    doc_indices = list_parent_indices(chunk_counts.sum(axis=1))
    offsets = lengths_to_offsets(chunk_lengths)
    checksums = [crc32(tokens[start:end]) for start, end in zip(offsets, offsets[1:])]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": offsets[:-1] - lengths_to_offsets(doc_lengths)[doc_indices],
            "length": chunk_lengths,
            "ids": to_list_array(tokens, chunk_lengths),
            "ids_crc32": pa.array(checksums, pa.int64()),
            "doc_tokens": doc_lengths[doc_indices],
        }
    )
