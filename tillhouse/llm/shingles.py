"""Word shingle sets, with each shingle ranked by the number of sets that contain it.

A shingle is represented by a 56-bit hash (its token), and a set by a 64-bit hash of its tokens, so
duplicate texts share one `set_id` and count once. Most tokens in a corpus occur in a single set.
Tokens are packed into seven bytes each for the shuffle to the counting tasks, which emit only those
shared by multiple sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.functions.columns import union_all
from tillhouse.llm.batches import (
    EncodedWords,
    to_binary_array,
    gather_and_concat,
    hash_strings,
    to_list_array,
    lengths_to_offsets,
    releasing_memory,
    list_parent_indices,
    mix_hashes,
)
from tillhouse.llm.frames import select_texts, with_doc_key
from tillhouse.storage.scratch import materialize

TOKEN_BYTES = 7
TOKEN_BITS = 8 * TOKEN_BYTES

_TOKENS_PER_BUCKET = 2_000_000
_BUCKETS_PER_TASK = 16
# With more buckets, fewer tokens of a set are packed together and the overhead per token grows. So a
# large corpus is counted in a few passes over disjoint buckets, whose shuffles never coexist.
_BUCKETS_PER_SWEEP = 1000
_MAX_PASSES = 4
_LOCAL_HOT_TOKEN_THRESHOLD = 8
_PACKED_BUCKET_SCHEMA = "bucket int, set_ids binary, counts binary, tokens binary"


@dataclass(frozen=True)
class ShingleSets:
    """The shingle sets of a corpus. `members` has the `doc_key`, `set_id` and `size` of every row.

    `ranked` has the `set_id`, `size` and `tokens` of every set that shares a token with another.
    Only shared tokens are listed, rarest first: the bits above `TOKEN_BITS` store the integer log2
    of the number of sets that contain the token.
    """

    members: DataFrame
    ranked: DataFrame


def build_shingle_sets(
    docs: DataFrame, width: int, max_hot_tokens: int = 200_000
) -> ShingleSets:
    """Build the set of distinct `width`-word shingles of each ASCII-lowercased text.

    A text with fewer words has one shingle, and a text without words has none. Up to
    `max_hot_tokens` of the most frequent tokens are counted map-side and broadcast to avoid skew
    in the counting tasks. That limit affects only load balancing.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    keyed = with_doc_key(texts).select("doc_key", "text")
    summary = materialize(
        keyed.mapInArrow(
            lambda batches: (_summarise_batch(batch, width) for batch in batches),
            "doc_key struct<doc_id: bigint, text_hash: bigint>, set_id bigint, size bigint, "
            "common array<struct<token: bigint, sets: bigint>>",
        )
    )
    members = summary.drop("common")
    hot = spark.sparkContext.broadcast(_collect_hot_tokens(summary, max_hot_tokens))
    total_tokens = members.agg(F.sum("size")).first()[0] or 0
    num_buckets = max(
        spark.sparkContext.defaultParallelism, total_tokens // _TOKENS_PER_BUCKET
    )
    num_passes = min(ceil(num_buckets / _BUCKETS_PER_SWEEP), _MAX_PASSES)
    num_partitions = max(
        min(num_buckets, _BUCKETS_PER_SWEEP * num_passes),
        num_buckets // _BUCKETS_PER_TASK,
    )

    def bucket_tokens(batch: pa.RecordBatch, pass_id: int) -> pa.RecordBatch:
        """Bucket tokens by value, except hot tokens, which are bucketed by set id to avoid skew."""
        runs = _TokenRuns.of(batch["text"], width).without_copies()
        keys = np.where(
            _lookup_hot_counts(runs.tokens, hot) > 0, runs.owners(), runs.tokens
        )
        packed = runs.packed(keys, num_buckets, TOKEN_BYTES)
        return packed.filter(
            packed["bucket"].to_numpy() * num_passes // num_buckets == pass_id
        )

    def count_bucket(packed: pa.Table) -> pa.Table:
        runs = _rank_shared_tokens(
            _TokenRuns.unpacked(packed, TOKEN_BYTES).without_copies(), hot
        )
        return pa.table(runs.packed(runs.owners(), num_buckets, TOKEN_BYTES + 1))

    def assemble_sets(packed: pa.Table, sizes: pa.Table) -> pa.Table:
        sets = _TokenRuns.unpacked(packed, TOKEN_BYTES + 1).by_set()
        indices = pc.index_in(sets["set_id"], sizes["set_id"])
        return sets.add_column(1, "size", sizes["size"].take(indices))

    def group_by_bucket(df: DataFrame) -> GroupedData:
        return df.repartitionById(num_partitions, "bucket").groupBy("bucket")

    def run_counting_pass(pass_id: int) -> DataFrame:
        bucketed = texts.mapInArrow(
            lambda batches: (bucket_tokens(batch, pass_id) for batch in batches),
            _PACKED_BUCKET_SCHEMA,
        )
        packed = group_by_bucket(bucketed).applyInArrow(
            count_bucket, _PACKED_BUCKET_SCHEMA
        )
        return materialize(packed) if pass_id else packed

    shared_tokens = union_all(map(run_counting_pass, range(num_passes)))
    sizes = members.selectExpr(
        f"int(pmod(set_id, {num_buckets})) AS bucket", "set_id", "size"
    )
    cogrouped = group_by_bucket(shared_tokens).cogroup(
        group_by_bucket(sizes.distinct())
    )
    assembled = cogrouped.applyInArrow(
        assemble_sets, "set_id bigint, size bigint, tokens array<bigint>"
    )
    return ShingleSets(members, assembled.withColumn("tokens", F.sort_array("tokens")))


@releasing_memory
def shingle_tokens(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct tokens in one flat array, and the token count per text."""
    words = EncodedWords.between_spaces(pc.ascii_lower(texts))
    padding = width - 1
    padded = np.zeros(len(words.codes) + padding * (len(texts) + 1), np.uint64)
    positions = np.arange(len(words.codes)) + padding * words.rows
    padded[positions] = hash_strings(words.distinct)[words.codes]
    hashes = np.zeros(len(padded) - padding, np.uint64)
    for offset in range(width):
        hashes = mix_hashes(hashes + padded[offset : offset + len(hashes)])

    counts = np.maximum(words.per_row - padding, np.minimum(words.per_row, 1))
    ends = lengths_to_offsets(words.per_row)[:-1] + counts
    is_shingle_start = np.arange(len(positions)) < ends[words.rows]
    tokens = (hashes[positions[is_shingle_start]] >> np.uint64(64 - TOKEN_BITS)).view(
        np.int64
    )
    for row_tokens in np.split(tokens, np.cumsum(counts)):
        row_tokens.sort()
    rows = words.rows[is_shingle_start]
    is_first = (np.diff(tokens, prepend=-1) != 0) | (np.diff(rows, prepend=-1) != 0)
    return tokens[is_first], np.bincount(rows[is_first], minlength=len(texts))


@dataclass(frozen=True)
class _TokenRuns:
    """Tokens stored in contiguous runs, each of which belongs to one set."""

    set_ids: np.ndarray
    counts: np.ndarray
    tokens: np.ndarray

    @staticmethod
    def of(texts: pa.Array, width: int) -> _TokenRuns:
        tokens, counts = shingle_tokens(texts, width)
        hash_sums = np.cumsum(
            mix_hashes(mix_hashes(np.append(0, tokens).view(np.uint64)))
        )
        return _TokenRuns(
            np.diff(hash_sums[lengths_to_offsets(counts)]).view(np.int64),
            counts,
            tokens,
        )

    @staticmethod
    def unpacked(packed: pa.Table, token_bytes: int) -> _TokenRuns:
        def read_column(column: str, dtype: str) -> np.ndarray:
            return np.frombuffer(b"".join(packed[column].to_numpy()), dtype)

        padded = np.pad(
            read_column("tokens", "u1").reshape(-1, token_bytes),
            ((0, 0), (0, 8 - token_bytes)),
        )
        return _TokenRuns(
            read_column("set_ids", "<i8"),
            read_column("counts", "<i4"),
            padded.view("<i8").ravel(),
        )

    def packed(
        self, keys: np.ndarray, num_buckets: int, token_bytes: int
    ) -> pa.RecordBatch:
        """Partition the tokens by key and pack them into one row per non-empty bucket."""
        bucket_ids = (keys % num_buckets).astype(np.min_scalar_type(num_buckets))
        order = np.argsort(bucket_ids, kind="stable")
        bucket_ids = bucket_ids[order].astype(np.int32)
        set_indices = list_parent_indices(self.counts)[order]
        is_bucket_boundary = np.diff(bucket_ids, prepend=-1, append=-2) != 0
        bucket_offsets = np.flatnonzero(is_bucket_boundary)
        run_offsets = np.flatnonzero(
            is_bucket_boundary | (np.diff(set_indices, prepend=-1, append=-2) != 0)
        )

        def pack_column(
            values: np.ndarray, byte_width: int, offsets: np.ndarray
        ) -> pa.Array:
            low_bytes = (
                values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :byte_width]
            )
            return to_binary_array(low_bytes, offsets * byte_width)

        first_runs = np.searchsorted(run_offsets, bucket_offsets)
        return pa.record_batch(
            {
                "bucket": bucket_ids[bucket_offsets[:-1]],
                "set_ids": pack_column(
                    self.set_ids[set_indices[run_offsets[:-1]]], 8, first_runs
                ),
                "counts": pack_column(np.diff(run_offsets), 4, first_runs),
                "tokens": pack_column(self.tokens[order], token_bytes, bucket_offsets),
            }
        )

    def owners(self) -> np.ndarray:
        return np.repeat(self.set_ids, self.counts)

    def without_copies(self) -> _TokenRuns:
        is_first = np.zeros(len(self.set_ids), bool)
        is_first[np.unique(self.set_ids, return_index=True)[1]] = True
        return _TokenRuns(
            self.set_ids[is_first],
            self.counts[is_first],
            self.tokens[is_first.repeat(self.counts)],
        )

    def by_set(self) -> pa.Table:
        order = np.argsort(self.set_ids)
        set_ids, run_counts = np.unique(self.set_ids, return_counts=True)
        tokens = gather_and_concat(
            to_list_array(self.tokens, self.counts), order, run_counts
        )
        return pa.table({"set_id": set_ids, "tokens": tokens})


def _summarise_batch(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return each row's set id and size, with the batch's frequent-token counts on the first row."""
    runs = _TokenRuns.of(batch["text"], width)
    tokens, frequencies = np.unique(runs.without_copies().tokens, return_counts=True)
    is_common = frequencies >= _LOCAL_HOT_TOKEN_THRESHOLD
    common = pa.StructArray.from_arrays(
        [tokens[is_common], frequencies[is_common]], ["token", "sets"]
    )
    common_column = to_list_array(common, (np.arange(len(batch)) == 0) * len(common))
    columns = [batch["doc_key"], runs.set_ids, runs.counts, common_column]
    return pa.record_batch(columns, ["doc_key", "set_id", "size", "common"])


def _collect_hot_tokens(summary: DataFrame, limit: int) -> pa.Table:
    totals = (
        summary.select(F.inline("common"))
        .groupBy("token")
        .agg(F.sum("sets").alias("sets"))
    )
    return (
        totals.orderBy(F.desc("sets"), "token").limit(limit).toArrow().combine_chunks()
    )


def _lookup_hot_counts(tokens: np.ndarray, hot: Broadcast) -> np.ndarray:
    """Return the broadcast count of each token, or 0 if the token is not hot."""
    indices = pc.index_in(tokens, hot.value["token"])
    return hot.value["sets"].take(indices).fill_null(0).to_numpy()


@releasing_memory
def _rank_shared_tokens(runs: _TokenRuns, hot: Broadcast) -> _TokenRuns:
    """Count one bucket's tokens and keep those in multiple sets, tagged with a frequency rank."""
    tokens, frequencies = np.unique(runs.tokens, return_counts=True)
    hot_counts = _lookup_hot_counts(tokens, hot)
    frequencies = np.where(hot_counts > 0, hot_counts, frequencies)
    tokens = tokens[frequencies > 1]
    frequencies = frequencies[frequencies > 1]
    ranked = np.log2(frequencies).astype(np.int64) << TOKEN_BITS | tokens

    indices = pc.index_in(runs.tokens, pa.array(tokens)).fill_null(-1).to_numpy()
    counts = np.bincount(
        list_parent_indices(runs.counts)[indices >= 0], minlength=len(runs.set_ids)
    )
    return _TokenRuns(runs.set_ids, counts, ranked[indices[indices >= 0]])
