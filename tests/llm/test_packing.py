from __future__ import annotations

import random
import struct
from collections import Counter
from zlib import crc32

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.compare import row_multiset, collect_rows
from tests.llm.corpora import EDGE_CASE_DOCS
from tillhouse.llm import packing, queries
from tillhouse.llm.frames import resolve_tokenizer_path
from tillhouse.llm.word_tokenizer import WordTokenizer


def greedy_chunks(rows, max_length: int):
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.PACKING_TOKENIZER_FILE))
    )
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        start = 0
        while start < len(ids):
            length = min(max_length, 1 << (len(ids) - start).bit_length() - 1)
            chunk = tuple(ids[start : start + length])
            yield doc_id, start, length, chunk, crc32(
                struct.pack(f"<{length}I", *chunk)
            ), len(ids)
            start += length


def test_assigns_each_token_to_one_chunk_and_each_chunk_to_unique_sequence(
    spark, docs, tmp_path
):
    path = resolve_tokenizer_path(queries.PACKING_TOKENIZER_FILE)
    packed_df = packing.pack(
        docs(EDGE_CASE_DOCS), path, end_id=2, max_length=64, shards=3
    )
    assert row_multiset(packed_df.drop("shard", "sequence_id", "offset")) == Counter(
        greedy_chunks(EDGE_CASE_DOCS, 64)
    )
    positions = collect_rows(packed_df.select("sequence_id", "offset"))
    assert len(set(positions)) == len(positions) and {
        offset for _, offset in positions
    } == {0}

    packing.write_buckets(packed_df, str(tmp_path / "buckets"))
    stored_df = spark.read.parquet(str(tmp_path / "buckets"))
    assert stored_df.filter("size(ids) = length").count() == len(positions)


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(name):
    rng = random.Random(5)
    path = resolve_tokenizer_path(name)
    parts = [*"aSt'.,!?:;1 \ń \x1cΣİ<", "'re", "<|endoftext|>", "the"]
    tokenizer = WordTokenizer(path, remembered_words=500)
    reference = Tokenizer.from_file(str(path))
    for batch_size in (0, 1, 700, 700):
        texts = [
            "".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(batch_size)
        ]
        expected = [
            enc.ids for enc in reference.encode_batch(texts, add_special_tokens=False)
        ]
        assert tokenizer.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_accepts_empty_input_and_rejects_non_power_of_two_length(docs):
    assert queries.build_training_sequences(docs([])).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        packing.pack(docs([]), "unread", end_id=2, max_length=100)


def test_corpus_sequences_match_reference_tokenizer(spark, corpus, corpus_texts):
    expected = Counter(
        row[:3] + row[4:] for row in greedy_chunks(corpus_texts.items(), 4096)
    )
    assert (
        row_multiset(
            queries.packed_sequences(spark, corpus).drop("sequence_id", "offset")
        )
        == expected
    )
