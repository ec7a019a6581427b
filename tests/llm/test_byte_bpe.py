from __future__ import annotations

import random
import struct
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.compare import row_multiset
from tests.llm.corpora import EDGE_CASE_DOCS
from tillhouse.llm import byte_bpe, queries
from tillhouse.llm.frames import resolve_tokenizer_path


def load(name: str) -> tuple[byte_bpe.Vocabulary, tiktoken.Encoding]:
    vocabulary = byte_bpe.Vocabulary.read(resolve_tokenizer_path(name))
    ranks = {token: rank for rank, token in enumerate(vocabulary.pieces)}
    return vocabulary, tiktoken.Encoding(
        name, pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    ("name", "memory"),
    [(queries.BYTE_BPE_RANKS_FILE, 40), ("byte_bpe_50k.tiktoken", 10**6)],
)
def test_encoding_matches_tiktoken_and_round_trips(docs, configure, name, memory):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "9"})
    rng, (vocabulary, reference) = random.Random(4), load(name)
    alphabets = [
        "ab",
        "aeinrst",
        "=-.",
        "01",
        " \n\t x",
        "'stdl ",
        "яёж漢字😀",
        "<|endoftext|>",
    ]
    lengths = [1, 2, 7, 30, 199, 200, 201, 400]
    rows = EDGE_CASE_DOCS + [
        (n, "".join(rng.choices(alphabet, k=n)))
        for alphabet in alphabets * 3
        for n in lengths
    ]
    encoded_df = byte_bpe.encode(docs(rows), vocabulary, remembered_words=memory)
    actual_df = encoded_df.drop("id_bytes").withColumn(
        "bytes", byte_bpe.decode(F.col("ids"), vocabulary.pieces)
    )
    texts = ((doc_id, text or "") for doc_id, text in rows)
    assert row_multiset(actual_df) == Counter(
        (doc_id, tuple(reference.encode_ordinary(t)), t.encode()) for doc_id, t in texts
    )


def test_empty_input_returns_no_rows(docs):
    assert byte_bpe.encode(docs([]), load(queries.BYTE_BPE_RANKS_FILE)[0]).isEmpty()


def test_corpus_encoding_matches_tiktoken(spark, corpus, corpus_texts):
    _, reference = load(queries.BYTE_BPE_RANKS_FILE)
    expected = Counter()
    for doc_id, text in corpus_texts.items():
        ids = reference.encode_ordinary(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected[
            doc_id,
            len(ids),
            sha256(packed).hexdigest(),
            sha256(text.encode()).hexdigest(),
        ] += 1
    assert row_multiset(queries.byte_token_round_trip(spark, corpus)) == expected


def test_decodable_tokens_match_tiktoken_individually_and_concatenated(docs):
    vocabulary, reference = load(queries.BYTE_BPE_RANKS_FILE)
    tokens = [token.decode(errors="ignore") for token in vocabulary.pieces]
    texts = ["\n".join(tokens), "".join(filter(str.isalpha, tokens[::40]))]
    expected = Counter(
        (doc_id, tuple(reference.encode_ordinary(text)))
        for doc_id, text in enumerate(texts)
    )
    assert (
        row_multiset(
            byte_bpe.encode(docs(enumerate(texts)), vocabulary).drop("id_bytes")
        )
        == expected
    )


def test_dictionary_encode_emits_each_word_once_with_initial_merge_ranks():
    alphabet = byte_bpe._Alphabet.of([*(bytes([byte]) for byte in range(256)), b"ab"])
    texts = [["ab", "c", "abc"], [], ["c", "ab"]]
    schema = pa.schema({"doc_id": pa.int64(), "words": pa.list_(pa.string())})
    batches = (
        pa.record_batch([[doc_id], [words]], schema)
        for doc_id, words in enumerate(texts)
    )
    blocks = pa.Table.from_batches(
        byte_bpe._dictionary_encode(batches, alphabet, limit=10)
    ).to_pydict()

    no_merge = byte_bpe._NO_MERGE
    new_words = [
        [256 << 32 | ord("a"), no_merge | 1 << 24 | ord("b")],
        [no_merge | ord("c")],
    ]
    assert blocks["new_words"] == [new_words, [], []]
    assert blocks["numbers"] == [
        struct.pack("4i", 0, 1, 0, 1),
        b"",
        struct.pack("2i", 1, 0),
    ]
