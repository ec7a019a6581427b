from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.compare import row_multiset, collect_rows
from tests.llm.corpora import EDGE_CASE_DOCS, random_text
from tillhouse.storage.scratch import materialize


def write_labels(sf_dir, toxic: list[int]) -> str:
    labels = {
        "doc_id": pa.array(range(len(toxic)), pa.int64()),
        "toxic": pa.array(toxic, pa.int32()),
    }
    pq.write_table(pa.table(labels), sf_dir / "labels.parquet")
    return str(sf_dir)


def test_each_stage_affects_only_expected_documents(spark, docs, tmp_path):
    rng = random.Random(13)
    toxic = [int(n % 10 == 9) for n in range(200)]
    texts = [random_text(rng, 80) + " idiot" * flag for flag in toxic]
    # The insults and password are synthetic test data.
    injected_docs = [
        (300, f"{random_text(rng, 500)} 1 d 1 0 t"),
        (301, texts[0].replace("a", "A")),
        (302, f"{texts[1]} thanks"),
        (303, "log in with password=madeUpForTheTest today"),
    ]
    sf_dir = write_labels(tmp_path, toxic)
    df = docs([*enumerate(texts), *injected_docs, *EDGE_CASE_DOCS])
    df.write.parquet(f"{sf_dir}/documents.parquet")

    removed_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, df, sf_dir))
        assert output_df.dtypes == df.dtypes
        removed = row_multiset(df.select("doc_id")) - row_multiset(
            output_df.select("doc_id")
        )
        removed_by_stage.append({doc_id for (doc_id,) in removed})
        df = output_df
    assert removed_by_stage == [
        {*range(9, 200, 10), 300},
        {0, -2, None, -5, -6},
        {302},
        set(),
    ]
    assert collect_rows(df.filter("doc_id = 303").select("text")) == [
        ("log in with <REDACTED> today",)
    ]

    packed_df = corpus_pipeline.run(spark, sf_dir)
    assert row_multiset(packed_df) == row_multiset(
        corpus_pipeline.packed(spark, df, sf_dir)
    )
    assert row_multiset(packed_df.filter("start = 0").select("doc_id")) == row_multiset(
        df.select("doc_id")
    )


def test_empty_corpus_returns_no_sequences(spark, docs, tmp_path):
    docs([]).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, write_labels(tmp_path, [])).isEmpty()
