"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import create_literal_df

Doc = tuple[int | None, str | None]

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we ät él ño".split()

# Names that collide with the operators' output or temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "original doc_key digest keep_id group_size place score spans rules masked words position "
    "hash ids length start offset size set_id component_id anchors label data at a.b"
).split()


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def frame(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Build a three-partition documents DataFrame that includes all `CONFLICTING_COLUMNS`."""
    df = create_literal_df(
        spark, docs, {"doc_id": "bigint", "text": "string"}
    ).repartition(3)
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


EDGE_CASE_DOCS: list[Doc] = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\x0b\x0c\r "),
    (-4, "One"),
    (-5, "oNE"),
    (-6, "told twice, word for word"),
    (-6, "told twice, word for word"),
    (-7, "one id"),
    (-7, "with two texts"),
    (None, "a text without an id"),
    (None, None),
    (-8, "ÄRGER İ ΣΑΣ K 😀 é J̌ 漢字 \x00\x1c\x85  ﻿ it's  12³ \n\n"),
    (-9, "äRGER İ ΣΑΣ k"),
    (2**63 - 1, random_text(random.Random(0), 60_000)),
    (-(2**63), "x" * 30_000 + "abc" * 5_000 + " " * 5_000 + "!"),
]
