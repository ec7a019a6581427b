"""License detection by n-gram matching and diagonal voting, using only DataFrame operations.

Word n-grams are hashed and joined to the template n-grams. Each match votes for its diagonal, the
implied start position of the template in the document. Insertions and deletions shift later
matches slightly, so votes are summed over neighbouring diagonals. The passage at each peak is then
compared with the template. Only matches and their context are shuffled, never the full texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import with_columns_no_pushdown, create_literal_df
from tillhouse.llm.expressions import ascii_lower, index_range, extract_matches
from tillhouse.llm.frames import select_texts, with_doc_key
from tillhouse.llm.license_templates import TEMPLATES, Template
from tillhouse.operators.lookup import lookup_join

# Applied after ASCII lowercasing: a word is a run of digits, letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NGRAM_SIZE = 3


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return `doc_id`, `n_words`, verified `spans`, their distinct `labels` and a `score` per row.

    A span has `start` and `end` (zero-based word offsets, end exclusive), its `template` index, its
    `label`, and a `likeness` of one minus the normalized edit distance. Spans are sorted by those
    fields and may overlap. If a notice's leading or trailing words were changed, the span still
    covers their positions. The score is the maximum `likeness`, or 0 if there are no spans.
    """
    texts = with_doc_key(select_texts(docs))
    tokenized = with_columns_no_pushdown(
        texts, words=extract_matches(ascii_lower("text"), WORD_PATTERN)
    )
    templates_df = F.broadcast(_build_templates_df(docs.sparkSession, templates))
    spans = _verify_passages(
        _find_candidate_passages(
            _find_ngram_matches(tokenized, templates).join(templates_df, "template")
        ),
        templates_df,
    )
    spans_by_doc = spans.groupBy("doc_key").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )
    word_counts = tokenized.select(
        "doc_key", F.size("words").cast("bigint").alias("n_words")
    )
    joined = lookup_join(word_counts, spans_by_doc, "doc_key", how="left")
    return joined.withColumn("spans", F.coalesce("spans", F.array())).selectExpr(
        "doc_key.doc_id",
        "n_words",
        "spans",
        "array_sort(array_distinct(spans.label)) AS labels",
        "coalesce(array_max(spans.likeness), 0D) AS score",
    )


def _template_words(template: Template) -> list[str]:
    words = re.findall(WORD_PATTERN, template.text.encode().lower().decode())
    if not words:
        raise ValueError(f"a template of {template.label} has no words")
    return words


def _template_ngrams(template: Template) -> list[list[str]]:
    words = _template_words(template)
    return [
        words[i : i + NGRAM_SIZE] for i in range(max(len(words) - NGRAM_SIZE, 0) + 1)
    ]


def _build_templates_df(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    """Build one row per template with its allowed word edits (`slack`) and min votes (`quorum`)."""

    def generate_rows() -> Iterator[tuple]:
        for template_id, template in enumerate(templates):
            words = _template_words(template)
            max_edits = round(len(words) * (1 - template.likeness))
            min_votes = max(len(_template_ngrams(template)) - NGRAM_SIZE * max_edits, 1)
            normalized_text = " ".join(words)
            yield template_id, template.label, normalized_text, len(
                words
            ), template.likeness, max_edits, min_votes

    schema = {
        "template": "int",
        "label": "string",
        "wording": "string",
        "length": "int",
        "required": "double",
        "slack": "int",
        "quorum": "int",
    }
    return create_literal_df(spark, generate_rows(), schema)


def _ngram_hash(words: Column, start: Column, size: int) -> Column:
    return F.xxhash64(F.lit(size), *(F.get(words, start + i) for i in range(size)))


def _find_ngram_matches(
    tokenized: DataFrame, templates: Sequence[Template]
) -> DataFrame:
    """Return each document `position` whose n-gram matches a `template` at some `offset`."""
    ngram_rows = [
        (template_id, offset, ngram)
        for template_id, template in enumerate(templates)
        for offset, ngram in enumerate(_template_ngrams(template))
    ]
    sizes = sorted({NGRAM_SIZE, *(len(ngram) for _, _, ngram in ngram_rows)})
    ngram = F.col("gram")
    template_hash = F.coalesce(
        *(F.when(F.size(ngram) == n, _ngram_hash(ngram, F.lit(0), n)) for n in sizes)
    )
    schema = {"template": "int", "offset": "int", "gram": "array<string>"}
    ngram_index = create_literal_df(
        tokenized.sparkSession, ngram_rows, schema
    ).withColumn("hash", template_hash)

    positions = tokenized.withColumn(
        "position", F.explode(index_range(F.size("words")))
    )
    hashes = F.array(
        *(_ngram_hash(F.col("words"), F.col("position"), n) for n in sizes)
    )
    return positions.withColumn("hash", F.explode(hashes)).join(
        F.broadcast(ngram_index), "hash"
    )


def _find_candidate_passages(matches: DataFrame) -> DataFrame:
    """Extract the passage at the top-voted diagonal of each window with at least `quorum` votes."""
    aligned = matches.withColumn("diagonal", F.expr("position - offset"))
    context_expr = "slice(words, greatest(diagonal - slack, 0) + 1, length + 2 * slack)"
    with_context = aligned.withColumn("around", F.expr(context_expr)).drop("words")
    diagonals = with_context.groupBy(
        "doc_key", "template", "diagonal", "length", "slack", "quorum"
    ).agg(
        F.size(F.collect_set("offset")).alias("votes"),
        F.min("offset").alias("first"),
        F.max("offset").alias("last"),
        F.first("around").alias("around"),
    )
    scaled_diagonal = F.expr("diagonal / (slack + 0.5D)")
    window = (
        Window.partitionBy("doc_key", "template")
        .orderBy(scaled_diagonal)
        .rangeBetween(-1, 1)
    )
    window_stats = diagonals.withColumns(
        {
            "support": F.sum("votes").over(window),
            "peak": F.max(F.struct("votes", "diagonal")).over(window)["diagonal"],
            "opening": F.min(F.struct("first", "diagonal")).over(window)["diagonal"],
            "closing": F.max(F.struct("last", "diagonal")).over(window)["diagonal"],
        }
    )
    peaks = window_stats.filter("diagonal = peak AND support >= quorum")
    return peaks.withColumn("start", F.expr("greatest(opening, 0)")).selectExpr(
        "doc_key",
        "template",
        "start",
        "slice(around, start - greatest(diagonal - slack, 0) + 1, "
        "greatest(closing + length - start, 0)) AS passage",
    )


def _verify_passages(candidates: DataFrame, templates_df: DataFrame) -> DataFrame:
    passage = F.array_join("passage", " ")
    max_length = F.greatest(F.length(passage), F.length("wording"))
    scored = with_columns_no_pushdown(
        candidates.join(templates_df, "template"),
        likeness=1 - F.levenshtein(passage, "wording") / max_length,
    )
    return scored.filter("likeness >= required").selectExpr(
        "doc_key",
        "struct(start, start + size(passage) AS end, template, label, likeness) AS span",
    )
