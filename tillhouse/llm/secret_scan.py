"""Secret scanning with a trigram index, using only DataFrame operations.

Each rule's pattern is compiled to a Boolean query over trigrams. The postings of those trigrams are
intersected per document, and a pattern runs only on the documents that satisfy its query. A rule
without required trigrams runs on every document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import with_columns_no_pushdown
from tillhouse.llm.expressions import (
    ascii_lower,
    index_range,
    let,
    extract_matches,
    prefix_sums,
)
from tillhouse.llm.frames import (
    join_findings,
    select_texts,
    with_doc_key,
    wrap_original_rows,
)
from tillhouse.llm.secret_rules import RULES, SecretRule
from tillhouse.llm.trigram_queries import TrigramQuery, build_trigram_query

MASK = "<REDACTED>"


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build one posting (`trigram`, `doc_key`) per distinct byte trigram of ASCII-lowercased text.

    The index can be stored for later scans with other rules. Otherwise, the optimizer pushes the
    scan's trigram filter below the shuffle, so only the required postings are built.
    """
    lowercased = with_columns_no_pushdown(
        with_doc_key(select_texts(docs)), data=ascii_lower("text").cast("binary")
    )
    positions = lowercased.withColumn(
        "at", F.explode(index_range(F.octet_length("data") - 2))
    )
    return positions.selectExpr(
        "string(substring(data, at + 1, 3)) AS trigram", "doc_key"
    ).distinct()


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each row's `doc_id` and secret `spans`, sorted by start offset and then by rule.

    A span has the `start` and `end` of the full match (zero-based code points, end exclusive), and
    the position and `kind` of its `rule`. Spans of different rules may overlap. `index` is a stored
    result of `build_trigram_index` for the same documents.
    """
    return _with_spans(docs, rules, index).select("doc_id", "spans")


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = MASK
) -> DataFrame:
    """Replace each contiguous run of secret characters with one mask, keeping all rows and columns.

    `n_chars`, if present, is recomputed for redacted rows. Other rows are unchanged, including
    those with null text.
    """
    masked = F.when(
        F.size("spans") > 0, _mask_spans(F.col("text"), F.col("spans"), mask)
    )
    df = with_columns_no_pushdown(_with_spans(docs, rules, None), masked=masked)
    redacted_row = F.col("original").withField(
        "text", F.coalesce("masked", "original.text")
    )
    if "n_chars" in docs.columns:
        length = F.length("masked").cast(docs.schema["n_chars"].dataType)
        redacted_row = redacted_row.withField(
            "n_chars", F.coalesce(length, "original.n_chars")
        )
    return df.select(redacted_row.alias("changed")).select("changed.*")


def _with_spans(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    all_queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    queries = {rule_id: query for rule_id, query in all_queries.items() if query}
    df = wrap_original_rows(docs)
    if queries:
        postings = build_trigram_index(docs) if index is None else index
        df = join_findings(df, _find_candidate_docs(postings, queries))

    def apply_rule(rule_id: int, rule: SecretRule) -> Column:
        is_candidate = (
            F.array_contains("rules", rule_id) if rule_id in queries else F.lit(True)
        )
        return F.when(
            is_candidate, _match_spans(F.col("text"), rule_id, rule)
        ).otherwise(F.array())

    spans = F.concat(*(apply_rule(rule_id, rule) for rule_id, rule in enumerate(rules)))
    return with_columns_no_pushdown(df, spans=F.sort_array(spans))


def _find_candidate_docs(
    postings: DataFrame, queries: Mapping[int, TrigramQuery]
) -> DataFrame:
    """Return the documents that satisfy any query, with the corresponding rule ids in `rules`."""
    trigrams = sorted(set().union(*(query.trigrams() for query in queries.values())))
    matching_postings = postings.filter(F.col("trigram").isin(trigrams))
    doc_trigrams = matching_postings.groupBy("doc_key").agg(
        F.collect_set("trigram").alias("trigrams")
    )
    rule_ids = (
        F.when(
            query.evaluate(lambda trigram: F.array_contains("trigrams", trigram)),
            rule_id,
        )
        for rule_id, query in queries.items()
    )
    doc_rules = with_columns_no_pushdown(
        doc_trigrams, rules=F.array_compact(F.array(*rule_ids))
    )
    return doc_rules.filter("size(rules) > 0").select("doc_key", "rules")


def _match_spans(text: Column, rule_id: int, rule: SecretRule) -> Column:
    """Return a rule's match spans, deriving offsets from cumulative match and gap lengths."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(
            matches,
            prefix_sums(strides),
            lambda match, end: F.struct(
                (end - F.length(match)).alias("start"),
                F.lit(rule_id).alias("rule"),
                end.alias("end"),
                F.lit(rule.kind).alias("kind"),
            ),
        )
        captures = (
            extract_matches(text, rule.pattern, rule.group) if rule.group else matches
        )
        valid_spans = F.zip_with(
            spans,
            captures,
            lambda span, capture: F.when(F.length(capture) >= rule.min_length, span),
        )
        return F.when(F.size(matches) > 0, F.array_compact(valid_spans)).otherwise(
            F.array()
        )

    return let(extract_matches(text, rule.pattern), build_spans)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Join the text segments outside the spans, using the mask as the separator.

    With starts and ends sorted independently, no span covers the gap from one end to the next
    start. The text is sliced in UTF-32, which allows constant-time access to any code point.
    """
    gap_starts = F.array_prepend(F.sort_array(spans["end"]), 0)
    gap_ends = F.array_append(spans["start"], F.length(text))
    gaps = F.zip_with(
        gap_starts, gap_ends, lambda start, end: F.array(start, end - start)
    )
    unmasked = F.filter(
        gaps, lambda gap, i: (gap[1] > 0) | (i == 0) | (i == F.size(spans))
    )
    segments = let(
        F.encode(F.concat(F.lit(" "), text), "UTF-32"),
        lambda encoded: F.transform(
            unmasked, lambda gap: _utf32_substring(encoded, gap[0], gap[1])
        ),
    )
    return F.array_join(segments, mask)


def _utf32_substring(encoded: Column, start: Column, length: Column) -> Column:
    """Slice space-prefixed UTF-32 text. The space preserves a leading byte order mark on decode."""
    prefixed = F.concat(encoded.substr(1, 4), encoded.substr(4 * start + 5, 4 * length))
    return F.decode(prefixed, "UTF-32").substr(F.lit(2), length)
