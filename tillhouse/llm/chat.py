"""Format tool-use conversations as canonical JSON for training, using only DataFrame operations.

Three input logs are combined:

- `messages`: `conv_id`, `turn`, `role`, `text`
- `calls`: `conv_id`, `turn`, `call_id`, `name`, `arguments` as JSON text, and `depends_on`, the ids
  of the calls whose results it needs
- `results`: `conv_id`, `call_id`, `content`

Other columns are ignored, identical rows are deduplicated, null text is treated as empty, and rows
with a null `conv_id` form one conversation. Invalid data is never dropped: it is written out and
flagged in `problems`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import with_columns_no_pushdown
from tillhouse.llm.expressions import let
from tillhouse.llm.json_schema import violations
from tillhouse.operators.lookup import lookup_join
from tillhouse.session import apply_tuning_defaults

ROLES = ("system", "user", "assistant", "tool")

_MESSAGE_SCHEMA = (
    "struct<content: string, role: string, tool_call_id: string, "
    "tool_calls: array<struct<arguments: string, id: string, name: string>>>"
)


def format_chats(
    messages: DataFrame,
    calls: DataFrame,
    results: DataFrame,
    schemas: Mapping[str, Mapping],
    turns_per_record: int = 256,
) -> DataFrame:
    """Build records of `conv_id`, `part`, `n_messages`, `n_calls`, `problems`, `valid` and `json`.

    Each record covers `turns_per_record` turns, so long conversations are distributed across tasks.
    A turn lists its messages, sorted by role and text; then one assistant message with its calls,
    in dependency order with ties broken by id; then their results in the same order. An entry with
    no turn becomes a separate record with a null `part`. The JSON has sorted keys, no whitespace
    and no null fields, so equal conversations serialize identically.
    """
    apply_tuning_defaults(messages.sparkSession)
    entries = _build_message_turns(messages).unionByName(
        _build_tool_turns(join_calls_to_results(calls, results, schemas))
    )
    keyed_entries = entries.withColumns(
        {
            "part": F.floor(F.col("turn") / turns_per_record),
            "alone": F.expr("if(turn IS NULL, xxhash64(messages), 0)"),
            "entry": F.struct("turn", "stage", "messages", "n_calls", "problems"),
        }
    )
    records = keyed_entries.groupBy("conv_id", "part", "alone").agg(
        F.sort_array(F.collect_set("entry")).alias("entries")
    )
    return records.selectExpr(
        "conv_id",
        "part",
        "bigint(size(flatten(entries.messages))) AS n_messages",
        "aggregate(entries.n_calls, 0L, (total, own) -> total + own) AS n_calls",
        "array_sort(array_distinct(flatten(entries.problems))) AS problems",
        "size(flatten(entries.problems)) = 0 AS valid",
        "to_json(struct(flatten(entries.messages) AS messages), map('ignoreNullFields', 'true')) "
        "AS json",
    )


def join_calls_to_results(
    calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Return each distinct call with its result's `content`, plus any orphan results.

    `arguments` are canonicalized if they parse, `waits_for` lists dependencies in the same turn,
    and `problems` lists validation errors. Conflicting results resolve to the minimum `content`.
    Null call ids never match.
    """
    distinct_calls = calls.selectExpr(
        "conv_id",
        "turn",
        "call_id",
        "name",
        "coalesce(to_json(try_parse_json(arguments)), arguments) AS arguments",
        "array_sort(array_distinct(coalesce(depends_on, array()))) AS depends_on",
    ).distinct()
    call_results = results.selectExpr(
        "conv_id", "call_id", "coalesce(content, '') AS content"
    )
    call_results = call_results.groupBy(
        _call_key("call_id").alias("answered"),
        F.expr("if(call_id IS NULL, content, '') AS apart"),
    ).agg(
        F.min("content").alias("content"),
        (F.min(F.xxhash64("content")) != F.max(F.xxhash64("content"))).alias(
            "conflicting"
        ),
    )
    join_condition = (_call_key("call_id") == F.col("answered")) & F.col(
        "call_id"
    ).isNotNull()
    joined = _with_dependencies(distinct_calls).join(
        call_results.hint("shuffle_hash"), join_condition, "full"
    )
    parsed = with_columns_no_pushdown(joined, value=F.try_parse_json("arguments"))

    is_call = F.col("depends_on").isNotNull()
    failed_checks = _failed_check_names(
        orphan_result=~is_call,
        missing_result=F.col("content").isNull(),
        conflicting_results=F.col("conflicting"),
        reused_id=F.col("uses") > 1,
        unmet_dependency=F.col("unmet"),
        missing_turn=is_call & F.col("turn").isNull(),
        unknown_tool=is_call & ~F.col("name").isin(*schemas).eqNullSafe(True),
        malformed_arguments=is_call & F.col("value").isNull(),
    )
    schema_violations = (
        F.when(F.col("name") == name, violations(F.col("value"), schema, name))
        for name, schema in schemas.items()
    )
    return parsed.select(
        F.coalesce("conv_id", "answered.conv_id").alias("conv_id"),
        "turn",
        F.coalesce("call_id", "answered.call_id").alias("call_id"),
        is_call.alias("is_call"),
        "name",
        "arguments",
        "content",
        F.coalesce("waits_for", F.array()).alias("waits_for"),
        F.concat(failed_checks, F.coalesce(*schema_violations, F.array())).alias(
            "problems"
        ),
    )


def _call_key(call_id_col: str) -> Column:
    """Build a conversation and call id join key. Unlike bare columns, struct fields match on null."""
    return F.struct("conv_id", F.col(call_id_col).alias("call_id"))


def _failed_check_names(**checks: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in checks.items()))
    )


def _with_dependencies(calls: DataFrame) -> DataFrame:
    """Add the call id count (`uses`), same-turn dependencies (`waits_for`) and an `unmet` flag."""
    id_stats = calls.filter("call_id IS NOT NULL").groupBy(
        _call_key("call_id").alias("id")
    )
    id_stats = id_stats.agg(
        F.min("turn").alias("first_turn"), F.count("*").alias("uses")
    )
    keyed_calls = calls.withColumns(
        {"id": _call_key("call_id"), "asker": F.struct("conv_id", "turn", "depends_on")}
    )
    deps = keyed_calls.select(
        "asker", "conv_id", F.explode("depends_on").alias("needed")
    )
    deps = lookup_join(
        deps.withColumn("id", _call_key("needed")), id_stats, "id", how="left"
    )
    resolved_deps = deps.groupBy("asker").agg(
        F.expr(
            "array_sort(collect_set(if(first_turn = asker.turn, needed, NULL))) AS waits_for"
        ),
        F.expr("bool_or(coalesce(first_turn > asker.turn, true)) AS unmet"),
    )
    calls_with_counts = lookup_join(
        keyed_calls, id_stats.drop("first_turn"), "id", how="left"
    )
    return lookup_join(calls_with_counts, resolved_deps, "asker", how="left")


def _message_struct(**fields: Column) -> Column:
    names = ("content", "role", "tool_call_id", "tool_calls")
    return F.struct(
        *(fields.get(name, F.lit(None)).alias(name) for name in names)
    ).cast(_MESSAGE_SCHEMA)


def _build_message_turns(messages: DataFrame) -> DataFrame:
    role = F.lower(F.trim("role"))
    stage = F.zeroifnull(F.array_position(F.lit(list(ROLES)), role))
    return messages.select(
        "conv_id",
        "turn",
        stage.alias("stage"),
        F.array(
            _message_struct(content=F.coalesce("text", F.lit("")), role=role)
        ).alias("messages"),
        F.lit(0).alias("n_calls"),
        _failed_check_names(
            unknown_role=stage == 0, missing_turn=F.col("turn").isNull()
        ).alias("problems"),
    )


def _build_tool_turns(joined_calls: DataFrame) -> DataFrame:
    call = F.struct(
        "call_id", "is_call", "name", "arguments", "content", "waits_for", "problems"
    )
    null_turn_key = F.when(F.col("turn").isNull(), F.xxhash64(call)).alias("alone")
    turns = joined_calls.groupBy("conv_id", "turn", null_turn_key).agg(
        F.sort_array(F.collect_list(call)).alias("calls")
    )
    turns = with_columns_no_pushdown(turns, sorted=_topological_sort(F.col("calls")))
    ordered_calls = F.concat("sorted.placed", "sorted.waiting")
    requests = F.transform(
        F.filter(ordered_calls, lambda entry: entry["is_call"]),
        lambda entry: F.struct(entry["arguments"], entry["call_id"], entry["name"]),
    )
    assistant_message = F.when(
        F.size(requests) > 0,
        _message_struct(role=F.lit("assistant"), tool_calls=requests),
    )
    tool_messages = F.transform(
        F.filter(ordered_calls, lambda entry: entry["content"].isNotNull()),
        lambda entry: _message_struct(
            content=entry["content"], role=F.lit("tool"), tool_call_id=entry["call_id"]
        ),
    )
    cycle_problems = _failed_check_names(dependency_cycle=F.size("sorted.waiting") > 0)
    return turns.select(
        "conv_id",
        "turn",
        F.lit(len(ROLES) + 1).alias("stage"),
        F.concat(F.array_compact(F.array(assistant_message)), tool_messages).alias(
            "messages"
        ),
        F.size(requests).alias("n_calls"),
        F.concat(F.flatten("calls.problems"), cycle_problems).alias("problems"),
    )


def _topological_sort(calls: Column) -> Column:
    """Sort calls into `placed` by layer (Kahn's algorithm). Calls blocked by cycles stay `waiting`."""

    def process_layer(state: Column, _: Column) -> Column:
        def split_ready_calls(pending_ids: Column) -> Column:
            def is_blocked(call: Column) -> Column:
                return F.arrays_overlap(call["waits_for"], pending_ids)

            ready = F.filter(state["waiting"], lambda call: ~is_blocked(call))
            return F.struct(
                F.concat(state["placed"], ready).alias("placed"),
                F.filter(state["waiting"], is_blocked).alias("waiting"),
            )

        next_state = let(
            F.array_compact(state["waiting"]["call_id"]), split_ready_calls
        )
        return F.when(F.size(state["waiting"]) > 0, next_state).otherwise(state)

    initial_state = F.struct(
        F.slice(calls, 1, 0).alias("placed"), calls.alias("waiting")
    )
    return F.aggregate(calls, initial_state, process_layer)
