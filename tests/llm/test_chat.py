"""Chat formatting tests. All messages, tool calls and tool results are synthetic."""

from __future__ import annotations

import json
import random
from graphlib import TopologicalSorter

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_rows
from tillhouse.functions.columns import create_literal_df
from tillhouse.llm.chat import format_chats
from tillhouse.llm.json_schema import violations

TURN_COLUMNS = {"conv_id": "bigint", "turn": "bigint"}
MESSAGE_COLUMNS = TURN_COLUMNS | {"role": "string", "text": "string"}
CALL_COLUMNS = (
    TURN_COLUMNS
    | dict.fromkeys(("call_id", "name", "arguments"), "string")
    | {"depends_on": "array<string>"}
)
RESULT_COLUMNS = {"conv_id": "bigint", "call_id": "string", "content": "string"}
TOOL_SCHEMAS = {
    "add": {
        "type": "object",
        "properties": {"a": {"type": "number"}},
        "required": ["a"],
    }
}
VALID_ARGUMENTS = '{"a": 1}'


@pytest.fixture
def formatted(spark):
    def format_and_collect(messages=(), calls=(), results=(), **options):
        extra = {
            name: F.lit(name)
            for name in ("id", "value", "part", "stage", "json", "problems")
        }
        logs = zip(
            (messages, calls, results), (MESSAGE_COLUMNS, CALL_COLUMNS, RESULT_COLUMNS)
        )
        dfs = (
            create_literal_df(spark, *log).withColumns(extra).repartition(2)
            for log in logs
        )
        return format_chats(*dfs, TOOL_SCHEMAS, **options).collect()

    return format_and_collect


def test_serializes_conversation_as_canonical_json(formatted):
    messages = [
        (1, 2, "assistant", "Three."),
        (1, 0, " User", 'Say "é"\n'),
        (1, 0, "system", None),
    ]
    calls = [
        (1, 1, "c1", "add", '{ "z": [1.50, {"y": null, "x": true}],\n"a": 2 }', ["c2"])
    ]
    calls += [
        (1, 1, "c2", "add", VALID_ARGUMENTS, None),
        (1, 1, "c2", "add", '{"a":1}', []),
    ]
    (record,) = formatted(
        messages * 2, calls, [(1, "c1", "3"), (1, "c2", "1"), (1, "c2", "1")]
    )
    expected_calls = [
        {"arguments": '{"a":1}', "id": "c2", "name": "add"},
        {
            "arguments": '{"a":2,"z":[1.5,{"x":true,"y":null}]}',
            "id": "c1",
            "name": "add",
        },
    ]
    expected = [
        {"role": "system", "content": ""},
        {"role": "user", "content": 'Say "é"\n'},
        {"role": "assistant", "tool_calls": expected_calls},
        {"role": "tool", "tool_call_id": "c2", "content": "1"},
        {"role": "tool", "tool_call_id": "c1", "content": "3"},
        {"role": "assistant", "content": "Three."},
    ]
    expected_json = json.dumps(
        {"messages": expected},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    assert tuple(record) == (1, 0, 6, 2, [], True, expected_json)


def test_sorts_tool_calls_topologically(formatted, scattered):
    rng, calls, expected = random.Random(11), [], {}
    for conv_id in range(40):
        ids = [f"c{n}" for n in rng.sample(range(99), rng.randint(1, 12))]
        dag = {
            call_id: rng.sample(ids[:i], rng.randint(0, min(i, 3)))
            for i, call_id in enumerate(ids)
        }
        calls += [
            (conv_id, 5, call_id, "add", VALID_ARGUMENTS, deps)
            for call_id, deps in dag.items()
        ]
        sorter, expected[conv_id] = TopologicalSorter(dag), []
        sorter.prepare()
        while ready := sorted(sorter.get_ready()):
            expected[conv_id] += ready
            sorter.done(*ready)
    records = formatted(
        calls=calls, results=[(call[0], call[2], call[2]) for call in calls]
    )
    responses = {
        row.conv_id: json.loads(row.json)["messages"][1:]
        for row in records
        if row.valid
    }
    assert {
        conv_id: [m["content"] for m in msgs] for conv_id, msgs in responses.items()
    } == expected


def test_reports_each_validation_error_without_dropping_data(formatted):
    cases = {
        "unknown_tool": [(0, "c", None, VALID_ARGUMENTS, None)],
        "malformed_arguments": [(0, "c", "add", '{"a": ', None)],
        "add.a: type": [(0, "c", "add", '{"a": "1"}', None)],
        "dependency_cycle": [(0, "c", "add", VALID_ARGUMENTS, ["c"])],
        "unmet_dependency": [(0, "c", "add", VALID_ARGUMENTS, ["gone", None])],
        "reused_id": [
            (0, "c", "add", VALID_ARGUMENTS, None),
            (1, "c", "add", VALID_ARGUMENTS, None),
        ],
        "missing_turn": [(None, "c", "add", VALID_ARGUMENTS, None)],
        "missing_result": [
            (0, "c", "add", VALID_ARGUMENTS, None),
            (1, None, "add", VALID_ARGUMENTS, ["c"]),
        ],
        "orphan_result": [],
        "conflicting_results": [(0, "c", "add", VALID_ARGUMENTS, None)],
    }
    ids = dict(zip(cases, [*range(len(cases) - 1), None]))
    calls = [
        (ids[error], *call)
        for error, case_calls in cases.items()
        for call in case_calls
    ]
    results = [(conv_id, "c", "done") for conv_id in ids.values()] + [
        (None, "c", None),
        (50, None, "lost"),
    ]
    records = formatted(
        [(51, 0, None, "who?"), (52, None, "user", "when?")], calls, results
    )
    other_errors = {50: ["orphan_result"], 51: ["unknown_role"], 52: ["missing_turn"]}
    assert {row.conv_id: row.problems for row in records} == {
        conv_id: [error] for error, conv_id in ids.items()
    } | other_errors
    assert sum(row.n_calls for row in records) == len(calls)


def test_splits_long_conversation_into_multiple_records(formatted):
    texts = [str(turn) * (200_000 if turn == 7 else 1) for turn in range(25)]
    records = formatted(
        [(1, n, "user", text) for n, text in enumerate(texts)], turns_per_record=10
    )
    assert [(row.part, row.n_messages) for row in sorted(records)] == [
        (0, 10),
        (1, 10),
        (2, 5),
    ]
    assert [
        m["content"]
        for row in sorted(records)
        for m in json.loads(row.json)["messages"]
    ] == texts


def test_empty_input_returns_no_records(formatted):
    assert formatted() == []


def test_validates_json_schema_keywords(spark):
    schema = {
        "type": "object",
        "required": ["n"],
        "additionalProperties": False,
        "properties": {
            "n": {"type": "integer", "minimum": 1, "maximum": 3},
            "s": {
                "type": ["string", "null"],
                "minLength": 2,
                "maxLength": 3,
                "pattern": "^a",
            },
            "list": {
                "type": "array",
                "items": {"properties": {"e": {"enum": ["x", 1]}}},
            },
        },
    }
    cases = {
        '{"n": 3.0, "s": null, "list": [{"e": 1}, {"e": "x"}, 4]}': (),
        "[]": ("$: type",),
        '{"N": 1}': ("$.n: required", "$: additionalProperties"),
        '{"n": 0.5}': ("$.n: type", "$.n: minimum"),
        '{"n": "9", "s": "b"}': ("$.n: type", "$.s: minLength", "$.s: pattern"),
        '{"n": 4, "s": "abcd"}': ("$.n: maximum", "$.s: maxLength"),
        '{"n": true, "list": [{"e": "1"}, {"e": null}]}': (
            "$.n: type",
            "$.list[].e: enum",
        ),
        '{"n": null, "list": {}}': ("$.n: type", "$.list: type"),
    }
    df = create_literal_df(spark, zip(cases), {"text": "string"})
    assert (
        dict(
            collect_rows(
                df.withColumn("found", violations(F.parse_json("text"), schema))
            )
        )
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        violations(F.parse_json("text"), {"oneOf": []})
