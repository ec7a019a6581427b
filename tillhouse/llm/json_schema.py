"""JSON Schema validation of variant values using column expressions."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import any_of

_SUPPORTED_KEYWORDS = {
    "type",
    "enum",
    "minimum",
    "maximum",
    "minLength",
    "maxLength",
    "pattern",
    "items",
}
_SUPPORTED_KEYWORDS |= {
    "properties",
    "required",
    "additionalProperties",
    "title",
    "description",
    "default",
}

# Maps each JSON type to a regex for the start of its `schema_of_variant` output.
_TYPE_PATTERNS = {
    "array": "ARRAY",
    "boolean": "BOOLEAN",
    "integer": "BIGINT|DECIMAL|DOUBLE",
    "null": "VOID",
    "number": "BIGINT|DECIMAL|DOUBLE",
    "object": "OBJECT",
    "string": "STRING",
}


def violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Return the distinct schema violations as `path: keyword` strings. A SQL null has none.

    Unsupported keywords raise `ValueError` so that a schema is never only partially enforced.
    """
    if unsupported := set(schema) - _SUPPORTED_KEYWORDS:
        raise ValueError(
            f"unsupported schema keywords at {path}: {sorted(unsupported)}"
        )
    keyword_errors = [
        F.when(is_violated, f"{path}{rule}")
        for rule, is_violated in _keyword_checks(value, schema)
    ]
    errors = [F.array_compact(F.array(F.lit(None).cast("string"), *keyword_errors))]
    for name, subschema in schema.get("properties", {}).items():
        errors.append(
            violations(_object_properties(value)[name], subschema, f"{path}.{name}")
        )
    if "items" in schema:
        items = F.try_variant_get(value, "$", "array<variant>")
        item_errors = F.transform(
            items, lambda item: violations(item, schema["items"], f"{path}[]")
        )
        errors.append(F.coalesce(F.flatten(item_errors), F.array()))
    return F.array_distinct(F.concat(*errors))


def _object_properties(value: Column) -> Column:
    return F.try_variant_get(value, "$", "map<string, variant>")


def _has_type(value: Column, type_name: str) -> Column:
    matches_type = F.schema_of_variant(value).rlike(f"^({_TYPE_PATTERNS[type_name]})")
    if type_name == "integer":
        return matches_type & (F.try_variant_get(value, "$", "double") % 1 == 0)
    return matches_type


def _keyword_checks(value: Column, schema: Mapping) -> Iterator[tuple[str, Column]]:
    number = F.when(_has_type(value, "number"), F.try_variant_get(value, "$", "double"))
    text = F.when(_has_type(value, "string"), F.try_variant_get(value, "$", "string"))
    property_names = F.map_keys(_object_properties(value))
    if "type" in schema:
        allowed_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield ": type", ~any_of(_has_type(value, name) for name in allowed_types)
    if "enum" in schema:
        allowed_values = (
            F.to_json(F.parse_json(F.lit(json.dumps(option))))
            for option in schema["enum"]
        )
        yield ": enum", ~F.to_json(value).isin(*allowed_values)
    if "minimum" in schema:
        yield ": minimum", number < schema["minimum"]
    if "maximum" in schema:
        yield ": maximum", number > schema["maximum"]
    if "minLength" in schema:
        yield ": minLength", F.length(text) < schema["minLength"]
    if "maxLength" in schema:
        yield ": maxLength", F.length(text) > schema["maxLength"]
    if "pattern" in schema:
        yield ": pattern", ~text.rlike(schema["pattern"])
    for name in schema.get("required", ()):
        yield f".{name}: required", ~F.array_contains(property_names, name)
    if schema.get("additionalProperties") is False:
        declared_names = F.lit(list(schema.get("properties", {}))).cast("array<string>")
        yield ": additionalProperties", F.size(
            F.array_except(property_names, declared_names)
        ) > 0
