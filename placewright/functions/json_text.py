"""JSON parsing with strict syntax validation and lenient type handling.

Spark's parsers stop after the first value, so they would accept `[] oops` as an array. The text is therefore parsed
inside a wrapper whose end sentinel is reached only if the text is exactly one JSON value.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from placewright.functions.reuse import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
_END_SENTINEL = "end_of_json_text"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Match up to the next comma or bracket outside a string, excluding and including that delimiter respectively.
_BEFORE_DELIMITER = rf'(?:{_STRING}|[^",\[\]{{}}]++)*+'
_THROUGH_DELIMITER = rf"{_BEFORE_DELIMITER}[,\[\]{{}}]"


def is_json(text: Column | str) -> Column:
    """Return whether the text is exactly one valid JSON value; false for null."""
    return evaluate_once(_parse_wrapped(text, "string"), _matches_schema).eqNullSafe(
        True
    )


def parse_json_value(text: Column | str, value_type: str) -> Column:
    """Parse JSON text as the given array or struct type; null if it is invalid or has a different top-level type.

    A nested value of the wrong type becomes null without affecting the rest. A `string` field accepts any value as
    text. A `variant` field keeps its JSON type and is SQL null only when absent. Text that matches the schema is
    parsed directly; anything else falls back to slower variant parsing.
    """
    wrapped_variant = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    )

    def unwrap_variant(variant: Column) -> Column:
        has_sentinel = F.try_variant_get(variant, "$[1]", "string") == _END_SENTINEL
        return F.when(has_sentinel, F.try_variant_get(variant, "$[0]", value_type))

    fallback = evaluate_once(wrapped_variant, unwrap_variant)
    return evaluate_once(
        _parse_wrapped(text, value_type),
        lambda wrapper: F.when(_matches_schema(wrapper), wrapper["pair"][0]).otherwise(
            fallback
        ),
    )


def parse_json_object(text: Column | str, fields: Mapping[str, str]) -> Column:
    """Parse a JSON object into a struct with the given field names and types, using `parse_json_value`."""
    return parse_json_value(text, struct_type(fields))


def struct_type(fields: Mapping[str, str]) -> str:
    """Build the DDL type string for a struct with the given field names and types."""
    return f"struct<{','.join(f'{name}:{data_type}' for name, data_type in fields.items())}>"


def variant_type(value: Column) -> Column:
    """Return the type name of a variant, such as STRING, BOOLEAN, or VOID for JSON null."""
    return F.schema_of_variant(value)


def json_string(value: Column) -> Column:
    """Return a variant's text if it is a JSON string, and null otherwise."""
    return F.when(variant_type(value) == "STRING", value.cast("string"))


def json_members(text: Column, target_names: Sequence[str] = ()) -> Column:
    """Split a valid JSON object into its top-level members, each with its `name` and its raw text in three parts.

    The parts are `indent`, `key` (quoted) and `rest` (from the colon onward). Values are extracted without parsing,
    so numbers of any size keep their precision.

    If `target_names` is given, adjacent members with other names may be merged, with the later ones included in the
    `rest` of the first. This avoids most of the work on wide objects.
    """

    def consume_token(state: Column, token: Column) -> Column:
        depth_delta = (
            F.when(token.endswith(","), 0)
            .when(token.endswith("{") | token.endswith("["), 1)
            .otherwise(-1)
        )
        is_complete = (state["depth"] == 0) & (depth_delta <= 0)
        member = F.concat(state["begun"], token)
        return F.struct(
            (state["depth"] + depth_delta).alias("depth"),
            F.when(is_complete, "").otherwise(member).alias("begun"),
            F.when(is_complete, F.concat(state["members"], F.array(member)))
            .otherwise(state["members"])
            .alias("members"),
        )

    def split_member(member: Column, key: Column) -> Column:
        name = F.when(
            key.contains("\\"), F.try_parse_json(key).cast("string")
        ).otherwise(F.btrim(key, F.lit('"')))
        indent = F.substring_index(member, '"', 1)
        prefix_length = F.length(indent) + F.length(key)
        rest = F.substr(member, prefix_length + 1, F.length(member) - prefix_length - 1)
        return F.struct(
            name.alias("name"),
            indent.alias("indent"),
            key.alias("key"),
            rest.alias("rest"),
        )

    pattern = (
        f"(?:{_other_member_pattern(target_names)})++|{_THROUGH_DELIMITER}"
        if target_names
        else _THROUGH_DELIMITER
    )
    tokens = F.regexp_extract_all(
        F.substr(text, F.instr(text, "{") + 1), F.lit(pattern), 0
    )
    initial_state = F.expr(
        "named_struct('depth', 0, 'begun', '', 'members', cast(array() AS array<string>))"
    )
    members = F.filter(
        F.aggregate(tokens, initial_state, consume_token)["members"],
        lambda member: member.contains(":"),
    )
    return F.transform(
        members,
        lambda member: evaluate_once(
            F.regexp_extract(member, _STRING, 0), lambda key: split_member(member, key)
        ),
    )


def _other_member_pattern(names: Sequence[str]) -> str:
    """Build a regex matching a scalar-valued member whose key has no escapes and is not in `names`."""
    excluded_keys = "|".join(re.escape(f'"{name}"') for name in names)
    return rf'\s*+(?!{excluded_keys})"[^"\\]*+"{_BEFORE_DELIMITER}[,}}]'


def _parse_wrapped(text: Column | str, value_type: str) -> Column:
    wrapper = F.concat(
        F.lit('{"pair":['), text, F.lit(f',null],"{_END_SENTINEL}":true}}')
    )
    return F.from_json(
        wrapper,
        f"pair array<{value_type}>, {_END_SENTINEL} boolean, misfit string",
        _STRICT_JSON_OPTIONS,
    )


def _matches_schema(wrapper: Column) -> Column:
    return (
        wrapper[_END_SENTINEL]
        & wrapper["misfit"].isNull()
        & (F.size(wrapper["pair"]) == 2)
    )
