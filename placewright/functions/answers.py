"""Column expressions for parsing geocoder responses and the stored JSON columns derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from placewright.functions.json_text import (
    parse_json_object,
    json_string,
    parse_json_value,
    struct_type,
)
from placewright.functions.reuse import evaluate_once

# Types that describe an address level rather than a place category. They are excluded from a result's types.
STRUCTURAL_TYPES = (
    "administrative_area_level_1",
    "administrative_area_level_2",
    "administrative_area_level_3",
    "administrative_area_level_4",
    "administrative_area_level_5",
    "continent",
    "country",
    "colloquial_area",
    "locality",
    "sublocality",
    "sublocality_level_1",
    "sublocality_level_2",
    "sublocality_level_3",
    "sublocality_level_4",
    "sublocality_level_5",
    "sublocality_area_level_1",
    "sublocality_area_level_2",
    "sublocality_area_level_3",
    "sublocality_area_level_4",
    "sublocality_area_level_5",
    "neighborhood",
    "political",
    "postal_code",
    "postal_town",
    "ward",
    "route",
    "premise",
)

# Supported fields of a geocoder result. Coordinates are kept as strings so that rounding uses the original digits.
_RESULT_FIELDS = {
    "address_components": "array<struct<long_name:string,short_name:string,types:array<string>>>",
    "formatted_address": "string",
    "geometry": "struct<location:struct<lat:{number},lng:{number}>,location_type:string>",
    "partial_match": "variant",
    "place_id": "string",
}

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
# Quotes inside JSON strings are escaped, so an unescaped "types" before a colon can only be a key.
_TYPES_KEY = r'"types"(?<!\\"types")\s*+:\s*+\['
_TYPES_LIST = rf'{_TYPES_KEY}((?:"{_STRING_CONTENT}"|[^"\[\]{{}}]++)*+[\[{{]?)'
_STRUCTURE = rf'{_TYPES_KEY}|"{_STRING_CONTENT}"|[\[\]{{}}]'


def parse_response_results(response: Column | str, *fields: str) -> Column:
    """Parse a response into an array of structs with the given fields; null unless it is a valid JSON array."""
    schema_template = (
        f"array<{struct_type({name: _RESULT_FIELDS[name] for name in fields})}>"
    )
    # Parsing a number as a string converts it to a double first, whereas a variant preserves its digits.
    return parse_json_value(response, schema_template.format(number="variant")).cast(
        schema_template.format(number="string")
    )


def component_type(component: str) -> str:
    """Map the table's name for an address component to the geocoder's component type."""
    return component.replace("admin_area", "administrative_area")


def is_ambiguous_match(result_count: Column) -> Column:
    """Return whether a response is ambiguous: false for one result, true for several, null for none."""
    return F.when(result_count >= 1, result_count > 1)


def is_partial_match(result: Column) -> Column:
    """Return whether the geocoder flagged a result as a partial match. Never null."""
    flag = result["partial_match"]
    return (json_string(flag).isNull() & (flag.cast("string") == "true")).eqNullSafe(
        True
    )


def first_result_types(response: Column, result_count: Column) -> Column:
    """Return the `result_types` of a response's first result, or null if there are no results.

    Most responses have a single result and are scanned directly. Extracting the first result requires another
    parse, which also decodes any Unicode-escaped letters.
    """
    can_scan_directly = (
        (result_count == 1)
        & ~response.contains(r"\u006")
        & ~response.contains(r"\u007")
    )
    # If the first result is a string, it would be extracted without quotes and its content misread as JSON.
    first_result = F.when(response.rlike(r'\A\s*\[\s*"'), "null").otherwise(
        F.get_json_object(response, "$[0]")
    )
    return evaluate_once(
        F.when(can_scan_directly, response).when(result_count > 0, first_result),
        result_types,
    )


def result_types(result_json: Column | str) -> Column:
    """Return the sorted distinct strings of all `types` arrays at any depth, excluding `STRUCTURAL_TYPES`."""

    def unescape(type_name: Column) -> Column:
        quoted = F.concat(F.lit('"'), type_name, F.lit('"'))
        return F.when(
            type_name.contains("\\"), F.try_parse_json(quoted).cast("string")
        ).otherwise(type_name)

    array_contents = F.array_join(
        F.regexp_extract_all(result_json, F.lit(_TYPES_LIST), 1), ","
    )
    # The regex stops at the opening bracket of a nested array or object. Use the stack-based parser only in that case.
    fallback = _extract_type_strings(result_json)
    quoted_types = evaluate_once(
        array_contents,
        lambda text: F.when(
            text.contains("[") | text.contains("{"), fallback
        ).otherwise(text),
    )
    type_names = F.transform(
        F.regexp_extract_all(quoted_types, F.lit(f'"({_STRING_CONTENT})"'), 1), unescape
    )
    return F.sort_array(
        F.array_distinct(
            F.filter(type_names, lambda type_name: ~type_name.isin(*STRUCTURAL_TYPES))
        )
    )


def _extract_type_strings(json_text: Column | str) -> Column:
    """Extract the quoted strings that are direct elements of `types` arrays, tracking nesting with a stack."""

    def consume_token(state: Column, token: Column) -> Column:
        stack = state["in_types"]
        is_opening = token.endswith("[") | (token == "{")
        return (
            F.when(
                is_opening,
                state.withField(
                    "in_types", F.array_prepend(stack, token.startswith('"'))
                ),
            )
            .when(
                token.isin("]", "}"),
                state.withField("in_types", F.slice(stack, 2, F.size(stack))),
            )
            .when(
                F.get(stack, 0),
                state.withField("strings", F.concat(state["strings"], token)),
            )
            .otherwise(state)
        )

    initial_state = F.expr("named_struct('in_types', array(false), 'strings', '')")
    return F.aggregate(
        F.regexp_extract_all(json_text, F.lit(_STRUCTURE), 0),
        initial_state,
        consume_token,
    )["strings"]


def parse_location_type(location_type: Column | str) -> Column:
    """The word in a stored location_type such as `{"types": "ROOFTOP"}`; null if there is none."""
    return evaluate_once(
        parse_json_object(location_type, {"types": "variant"})["types"], json_string
    )


def parse_result_types(result_type: Column | str) -> Column:
    """Parse a stored result_type into sorted, distinct, lowercase types; empty if it contains no array."""
    raw_types = parse_json_object(result_type, {"types": "array<variant>"})["types"]
    lowercase_types = F.array_compact(
        F.transform(raw_types, lambda raw_type: F.lower(json_string(raw_type)))
    )
    return F.coalesce(
        F.sort_array(F.array_distinct(lowercase_types)), F.array().cast("array<string>")
    )
