"""Flatten nested JSON geocoder responses into address columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewright.functions.answers import (
    parse_response_results,
    component_type,
    first_result_types,
    is_ambiguous_match,
)
from placewright.functions.reuse import with_column_evaluated_once
from placewright.schemas import RESPONSE_COLUMNS, COORDINATE, WRITTEN_PARTS


def with_results(df: DataFrame, response_col: str, *fields: str) -> DataFrame:
    """Parse the given response fields into `results` (null unless the response is a valid list) and `first_result`."""
    parsed_df = with_column_evaluated_once(
        df, "results", parse_response_results(response_col, *fields)
    )
    return parsed_df.withColumn("first_result", F.get("results", 0))


def flatten(
    df: DataFrame,
    response_col: str = "response",
    parts: tuple[str, ...] = WRITTEN_PARTS,
) -> DataFrame:
    """Flatten the response in `response_col` into top-level columns, replacing any with the same name.

    `failed` flags a response that is not a JSON list, which is treated as empty. `result_count` and `partial_match`
    describe the list. The rest come from its first result: `formatted_address`, `place_id`, `location_precision`,
    `latitude` and `longitude` as strings, the `result_types` array, and a long_ and short_ column for each of
    `parts`. Components are matched on their first type; if several share a type, the last one is used.
    """
    parsed_df = with_results(
        df,
        response_col,
        "address_components",
        "formatted_address",
        "geometry",
        "place_id",
    )
    reversed_df = parsed_df.withColumn(
        "_components", F.reverse("first_result.address_components")
    )
    with_types_df = with_column_evaluated_once(
        reversed_df,
        "_types",
        F.expr("transform(_components, component -> get(component.types, 0))"),
    )
    flat_exprs = {
        "failed": "results IS NULL",
        "result_count": "coalesce(array_size(results), 0)",
        "formatted_address": "first_result.formatted_address",
        "place_id": "first_result.place_id",
        "location_precision": "first_result.geometry.location_type",
        "latitude": "first_result.geometry.location.lat",
        "longitude": "first_result.geometry.location.lng",
    }
    for form in ("long", "short"):
        for part in parts:
            position = f"int(array_position(_types, '{component_type(part)}'))"
            flat_exprs[f"{form}_{part}"] = (
                f"get(_components, {position} - 1).{form}_name"
            )
    passthrough_cols = [f"`{name}`" for name in df.columns if name not in flat_exprs]
    result_count = F.col("result_count")
    return with_types_df.selectExpr(
        *passthrough_cols, *[f"{expr} AS {name}" for name, expr in flat_exprs.items()]
    ).withColumns(
        {
            "partial_match": is_ambiguous_match(result_count),
            "result_types": first_result_types(F.col(response_col), result_count),
        }
    )


def stored_coordinates() -> dict[str, Column]:
    """Cast latitude and longitude to the table's type: six decimals, rounded half away from zero, null on overflow."""
    return {
        name: F.col(name).try_cast(COORDINATE) for name in ("latitude", "longitude")
    }


def with_message_fields(df: DataFrame, response_col: str = "response") -> DataFrame:
    """Replace `response_col` with `failed` and the 31 response fields in the result message format."""
    unrounded_coordinates = {
        name: F.col(name).try_cast("double") for name in ("latitude", "longitude")
    }
    return _with_answer(df, response_col, unrounded_coordinates, no_types="[]")


def with_answer_columns(df: DataFrame, response_col: str = "response") -> DataFrame:
    """Replace `response_col` with `failed` and the 31 response columns in the location table schema."""
    return _with_answer(df, response_col, stored_coordinates(), no_types="{}")


def _with_answer(
    df: DataFrame, response_col: str, coordinates: dict[str, Column], no_types: str
) -> DataFrame:
    json_exprs = {
        "enrichment_api_response": f"if(failed, '[]', {response_col})",
        "result_type": f"if(result_count = 0, '{no_types}', to_json(map('types', coalesce(result_types, array()))))",
        "location_type": "if(location_precision IS NULL, NULL, to_json(map('types', location_precision)))",
    }
    passthrough_cols = [
        f"`{name}`"
        for name in df.columns
        if name != response_col and name not in RESPONSE_COLUMNS
    ]
    return (
        flatten(df, response_col)
        .withColumns(
            coordinates | {name: F.expr(expr) for name, expr in json_exprs.items()}
        )
        .selectExpr(*passthrough_cols, "failed", *RESPONSE_COLUMNS)
    )
