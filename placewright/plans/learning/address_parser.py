"""Parse raw addresses into parts with a token classifier trained on geocoder responses."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placewright.functions.reuse import evaluate_once, with_column_evaluated_once
from placewright.functions.text import normalize_text, shape
from placewright.operators.features import (
    is_sampled,
    fit_and_save,
    held_out,
    positional_terms,
    with_features,
)
from placewright.progress import log_progress
from placewright.schemas import KEY
from placewright.scratch import materialize, materialize_with_count
from placewright.settings import DETERMINISTIC_SETTINGS, Settings
from placewright.sources.workspace import Workspace

# Source columns for each address part. A token's label is the 1-based index of its part here, or 0 for none.
PART_SOURCE_COLUMNS = {
    "house_number": ["long_street_number"],
    "street": ["long_route", "short_route"],
    "locality": ["long_locality", "long_postal_town"],
    "postal_code": ["long_postal_code"],
}
_TOKEN_PATTERN = r"[^\s\p{Z},;]+"
_SEPARATOR_PATTERN = r"[\s\p{Z},;]*"
_SEGMENT_BREAK_PATTERN = r"[,;\n]"
_NUM_FEATURES = 1 << 15
# Number of neighbouring tokens on each side of the context window.
_CONTEXT_RADIUS = 2
_TRAINING_FILTER = "is_training AND token IS NOT NULL"


def learn_address_parser(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Parse addresses without a place_id into house number, street, locality and postal code.

    No manual labels are needed: tokens of geocoded addresses are labelled by matching them against the geocoder's
    components, and a classifier is trained to predict the label from each token and its context. Held-out
    geocoded rows are also parsed (`is_test`), and their agreement rate with the geocoder is logged per part.
    Training uses a deterministic sample capped at roughly `training_rows` addresses. Every row that is held out
    or has no place_id is parsed.
    """
    workspace = Workspace(spark, data_dir, settings)
    is_geocoded = F.col("place_id").isNotNull()
    has_text = F.col("location").isNotNull()
    example_count = (
        workspace.locations().filter(has_text & is_geocoded & ~held_out()).count()
    )
    rows = (
        workspace.read_spread("ref_location")
        .withColumns(
            {
                "is_test": is_geocoded & held_out(),
                "is_training": is_geocoded & ~held_out(),
            }
        )
        .filter(
            has_text
            & (
                ~F.col("is_training")
                | is_sampled(settings.training_rows, example_count)
            )
        )
    )
    tokens, training_count = materialize_with_count(
        with_features(_tokenize_addresses(rows), _terms(), _NUM_FEATURES).select(
            KEY,
            "is_test",
            "is_training",
            "position",
            F.col("token.text").alias("token"),
            _token_label(),
            "features",
        ),
        where=_TRAINING_FILTER,
    )
    inference_tokens = tokens.filter("NOT is_training")
    if training_count:
        estimator = LogisticRegression(
            family="multinomial", regParam=1e-4, standardization=False, maxIter=20
        )
        model = fit_and_save(
            estimator,
            tokens.filter(_TRAINING_FILTER),
            training_count,
            workspace.model_path("address_parser"),
        )
        parsed = materialize(_assemble_address_parts(model.transform(inference_tokens)))
    else:
        parsed = _assemble_address_parts(
            inference_tokens.withColumn("prediction", F.lit(0.0))
        )
    agreement = parsed.filter("is_test").selectExpr(
        *[
            f"avg(int({part} <=> expected_{part})) {part}"
            for part in PART_SOURCE_COLUMNS
        ]
    )
    log_progress("learn_address_parser", **agreement.first().asDict())
    return parsed.select(KEY, "is_test", *PART_SOURCE_COLUMNS)


def _tokenize_addresses(rows: DataFrame) -> DataFrame:
    """Return one row per `token` with its `position` and `token_count`, or one null token if an address has none.

    `context` holds the token and its neighbours, and `spellings` holds the geocoder's words for each part.
    """

    def build_token_struct(raw_token: Column) -> Column:
        text = F.regexp_extract(raw_token, _TOKEN_PATTERN, 0).alias("text")
        break_marker = F.when(raw_token.rlike(_SEGMENT_BREAK_PATTERN), ",").otherwise(
            ""
        )
        return evaluate_once(
            normalize_text(raw_token),
            lambda word: F.struct(
                text,
                word.alias("word"),
                F.concat(shape(word), break_marker).alias("shape"),
            ),
        )

    def extract_normalized_words(columns: list[str]) -> Column:
        return F.transform(
            F.array_distinct(F.split(F.concat_ws(" ", *columns), " ")),
            lambda word: normalize_text(word),
        )

    raw_tokens = F.regexp_extract_all(
        "location", F.lit(_TOKEN_PATTERN + _SEPARATOR_PATTERN), 0
    )
    tokenized = with_column_evaluated_once(
        rows, "tokens", F.transform(raw_tokens, build_token_struct)
    )
    with_spellings = with_column_evaluated_once(
        tokenized,
        "spellings",
        F.array(*map(extract_normalized_words, PART_SOURCE_COLUMNS.values())),
    )
    context_sql = ", ".join(
        f"get(tokens, place + ({offset}))"
        for offset in range(-_CONTEXT_RADIUS, _CONTEXT_RADIUS + 1)
    )
    context_windows = F.expr(
        f"transform(tokens, (token, place) -> array({context_sql}))"
    )
    return (
        with_spellings.withColumn("token_count", F.size("tokens"))
        .select("*", F.posexplode_outer(context_windows).alias("position", "context"))
        .withColumn("token", F.col("context")[_CONTEXT_RADIUS])
    )


def _terms() -> Column:
    """Build a token's feature terms: position, length, and the words, suffixes and shapes in its context window."""

    def context_field_sql(offset: int, field: str) -> str:
        return f"context[{_CONTEXT_RADIUS + offset}].{field}"

    def shape_trigram_sql(start: int) -> str:
        return f"concat_ws('|', {', '.join(context_field_sql(offset, 'shape') for offset in range(start, start + 3))})"

    return positional_terms(
        *[
            context_field_sql(offset, field)
            for offset in range(-_CONTEXT_RADIUS, _CONTEXT_RADIUS + 1)
            for field in ("word", "shape")
        ],
        *[
            f"right({context_field_sql(offset, 'word')}, {length})"
            for offset in (-1, 0, 1)
            for length in (1, 3)
        ],
        *[shape_trigram_sql(start) for start in (-2, -1, 0)],
        "least(position, 6)",
        "least(token_count - position, 6)",
        "length(token.word)",
    )


def _token_label() -> Column:
    """Label a token with the first part whose spellings match it. Only long words without digits are fuzzy-matched."""
    max_edit_distance = (
        "if(length(token.word) >= 6 AND NOT contains(token.shape, '9'), 2, 0)"
    )
    when_clauses = " ".join(
        f"WHEN exists(spellings[{part_index}], word -> levenshtein(word, token.word, {max_edit_distance}) >= 0) THEN {part_index + 1}"
        for part_index in range(len(PART_SOURCE_COLUMNS))
    )
    return F.expr(
        f"double(CASE WHEN token.word = '' THEN 0 {when_clauses} ELSE 0 END) AS label"
    )


def _assemble_address_parts(tagged_tokens: DataFrame) -> DataFrame:
    """Concatenate each address's tokens into parts, both by prediction and by label (the `expected_` columns)."""

    def concat_tokens_sql(label_field: str, label: int) -> str:
        return f"nullif(array_join(filter(tokens, item -> item.{label_field} = {label}).token, ' '), '')"

    return (
        tagged_tokens.groupBy(KEY, "is_test")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(position, token, prediction, label))) AS tokens"
            )
        )
        .selectExpr(
            KEY,
            "is_test",
            *[
                f"{concat_tokens_sql('prediction', label)} AS {part}"
                for label, part in enumerate(PART_SOURCE_COLUMNS, 1)
            ],
            *[
                f"{concat_tokens_sql('label', label)} AS expected_{part}"
                for label, part in enumerate(PART_SOURCE_COLUMNS, 1)
            ],
        )
    )
