"""Classifiers that use only the raw address text."""

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placewright.functions.reuse import with_column_evaluated_once
from placewright.functions.text import normalize_text, shape, trigrams
from placewright.operators.features import (
    fit_and_save,
    held_out,
    positional_terms,
    namespaced_terms,
    with_features,
)
from placewright.progress import log_progress
from placewright.schemas import KEY
from placewright.scratch import materialize, materialize_with_count
from placewright.settings import DETERMINISTIC_SETTINGS, Settings
from placewright.sources.workspace import Workspace

_TRAINING_FILTER = "truth IS NOT NULL AND NOT is_test"


def predict_country(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Predict the country of addresses that are missing one, so that they can be grouped and routed.

    Trains Naive Bayes on words, character trigrams and word shapes, which capture suffixes and postal code
    patterns. Held-out rows are also scored, and their accuracy is logged.
    """
    workspace = Workspace(spark, data_dir, settings)
    training_df, training_count, inference_df = _prepare_datasets(
        workspace, F.col("short_country"), _country_terms()
    )
    if not training_count:
        return inference_df.selectExpr(
            KEY, "is_test", "truth AS predicted_country"
        ).limit(0)
    label_indexer = StringIndexer(
        inputCol="truth", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(training_df)
    model = NaiveBayes(smoothing=0.05, probabilityCol="", rawPredictionCol="").fit(
        label_indexer.transform(training_df)
    )
    label_converter = IndexToString(
        inputCol="prediction",
        outputCol="predicted_country",
        labels=label_indexer.labels,
    )
    predictions = materialize(
        label_converter.transform(model.transform(inference_df)).drop("features")
    )
    test_count, accuracy = (
        predictions.filter("is_test")
        .selectExpr("count(*)", "avg(int(predicted_country = truth))")
        .first()
    )
    log_progress("predict_country", test_rows=test_count, accuracy=accuracy)
    return predictions.select(KEY, "is_test", "predicted_country")


def predict_empty_answer(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Estimate the probability that geocoding an address returns no results, so that it can be cleaned first.

    Trains logistic regression on the structure and words of the text. Held-out rows are also scored, and their
    area under the ROC curve is logged.
    """
    workspace = Workspace(spark, data_dir, settings)
    training_df, training_count, inference_df = _prepare_datasets(
        workspace, (F.col("result_count") == 0).cast("double"), _risk_terms()
    )
    if not training_count:
        return inference_df.selectExpr(KEY, "is_test", "truth AS empty_risk").limit(0)
    estimator = LogisticRegression(
        labelCol="truth",
        family="binomial",
        regParam=0.005,
        standardization=False,
        maxIter=20,
    )
    model = fit_and_save(
        estimator, training_df, training_count, workspace.model_path("empty_answer")
    )
    # Round for reproducibility: further digits depend on the order in which task gradients are summed.
    risk = F.round(vector_to_array(F.col("probability"))[1], 6).alias("empty_risk")
    predictions, test_count = materialize_with_count(
        model.transform(inference_df).select(KEY, "is_test", risk, "truth"), "is_test"
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="empty_risk", labelCol="truth"
    )
    auc = evaluator.evaluate(predictions.filter("is_test")) if test_count else None
    log_progress("predict_empty_answer", test_rows=test_count, area_under_roc=auc)
    return predictions.drop("truth")


def _prepare_datasets(
    workspace: Workspace, label: Column, terms: Column
) -> tuple[DataFrame, int, DataFrame]:
    """Return the training set, its row count, and the inference set of all other rows with an address.

    Both DataFrames have the key, `truth`, `is_test` and `features`. `terms` may reference the normalized
    address in `text`.
    """
    addresses = workspace.read_spread("ref_location").filter("location IS NOT NULL")
    featurized = with_features(
        with_column_evaluated_once(addresses, "text", normalize_text("location")), terms
    ).select(
        KEY,
        label.alias("truth"),
        (label.isNotNull() & held_out()).alias("is_test"),
        "features",
    )
    examples, training_count = materialize_with_count(featurized, _TRAINING_FILTER)
    return (
        examples.filter(_TRAINING_FILTER),
        training_count,
        examples.filter(f"NOT ({_TRAINING_FILTER})"),
    )


def _word_terms() -> Column:
    return F.concat(
        namespaced_terms("word", F.split("text", " ")),
        namespaced_terms("shape", F.split(shape("text"), " ")),
    )


def _country_terms() -> Column:
    return F.concat(
        _word_terms(), namespaced_terms("gram", trigrams(F.concat("text", F.lit(" "))))
    )


def _risk_terms() -> Column:
    """Build feature terms for predicting an empty response.

    Geocoding fails when the town is missing or there are extra leading lines, which is reflected in the
    address's length and its first and last words.
    """
    structural_terms = positional_terms(
        "least(size(split(text, ' ')), 16)",
        "least(regexp_count(location, '[,;\\n]'), 8)",
        "substring_index(text, ' ', 1)",
        "substring_index(text, ' ', -1)",
        "right(text, 3)",
    )
    return F.concat(_word_terms(), structural_terms)
