"""Tests for the ML jobs: model quality on held-out rows, and behaviour with little or no training data."""

import math
from dataclasses import replace
from decimal import Decimal
from statistics import fmean
from unittest.mock import patch

import pytest

from placewright import plans
from placewright.plans.learning import address_parser
from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    add_rows,
    answered,
    collect_by_key,
    location,
    query,
    unit_vector,
)

MODELS = [
    plans.learn_address_parser,
    plans.learn_point_regions,
    plans.predict_country,
    plans.predict_empty_answer,
]
parametrize_models = pytest.mark.parametrize(
    "job", MODELS, ids=lambda job: job.__name__
)


def column(data, expr):
    return dict(
        query(
            data,
            f"SELECT location_hash, {expr} FROM ref_location WHERE location IS NOT NULL",
        ).fetchall()
    )


def assert_covers_unlabelled_and_held_out(predictions, labels):
    expected = {
        key: label is not None
        for key, label in labels.items()
        if label is None or key[-1] in "012"
    }
    assert {key: is_test for key, (is_test, _) in predictions.items()} == expected


def test_predicts_country_from_address_text(spark, sample_data, reports):
    countries = column(sample_data, "short_country")
    predictions = collect_by_key(
        plans.predict_country(spark, sample_data), ["is_test", "predicted_country"]
    )
    assert_covers_unlabelled_and_held_out(predictions, countries)
    accuracy = fmean(
        country == countries[key]
        for key, (is_test, country) in predictions.items()
        if is_test
    )
    assert accuracy >= 0.9
    assert reports("predict_country")[0]["accuracy"] == pytest.approx(accuracy)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        answered("a", short_country="XA"),
        answered("b1", short_country="XB"),
        location("c", location=""),
    ]
    predictions_df = plans.predict_country(spark, add_rows(tmp_path, ref_location=rows))
    assert collect_by_key(predictions_df, "predicted_country") == {
        "b1": "XA",
        "c": "XA",
    }


def test_empty_responses_get_higher_risk_scores(spark, sample_data, reports):
    is_empty = column(sample_data, "result_count = 0")
    predictions = collect_by_key(
        plans.predict_empty_answer(spark, sample_data), ["is_test", "empty_risk"]
    )
    assert_covers_unlabelled_and_held_out(predictions, is_empty)
    assert all(0 <= risk <= 1 for _, risk in predictions.values())
    positive_scores, negative_scores = (
        [risk for key, (_, risk) in predictions.items() if is_empty[key] is label]
        for label in (True, False)
    )
    auc = fmean(
        (a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores
    )
    assert auc >= 0.65
    assert reports("predict_empty_answer")[0]["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )


def test_parsed_components_match_geocoder_when_present_in_address(spark, sample_data):
    parsed_df = plans.learn_address_parser(spark, sample_data)
    assert set(collect_by_key(parsed_df.filter("NOT is_test"), "street")) == {
        key
        for key, place_id in column(sample_data, "place_id").items()
        if place_id is None
    }
    columns = {
        "house_number": "street_number",
        "street": "route",
        "locality": "locality",
        "postal_code": "postal_code",
    }
    for component, name in columns.items():
        expected = column(
            sample_data,
            f"if(contains(lower(location), lower(long_{name})), lower(long_{name}), NULL)",
        )
        actual = collect_by_key(parsed_df.filter("is_test"), component)
        assert (
            fmean(
                (text or "").lower() == expected[key]
                for key, text in actual.items()
                if expected[key]
            )
            >= 0.85
        ), component


def test_parser_trains_on_bounded_sample_and_parses_all_targets(
    spark, settings, tmp_path
):
    examples = [
        answered(f"{i}a", location="1 Elm", long_street_number="1") for i in range(1000)
    ]
    targets = [location(f"{i}b", location="7 Elm") for i in range(200)]
    data = add_rows(tmp_path, ref_location=examples + targets)
    with patch.object(
        address_parser, "fit_and_save", wraps=address_parser.fit_and_save
    ) as fit_spy:
        parsed_df = plans.learn_address_parser(
            spark, data, replace(settings, training_rows=100)
        )
    assert (
        70
        <= fit_spy.call_args.args[1].select("location_hash").distinct().count()
        <= 130
    )
    assert list(collect_by_key(parsed_df, "house_number").values()) == ["7"] * 200


def test_regions_are_compact_and_points_are_assigned_to_nearest_centroid(
    spark, sample_data
):
    points = query(
        sample_data,
        """SELECT min(location_hash), latitude, longitude FROM ref_location
           WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 GROUP BY ALL""",
    )
    vectors = {key: unit_vector(*position) for key, *position in points.fetchall()}
    regions_df = plans.learn_point_regions(spark, sample_data)
    regions = collect_by_key(
        regions_df, ["region_no", "centre_lat", "centre_lng"], "point_hash"
    )
    centroids = {
        region_no: unit_vector(*position) for region_no, *position in regions.values()
    }
    assert regions.keys() == vectors.keys()
    assert len(centroids) == len(set(regions.values())) and centroids.keys() <= set(
        range(16)
    )

    distances = [
        math.dist(vector, centroids[regions[key][0]]) for key, vector in vectors.items()
    ]
    min_distances = [
        min(math.dist(vector, centroid) for centroid in centroids.values())
        for vector in vectors.values()
    ]
    assert distances == pytest.approx(min_distances)
    mean_vector_norm = math.hypot(*map(fmean, zip(*vectors.values(), strict=True)))
    assert fmean(distance**2 for distance in distances) <= 0.02 * (
        2 - 2 * mean_vector_norm
    )


@parametrize_models
def test_edge_case_rows_get_one_prediction_each(spark, tmp_path, job):
    result_df = job(spark, write_edge_case_tables(tmp_path))
    required_columns = (
        result_df.columns[:2]
        if job is plans.learn_address_parser
        else result_df.columns
    )
    predictions = collect_by_key(result_df, required_columns, result_df.columns[0])
    assert predictions and all(None not in row for row in predictions.values())


@parametrize_models
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, add_rows(tmp_path, ref_location=[])).isEmpty()


@parametrize_models
def test_trains_on_single_example(spark, tmp_path, job):
    example = answered(
        "a", short_country="XA", latitude=Decimal(1), longitude=Decimal(2)
    )
    rows = [example, location("b", location=" ,"), location("c")]
    expected = 1 if job is plans.learn_point_regions else 2
    assert len(job(spark, add_rows(tmp_path, ref_location=rows)).collect()) == expected
