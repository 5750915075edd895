"""Tests for the physical plan properties that determine how jobs scale."""

import re

import pytest

from placewright import plans
from tests.support import add_rows, answered, collect_by_key, location, explain_plan


@pytest.fixture
def plan_of(spark, sample_data, capsys, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": 10_000,
            "spark.sql.debug.maxToStringFields": 1000,
        }
    )

    def explain_job(job):
        job(spark, sample_data).explain()
        return capsys.readouterr().out

    return explain_job


def test_pending_locations_pushes_down_filters_and_prunes_columns(plan_of):
    plan = plan_of(plans.pending_locations)
    pushed_filters = plan.partition("PushedFilters")[2]
    assert (
        "LessThan(last_update_dttm" in pushed_filters
        and "EqualTo(enrichment_enabled,true)" in pushed_filters
    )
    assert "enrichment_api_response" not in plan and "Exchange" not in plan


def test_responses_are_parsed_once_in_jvm_without_shuffle(plan_of):
    plan = plan_of(plans.flatten_answers)
    assert plan.count("from_json(") == 1
    assert "Python" not in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "job", [plans.release_schedule, plans.prioritize_by_demand, plans.request_latency]
)
def test_running_aggregates_avoid_single_partition(plan_of, job):
    assert "SinglePartition" not in plan_of(job)


@pytest.mark.parametrize("job", [plans.review_sample, plans.shared_address_hotspots])
def test_window_group_limit_is_applied_before_shuffle(plan_of, job):
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in plan_of(job).splitlines()
    )


@pytest.mark.parametrize(
    "job", [plans.nearby_points, plans.fill_postal_code_from_nearest]
)
def test_distance_joins_are_equi_joins(plan_of, job):
    plan = plan_of(job)
    assert "Cartesian" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize(
    ("most_keys", "broadcast"), [(1000, {"trigram", "bucket"}), (0, {"trigram"})]
)
def test_fuzzy_matching_broadcasts_only_bounded_tables(
    spark, configure, monkeypatch, tmp_path, most_keys, broadcast
):
    configure(
        {
            "spark.placewright.textsPerBucket": 2,
            "spark.placewright.broadcastKeys": most_keys,
        }
    )
    # Synthetic tenants of one building, enough to exceed the per-bucket limit.
    building = "38 Busy Drive, Hubton, RT 61301, Nowhere"
    tenants = [
        answered(key, location=f"{key} {building}")
        for key in ("Acme Tools", "Bolt Works", "Crane Hire")
    ]
    data_dir = add_rows(
        tmp_path,
        ref_location=[
            *tenants,
            location("misspelled", location=f"Acme Tols {building}"),
        ],
    )
    df_class = type(spark.range(0))
    checkpoint_plans = []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpoint_plans.append(explain_plan(df)) or original_checkpoint(df),
    )
    matches_df = plans.fuzzy_cache_match(spark, data_dir)
    assert collect_by_key(matches_df, "donor_hash") == {"misspelled": "Acme Tools"}
    assert (
        set(
            re.findall(
                r"BroadcastHashJoin \[(\w+)",
                "".join([*checkpoint_plans, explain_plan(matches_df)]),
            )
        )
        == broadcast
    )
