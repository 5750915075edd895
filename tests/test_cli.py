"""Tests for the CLI and settings resolution."""

import uuid
from datetime import datetime
from types import SimpleNamespace

import pytest

from placewright import cli
from placewright.schemas import COMPLETE
from placewright.scratch import get_checkpoint_dir
from placewright.settings import Settings
from tests.support import (
    add_rows,
    collect_by_key,
    location,
    make_recorded_response,
    make_request,
)


def resolve_settings(*options, **environment):
    return Settings.resolve(
        environment,
        vars(cli.build_arg_parser().parse_args(["selector", "data", *options])),
    )


def test_settings_precedence_is_cli_then_environment_then_defaults():
    settings = resolve_settings(
        "--fetch", "0", "--strict", FETCH_SIZE="7", SLEEP_INTERVAL="2", STRICT="no"
    )
    assert settings == Settings(
        fetch_size=0, strict=True, sleep_interval=2, stale_after_days=30
    )


def test_timezone_aware_run_time_is_converted_to_utc():
    settings = resolve_settings("--run-time", "2025-03-31T02:00+02:00")
    assert (settings.now(), settings.stale_before()) == (
        datetime(2025, 3, 31),
        datetime(2025, 3, 1),
    )


def test_secrets_are_environment_only_and_excluded_from_repr():
    # The host, API key and password are dummy values.
    settings = resolve_settings(
        API_KEY="made-up-key",
        POSTGRES_PASSWORD="made-up-password",
        POSTGRES_HOST="db.invalid",
    )
    assert settings.api_key == "made-up-key" and "made-up" not in repr(settings)
    assert settings.database_url() == "jdbc:postgresql://db.invalid/postgres"
    with pytest.raises(SystemExit):
        resolve_settings("--api-key", "made-up-key")


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["status_report", "data", "--workers", "0"], "workers must be at least 1"),
        (
            ["status_report", "data", "--starting-offsets", "middle"],
            "earliest or latest",
        ),
        (["worker", "data"], "--work-dir"),
    ],
)
def test_invalid_settings_are_rejected_before_spark_starts(
    capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        cli.main(arguments, {})
    assert complaint in capsys.readouterr().err


def test_help_lists_every_job():
    help_text = cli.build_arg_parser().format_help()
    assert all(name in help_text for name in cli.JOBS)


def test_stages_run_separately_enrich_location_end_to_end(spark, tmp_path):
    data_dir = add_rows(
        tmp_path,
        ref_location=[location("a")],
        geocoder_answers=[make_recorded_response("a")],
    )
    environment = {"WORK_DIR": str(tmp_path / "work")}
    cli.main(["selector", data_dir], environment)
    cli.main(["worker", data_dir, "--show", "0"], environment)
    cli.main(["writer", data_dir, "--output", str(tmp_path / "out")], environment)
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_by_key(output_df, ["enrichment_status", "place_id"]) == {
        "a": (COMPLETE, "new a")
    }


def test_monitors_and_recovery_read_stage_output_topics(spark, tmp_path):
    historical_requests = [make_request(1, "recorded long ago")]
    data_dir = add_rows(
        tmp_path,
        ref_location=[location("a")],
        geocoder_answers=[make_recorded_response("a")],
        request_messages=historical_requests,
    )

    def run_command(command):
        output_dir = str(tmp_path / uuid.uuid4().hex)
        cli.main(
            [
                command,
                data_dir,
                "--work-dir",
                str(tmp_path / "work"),
                "--output",
                output_dir,
            ],
            {},
        )
        return spark.read.parquet(output_dir)

    run_command("selector")
    assert run_command("worker_lag").select("messages", "unread").collect() == [(1, 1)]
    run_command("worker")
    assert collect_by_key(run_command("recover_after_stop"), "action") == {
        "a": "applied"
    }
    assert run_command("worker_lag").select("messages", "unread").collect() == [(1, 0)]


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
