"""Streaming integrations with the geocoding provider and with other deployments."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from placewright.settings import DETERMINISTIC_SETTINGS, Settings
from placewright.sources.provider import ClientFactory
from placewright.sources.workspace import Workspace
from placewright.streaming.bridge import run_bridge
from placewright.streaming.recorder import run_recorder


def record_answers_stream(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DETERMINISTIC_SETTINGS,
    make_client: ClientFactory | None = None,
) -> DataFrame:
    """Consume requests and persist the responses to a log, so that each address is billed only once.

    A recorded response is reused if it is a JSON array ('recorded'). Otherwise the provider configured by
    `make_client` or the settings is called ('fetched' or 'failed'), unless the log has a response or error from
    the last `stale_after_days`. Progress is committed every `poll_size` messages, so a crash repeats at most one
    poll's calls. Returns each address with its request count and latest outcome.
    """
    workspace = Workspace(spark, data_dir, settings)
    return run_recorder(workspace, workspace.provider(make_client))


def bridge_prefixed_results_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DETERMINISTIC_SETTINGS
) -> DataFrame:
    """Convert result messages to or from the format of a deployment that prefixes its four provider fields.

    The prefix is `provider_prefix`, defaulting to 'provider_'. `bridge_to` controls whether it is added to or
    stripped from place_id, partial_match, result_count and result_type. If a message has both forms of a field,
    the prefixed one takes precedence. Values are preserved verbatim. Payloads that are not valid results are
    quarantined, and progress is committed every `poll_size` messages. Returns each message in prefixed form,
    along with the four parsed fields.
    """
    # Clear the prefix so that the workspace passes messages through unchanged.
    workspace = Workspace(spark, data_dir, replace(settings, provider_prefix=""))
    return run_bridge(workspace, settings.provider_prefix or "provider_")
