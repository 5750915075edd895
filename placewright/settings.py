"""Job settings. Command-line options override environment variables, which override the defaults."""

import argparse
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, fields
from datetime import UTC, datetime, timedelta
from typing import Any


def _parse_bool(text: str) -> bool:
    bool_values = {
        "true": True,
        "yes": True,
        "1": True,
        "false": False,
        "no": False,
        "0": False,
    }
    if text.lower() not in bool_values:
        raise ValueError(f"expected true or false, got {text!r}")
    return bool_values[text.lower()]


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _setting_field(
    default: Any,
    help_text: str,
    parse: Callable[[str], Any] = str,
    secret: bool = False,
) -> Any:
    return field(
        default=default,
        repr=not secret,
        metadata={"about": help_text, "parse": parse, "secret": secret},
    )


@dataclass(frozen=True)
class Settings:
    """Job configuration. A field such as `fetch_size` maps to the FETCH_SIZE variable and the --fetch-size option."""

    work_dir: str | None = _setting_field(
        None, "folder for tables, topics and progress; a new one per run if unset"
    )
    location_table: str | None = _setting_field(
        None, "folder of the stored location table, if not in the work folder"
    )
    buckets: int = _setting_field(
        0, "bucket the next full copy of that table by key; 0 keeps its layout", int
    )
    answer_table: str | None = _setting_field(
        None, "recorded geocoder answers, if not in the data folder"
    )
    csv_files: str | None = _setting_field(
        None, "CSV files to read in place of the location_csv table"
    )
    catalog_table: str | None = _setting_field(
        None, "catalog name under which full copies of the table are listed"
    )

    run_time: datetime | None = _setting_field(
        None,
        "hold the clock at this time (UTC); the wall clock if unset",
        _parse_utc_time,
    )
    stale_after_days: int = _setting_field(
        30, "age at which an answer is fetched again", int
    )
    idle_days: int = _setting_field(
        180, "time without use after which a location is archived", int
    )
    strict: bool = _setting_field(
        False,
        "do not select stale rows that are disabled or already claimed",
        _parse_bool,
    )
    fetch_size: int = _setting_field(
        120, "rows released per cycle; 0 lifts the limit", int
    )
    first_cycle_factor: int = _setting_field(
        3, "the first cycle releases this many times the fetch size", int
    )
    sleep_interval: float = _setting_field(
        5, "seconds between cycles and between micro-batches", float
    )
    cycles: int = _setting_field(
        1, "cycles that the selector runs unless it follows", int
    )

    follow: bool = _setting_field(
        False,
        "keep running instead of ending when the input is worked off",
        _parse_bool,
    )
    request_topic: str | None = _setting_field(
        None, "folder or Kafka topic of the request messages"
    )
    result_topic: str | None = _setting_field(
        None, "folder or Kafka topic of the result messages"
    )
    kafka_host: str | None = _setting_field(
        None, "Kafka bootstrap servers; topics are folders if unset"
    )
    kafka_start: str = _setting_field(
        "earliest",
        "where a Kafka stream without a checkpoint starts: earliest or latest",
    )
    batch_limit: int = _setting_field(
        0, "most files (Kafka: messages) per micro-batch; 0 sizes it by the cores", int
    )
    poll_size: int = _setting_field(
        0,
        "most messages between two records of progress; 0 leaves it to the stage",
        int,
    )
    bridge_to: str = _setting_field(
        "prefixed",
        "the form into which the bridge translates results: prefixed or plain",
    )
    starting_offsets: str = _setting_field(
        "latest",
        "where a resumed partition without a commit starts: earliest or latest",
    )

    geocoder_url: str | None = _setting_field(
        None, "endpoint of the geocoding web service"
    )
    provider: str | None = _setting_field(
        None, "module:function that makes a geocoder client of your own"
    )
    api_key: str | None = _setting_field(
        None, "key for the geocoding web service", secret=True
    )
    workers: int = _setting_field(8, "geocoder calls in flight at once", int)
    calls_per_second: float = _setting_field(
        0, "rate limit for all workers together; 0 lifts it", float
    )
    calls_per_chunk: int = _setting_field(
        10_000, "calls after which their answers are stored, safe from a crash", int
    )

    training_rows: int = _setting_field(
        200_000,
        "the address parser learns from about so many geocoded rows at most",
        int,
    )

    postgres_host: str | None = _setting_field(
        None, "host or host:port of the operational database"
    )
    postgres_db: str = _setting_field("postgres", "name of that database")
    postgres_user: str | None = _setting_field(None, "database user")
    postgres_password: str | None = _setting_field(
        None, "database password", secret=True
    )
    jdbc_url: str | None = _setting_field(
        None, "JDBC URL of the operational database, in place of host and name"
    )
    database_table: str = _setting_field(
        "ref_location", "the location table in that database"
    )
    provider_prefix: str = _setting_field(
        "", "prefix of the provider's four columns there, and in result messages"
    )

    def __post_init__(self) -> None:
        size_settings = ("buckets", "fetch_size", "batch_limit", "poll_size")
        for name in (
            *size_settings,
            "stale_after_days",
            "idle_days",
            "sleep_interval",
            "calls_per_second",
        ):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} must not be negative")
        for name in (
            "first_cycle_factor",
            "cycles",
            "workers",
            "calls_per_chunk",
            "training_rows",
        ):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        for name in ("kafka_start", "starting_offsets"):
            if getattr(self, name) not in ("earliest", "latest"):
                raise ValueError(f"{name} must be earliest or latest")
        if self.bridge_to not in ("prefixed", "plain"):
            raise ValueError("bridge_to must be prefixed or plain")

    def now(self) -> datetime:
        """Return `run_time` or the current time as a naive UTC datetime, matching the table's timestamps."""
        return self.run_time or datetime.now(UTC).replace(tzinfo=None)

    def stale_before(self) -> datetime:
        """Return the cutoff time before which stored geocoder responses are stale."""
        return self.now() - timedelta(days=self.stale_after_days)

    def database_url(self) -> str | None:
        """Return the JDBC URL of the operational database, if one is configured."""
        if self.postgres_host and not self.jdbc_url:
            return f"jdbc:postgresql://{self.postgres_host}/{self.postgres_db}"
        return self.jdbc_url

    def database_properties(self) -> dict[str, str]:
        """Return the JDBC connection properties for the operational database."""
        is_postgres = (self.database_url() or "").startswith("jdbc:postgresql:")
        properties = {
            "user": self.postgres_user,
            "password": self.postgres_password,
            "driver": "org.postgresql.Driver" if is_postgres else None,
        }
        return {name: value for name, value in properties.items() if value}

    @classmethod
    def add_options(cls, parser: argparse.ArgumentParser) -> None:
        """Add a command-line option for each setting except secrets, which would be visible in process listings."""
        group = parser.add_argument_group(
            "settings", "also read from the environment, as in FETCH_SIZE=500"
        )
        for setting in fields(cls):
            help_text = setting.metadata["about"]
            parse = setting.metadata["parse"]
            if not setting.metadata["secret"]:
                flag_kwargs = (
                    {"nargs": "?", "const": True} if parse is _parse_bool else {}
                )
                group.add_argument(
                    "--" + setting.name.replace("_", "-"),
                    type=parse,
                    help=help_text,
                    **flag_kwargs,
                )

    @classmethod
    def resolve(
        cls, environment: Mapping[str, str], options: Mapping[str, Any]
    ) -> "Settings":
        """Resolve each setting from the parsed options, falling back to the environment and then its default."""
        values = {}
        for setting in fields(cls):
            if options.get(setting.name) is not None:
                values[setting.name] = options[setting.name]
            elif environment.get(setting.name.upper()):
                values[setting.name] = setting.metadata["parse"](
                    environment[setting.name.upper()]
                )
        return cls(**values)


# The default for jobs called without settings. The fixed run time makes their output deterministic.
DETERMINISTIC_SETTINGS = Settings(run_time=datetime(2025, 3, 1))
