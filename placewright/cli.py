"""Command-line interface: `placewright COMMAND [DATA_DIR] [options]`, with one subcommand per job and stage."""

import argparse
import inspect
import logging
import os
from collections.abc import Mapping, Sequence

from placewright import plans
from placewright.session import build_session
from placewright.settings import Settings
from placewright.sources.workspace import Workspace

JOBS = {name: getattr(plans, name) for name in plans.__all__}
# Service stages. When started with the same work directory, they share its table and topics.
STAGES = {
    "selector": plans.release_and_claim,
    "worker": plans.geocode_request_stream,
    "writer": plans.apply_result_stream,
}


def build_arg_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each stage and job, using its docstring as the help text."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "data_dir",
        nargs="?",
        default=".",
        help="folder with the input tables, each as NAME.parquet",
    )
    common_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets one"
    )
    common_parser.add_argument(
        "--output", help="new folder to write the result to, as Parquet"
    )
    common_parser.add_argument(
        "--show",
        type=int,
        default=20,
        help="result rows to print if there is no --output",
    )
    Settings.add_options(common_parser)

    parser = argparse.ArgumentParser(
        prog="placewright", description="Enrich postal addresses with geocoder answers."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, job in (STAGES | JOBS).items():
        description = inspect.getdoc(job)
        subparsers.add_parser(
            name,
            parents=[common_parser],
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
    return parser


def main(
    argv: Sequence[str] | None = None, env: Mapping[str, str] = os.environ
) -> None:
    """Run a command. CLI options override environment variables, which override the default settings."""
    parser = build_arg_parser()
    args = parser.parse_args(argv)
    try:
        settings = Settings.resolve(env, vars(args))
    except ValueError as error:
        parser.error(str(error))
    if args.command in STAGES and not settings.work_dir:
        parser.error(
            "a stage needs the work folder that it shares with the others: set --work-dir or WORK_DIR"
        )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("placewright").setLevel(logging.INFO)
    spark = build_session(f"placewright {args.command}", args.master)
    if args.command in STAGES:
        settings = Workspace(spark, args.data_dir, settings).connected().settings
    result_df = (STAGES | JOBS)[args.command](spark, args.data_dir, settings)
    if args.output:
        result_df.write.parquet(args.output)
    elif args.show:
        result_df.show(args.show)
