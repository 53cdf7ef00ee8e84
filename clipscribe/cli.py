"""Run a transcription workflow job by name."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path
from pkgutil import resolve_name
from typing import Any, get_args

from pyspark.sql import SparkSession

from clipscribe.errors import SetupError
from clipscribe.jobs import JOBS
from clipscribe.settings import Settings
from clipscribe.sources.database import Database
from clipscribe.sources.download import Downloader
from clipscribe.streaming.runner import TriggerConfig

_DOWNLOAD_OPTION_HELP = {
    "timeout_seconds": "how long a host may stay silent; default: %(default)s",
    "max_seconds": "how long a download may last; default: no limit",
    "max_bytes": "the largest clip; default: no limit",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job and return the exit code: 0 on success, 2 on a setup error."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    job = JOBS[args.job]
    try:
        options = {
            name: _get_argument_value(name, args) for name in _get_job_parameters(job)
        }
        spark = SparkSession.builder.appName(f"clipscribe {args.job}").getOrCreate()
        result = job(spark, args.input, **options)
    except SetupError as error:
        print(f"clipscribe {args.job}: {error}", file=sys.stderr)
        return 2
    if args.output and "target" not in options:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=60)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's signature."""
    parser = argparse.ArgumentParser(prog="clipscribe", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        parameters = _get_job_parameters(job)
        subparser.add_argument("--input", required=True, help="folder to read")
        subparser.add_argument(
            "--output", required="target" in parameters, help="folder to write"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        for parameter in parameters.values():
            _add_options(subparser, parameter)
    return parser


def _get_job_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    """Return the job's parameters, excluding the leading Spark session and source."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _add_options(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    add = subparser.add_argument
    if parameter.name == "settings":
        add("--project-types", nargs="+", metavar="TYPE", help="default: every type")
        add(
            "--recognizer",
            type=_resolve_import,
            metavar="MODULE:NAME",
            help="makes the recognizer",
        )
        add(
            "--run-time",
            type=datetime.fromisoformat,
            help="ISO time; default: now, in UTC",
        )
        add(
            "--all-siblings",
            action="store_true",
            help="take all pending jobs of a master",
        )
        add(
            "--max-concurrent-calls",
            type=int,
            help="limit the recognizer calls at one time",
        )
        add(
            "--calls-per-task",
            type=int,
            default=1,
            help="calls that one task makes at one time",
        )
        add(
            "--wave-clips",
            type=int,
            default=Settings.wave_clips,
            help="clips between two saves",
        )
        add(
            "--download-from",
            nargs="+",
            metavar="HOST",
            help="fetch clips from these hosts",
        )
        add(
            "--download-schemes",
            nargs="+",
            default=Downloader.schemes,
            help="default: https",
        )
        for limit, help_text in _DOWNLOAD_OPTION_HELP.items():
            option = f"--download-{limit.replace('_', '-')}"
            add(
                option,
                dest=limit,
                type=float,
                default=getattr(Downloader, limit),
                help=help_text,
            )
        add(
            "--known-texts",
            metavar="FOLDER",
            help="an output of recognize_distinct_audio",
        )
    elif parameter.name == "pace":
        add(
            "--every", metavar="INTERVAL", help='keep running; for example "10 minutes"'
        )
        add("--files-per-batch", type=int, default=TriggerConfig.files_per_batch)
    elif parameter.name == "database":
        add("--jdbc-url", required=parameter.default is parameter.empty)
        add(
            "--jdbc-properties",
            type=Path,
            metavar="FILE",
            help="JSON with user, password etc.",
        )
    elif parameter.name != "target":
        arg_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
        option = "--" + parameter.name.replace("_", "-")
        add(
            option,
            type=arg_type,
            default=parameter.default,
            help="default: %(default)s",
        )


def _get_argument_value(parameter: str, args: argparse.Namespace) -> Any:
    if parameter == "settings":
        return Settings(
            recognizer=args.recognizer,
            project_types=args.project_types and tuple(args.project_types),
            run_time=args.run_time,
            one_per_master=not args.all_siblings,
            max_concurrent_calls=args.max_concurrent_calls,
            calls_per_task=args.calls_per_task,
            wave_clips=args.wave_clips,
            download=args.download_from and _downloader(args),
            known_texts=args.known_texts,
        )
    if parameter == "pace":
        return TriggerConfig(args.every, args.files_per_batch)
    if parameter == "database":
        properties = (
            json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}
        )
        return Database(args.jdbc_url, properties) if args.jdbc_url else None
    return args.output if parameter == "target" else getattr(args, parameter)


def _downloader(args: argparse.Namespace) -> Downloader:
    limits = {limit: getattr(args, limit) for limit in _DOWNLOAD_OPTION_HELP}
    return Downloader(tuple(args.download_schemes), tuple(args.download_from), **limits)


def _resolve_import(name: str) -> Any:
    try:
        return resolve_name(name)
    except (ImportError, AttributeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot load {name}: {error}") from None
