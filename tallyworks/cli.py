"""Command-line interface for listing, describing and running jobs."""

import argparse
import dataclasses
import inspect
import json
import logging
import types
import typing
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from tallyworks.catalog import Job, get_all_jobs
from tallyworks.session import build_session
from tallyworks.sources.outputs import OutputFolder

_FIXED_PARAMETERS = ("spark", "data_dir", "output_dir", "model")


def get_job_settings(job: Job) -> dict[str, inspect.Parameter]:
    """Return the job parameters that can be overridden with `--set`."""
    parameters = inspect.signature(job).parameters
    return {
        name: parameter
        for name, parameter in parameters.items()
        if name not in _FIXED_PARAMETERS
    }


def parse_settings(job: Job, overrides: Sequence[str]) -> dict[str, Any]:
    """Parse NAME=VALUE strings into typed arguments. Lists, mappings and dataclasses are given as JSON."""
    parameters, settings = get_job_settings(job), {}
    for override in overrides:
        name, _, text = override.partition("=")
        if name not in parameters:
            raise ValueError(
                f"{job.__name__} has no setting {name!r}; it has: {', '.join(parameters) or 'none'}"
            )
        settings[name] = _convert_value(
            json.loads(text) if text.startswith(("[", "{")) else text,
            parameters[name].annotation,
        )
    return settings


def _convert_value(value: Any, annotation: Any) -> Any:
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin is types.UnionType:
        return _convert_value(value, type_args[0])
    if dataclasses.is_dataclass(annotation):
        field_types = typing.get_type_hints(annotation)
        return annotation(
            **{
                name: _convert_value(item, field_types[name])
                for name, item in dict(value).items()
            }
        )
    if origin is Mapping:
        return {
            key: _convert_value(item, type_args[1]) for key, item in dict(value).items()
        }
    if origin is Sequence:
        items = value if isinstance(value, list) else [value]
        return tuple(_convert_value(item, type_args[0]) for item in items)
    return date.fromisoformat(value) if annotation is date else annotation(value)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyworks", description="Business analytics jobs for Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list all jobs")
    describe_parser = subparsers.add_parser(
        "describe", help="explain a job and its settings"
    )
    describe_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser = subparsers.add_parser(
        "run", help="run a job and print the first rows of its result"
    )
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    run_parser.add_argument("--output", help="the folder for the results")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change a setting of the job",
    )
    run_parser.add_argument(
        "--master", help="the Spark master, if spark-submit has not set one"
    )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run a CLI command. A failed job exits with a non-zero status, as schedulers expect."""
    jobs = jobs or get_all_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return

    job = jobs[args.job]
    if args.command == "describe":
        print(inspect.getdoc(job))
        for name, parameter in get_job_settings(job).items():
            print(f"  {name} (default: {parameter.default})")
        return

    try:
        settings = parse_settings(job, args.set)
    except (KeyError, TypeError, ValueError) as error:
        parser.error(f"bad setting: {error}")
    _run_job(job, args, settings)


def _run_job(job: Job, args: argparse.Namespace, settings: dict[str, Any]) -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyworks").setLevel(logging.INFO)
    spark = build_session(args.master)
    if "output_dir" in inspect.signature(job).parameters:
        result_df = job(spark, args.data, output_dir=args.output, **settings)
    else:
        result_df = job(spark, args.data, **settings)
        if args.output:
            result_df = OutputFolder(spark, args.output).write_table(
                job.__name__, result_df
            )
    result_df.show(truncate=40)
