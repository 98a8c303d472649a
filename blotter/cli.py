"""Run a job from the command line: `python -m blotter JOB SOURCE_DIR [options]`."""

import argparse
import inspect
import json
import logging.config
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date
from pathlib import Path
from typing import get_args

from pyspark.sql import SparkSession

from blotter.jobs import discover_jobs
from blotter.scratch import temporary_results
from blotter.session import build_session, configure_shuffle_partitions
from blotter.sinks.database import Database
from blotter.sources.tables import SHAPES_DIR_SETTING
from blotter.study import Study

logger = logging.getLogger("blotter")


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> int:
    """Run one of `jobs` (the incident jobs by default), write or show its result, and return the exit code."""
    args = _build_parser(jobs or discover_jobs()).parse_args(argv)
    logging.basicConfig(
        filename=args.log_file, format="%(asctime)s %(levelname)s %(name)s: %(message)s"
    )
    logger.setLevel(logging.INFO)
    if args.log_settings:
        logging.config.dictConfig(
            {"disable_existing_loggers": False}
            | json.loads(args.log_settings.read_text())
        )
    spark = build_session()
    if args.shapes_dir:
        spark.conf.set(SHAPES_DIR_SETTING, args.shapes_dir)
    try:
        # Skip streaming jobs, whose micro-batches are much smaller than the full source.
        if "files_per_batch" not in args:
            configure_shuffle_partitions(spark, args.source_dir)
        with temporary_results(spark):
            result_df = args.job(
                spark, args.source_dir, **_resolve_job_settings(spark, args)
            )
            if args.output:
                result_df.write.parquet(args.output)
            else:
                result_df.show(truncate=40)
    except Exception:
        logger.exception("%s failed", args.job.__name__)
        return 1
    return 0


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="blotter", description="Analytics for located, time-stamped incidents."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        subparser.set_defaults(job=job)
        subparser.add_argument("source_dir", help="the folder of the source tables")
        subparser.add_argument(
            "--output",
            help="a new folder for the result; without one, its first rows are shown",
        )
        subparser.add_argument(
            "--shapes-dir",
            help="a folder written by prepare_shapes, to take the map from",
        )
        subparser.add_argument(
            "--log-file", help="a file to add progress and errors to"
        )
        subparser.add_argument(
            "--log-settings",
            type=Path,
            help="a JSON file for logging.config, say to mail failures",
        )
        for param in _optional_parameters(job):
            if param.name == "database":
                subparser.add_argument(
                    "--database",
                    type=Path,
                    help="a JSON file with a JDBC url and its properties",
                )
            elif is_dataclass(param.default):
                title = type(param.default).__name__
                group_description = inspect.getdoc(param.default)
                group = subparser.add_argument_group(title, group_description)
                for field in fields(param.default):
                    _add_option(
                        group,
                        field.name,
                        field.type,
                        getattr(param.default, field.name),
                    )
            else:
                _add_option(subparser, param.name, param.annotation, param.default)
    return parser


def _add_option(parser, name: str, annotation: type, default: object) -> None:
    flag = f"--{name.replace('_', '-')}"
    value_type = (get_args(annotation) or [annotation])[0]
    if value_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    else:
        converter = date.fromisoformat if value_type is date else value_type
        nargs = "+" if isinstance(default, tuple) else None
        parser.add_argument(
            flag,
            type=converter,
            nargs=nargs,
            default=default,
            help="default: %(default)s",
        )


def _resolve_job_settings(spark: SparkSession, args: argparse.Namespace) -> dict:
    arg_values = vars(args)

    def resolve_value(param: inspect.Parameter) -> object:
        if param.name == "database":
            return args.database and Database(
                spark, **json.loads(args.database.read_text())
            )
        if is_dataclass(param.default):
            return replace(
                param.default,
                **{
                    field.name: arg_values[field.name]
                    for field in fields(param.default)
                },
            )
        return arg_values[param.name]

    return {
        param.name: resolve_value(param) for param in _optional_parameters(args.job)
    }


def _optional_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's optional parameters, overriding the `study` default so that CLI runs report as of today."""
    optional = (
        param
        for param in inspect.signature(job).parameters.values()
        if param.default is not param.empty
    )
    return [
        param.replace(default=Study()) if param.name == "study" else param
        for param in optional
    ]
