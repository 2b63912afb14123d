"""Command-line interface: ``python -m squadlake JOB DATA_DIR [--store-dir DIR] [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import get_args, get_origin, get_type_hints

from squadlake.jobs import Jobs, get_all_jobs
from squadlake.session import build_session


def _argparse_options(annotation: type) -> dict[str, object]:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    if get_origin(annotation) is UnionType:
        inner_type = next(
            member for member in get_args(annotation) if member is not NoneType
        )
        return {"nargs": "?", **_argparse_options(inner_type)}
    if get_origin(annotation) is Sequence:
        return {"nargs": "*", **_argparse_options(get_args(annotation)[0])}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {
        "type": (
            annotation.fromisoformat if annotation in (date, datetime) else annotation
        )
    }


def _add_job(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument("data_dir", help="folder that holds the delivered tables")
    if "store_dir" in inspect.signature(job).parameters:
        parser.add_argument(
            "--store-dir", help="folder that jobs write to; a new one if not given"
        )
    parser.add_argument(
        "--output", help="new folder for the result as Parquet; else it is previewed"
    )
    type_hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            default_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else default_kwargs
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                **kwargs,
                **_argparse_options(type_hints[name]),
            )
    parser.set_defaults(job=job)


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing keyword-only arguments as options."""
    parser = argparse.ArgumentParser("squadlake", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted((jobs or get_all_jobs()).items()):
        description = inspect.getdoc(job)
        _add_job(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Parse the arguments and run the selected job. ``jobs`` defaults to all athlete jobs."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("squadlake").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show()
