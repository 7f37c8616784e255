"""Command-line interface: ``python -m orderloom JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Mapping, Sequence
from datetime import date

from orderloom.jobs import Job, all_jobs
from orderloom.session import build_session

PREVIEW_ROWS = 20


def _add_job_subcommand(
    subparsers: argparse._SubParsersAction, name: str, job: Job
) -> None:
    """Register a job as a subcommand, with an option for each parameter after ``data_dir``."""
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.add_argument("data_dir", help="the folder with the input tables")
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        default = parameter.default
        arg_type = str if default is None else type(default)
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=date.fromisoformat if arg_type is date else arg_type,
            default=default,
            help=None if default is None else "default: %(default)s",
        )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result here as Parquet, not a preview",
    )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "orderloom", description="Run one job over a data folder."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (jobs or all_jobs()).items():
        _add_job_subcommand(subparsers, name, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the named job, then save its result or show the first rows."""
    jobs = jobs or all_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, master, output_path = (
        options.pop(name) for name in ("job", "master", "save")
    )
    result_df = jobs[job_name](build_session(master), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(PREVIEW_ROWS, truncate=False)
