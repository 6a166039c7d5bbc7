"""Command-line interface: ``python -m holdfast JOB DATA_DIR [options]``. Options are derived from job signatures."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from holdfast.jobs import (
    champion,
    drift,
    evaluation,
    exploration,
    history,
    ingestion,
    monitoring,
    preparation,
    scoring,
    streams,
    training,
)
from holdfast.session import build_session
from holdfast.sources.sinks import FORMAT_OPTIONS, read_back, write_files
from holdfast.streaming.runner import AVAILABLE_NOW, Pace

_JOB_MODULES = (
    *(ingestion, exploration, preparation, training, champion, evaluation, history),
    *(scoring, drift, monitoring, streams),
)

JobRegistry = Mapping[str, Callable[..., DataFrame]]


def get_jobs() -> JobRegistry:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, offered: JobRegistry | None = None) -> None:
    """Run the selected job, optionally save its result, and show the first rows."""
    offered = offered or get_jobs()
    options = vars(_build_parser(offered).parse_args(argv))
    job, master, path, file_format = (
        options.pop(name) for name in ("job", "master", "save_result", "result_format")
    )
    if "horizon" in options:
        options["pace"] = Pace(
            *(options.pop(name) for name in ("interval", "files_per_batch", "horizon"))
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    result_df = offered[job](build_session(master), **options)
    if path:
        write_files(result_df, path, file_format)
        result_df = read_back(result_df, path, file_format)
    result_df.show(truncate=40)


def _build_parser(offered: JobRegistry) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in offered.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--master", help="the Spark master; leave it out under spark-submit"
        )
        subparser.add_argument(
            "--save-result",
            metavar="PATH",
            help="store the returned table in this new folder",
        )
        subparser.add_argument(
            "--result-format", choices=list(FORMAT_OPTIONS), default="parquet"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            if param.name == "pace":
                subparser.add_argument(
                    "--interval",
                    help="keep running, with a batch this often, such as '1 minute'",
                )
                subparser.add_argument(
                    "--files-per-batch", type=int, default=AVAILABLE_NOW.files_per_batch
                )
                subparser.add_argument(
                    "--horizon", help="ignore records later than this, such as '7 days'"
                )
            else:
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    **_infer_argument_options(param.default),
                )
    return parser


def _infer_argument_options(default: object) -> dict[str, object]:
    """Infer argparse options from a default value. Tuples accept multiple values; the type falls back to ``str``."""
    sample_value = next(iter(default), None) if isinstance(default, tuple) else default
    nargs = "+" if isinstance(default, tuple) else None
    return {
        "default": default,
        "type": str if sample_value is None else type(sample_value),
        "nargs": nargs,
    }
