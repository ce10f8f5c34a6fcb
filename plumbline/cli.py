"""Regression studies on Spark: run the house-price study, one of its jobs, or a stream."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plumbline.plans.catalog import discover_jobs
from plumbline.runtime import SESSION_SETTINGS
from plumbline.sources.tables import FORMATS
from plumbline.streaming.batches import Pace

# Job parameters exposed as command-line options.
_OPTIONS = {
    "data_dir": {"help": "the folder that holds the tables, each as <name>.parquet"},
    "csv_dir": {"help": "the folder that holds the CSV exports"},
    "inbox": {"help": "the folder in which Parquet files arrive"},
    "model_dir": {"help": "the folder in which a model has been saved"},
    "output_dir": {"help": "the folder in which to publish the results"},
    "file_format": {"help": "the format of the report tables", "choices": FORMATS},
    "splits": {
        "help": "a fold count and a seed; may be given several times",
        "action": "append",
        "nargs": 2,
        "type": int,
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv``; show its result or, for a stream, await termination."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    row_limit = options.pop("show", 0)
    if "pace" in inspect.signature(job).parameters:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))

    builder = SparkSession.builder.appName(f"plumbline {job.__name__}")
    result = job(builder.config(map=SESSION_SETTINGS).getOrCreate(), **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        result.show(row_limit, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="plumbline", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame | StreamingQuery]
) -> None:
    parser.set_defaults(job=job)
    parameters = inspect.signature(job).parameters
    for name, parameter in parameters.items():
        if name in _OPTIONS:
            is_required = parameter.default is parameter.empty
            flag = f"--{name.replace('_', '-')}"
            parser.add_argument(
                flag, required=is_required, default=argparse.SUPPRESS, **_OPTIONS[name]
            )

    if "pace" in parameters:
        parser.add_argument(
            "--files-per-batch", type=int, help="the most files in a micro-batch"
        )
        parser.add_argument(
            "--interval", help="keep looking for files, such as every '1 minute'"
        )
    else:
        parser.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
