"""Command-line entry point for all jobs. Each job's options are derived from its function signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from walletwatch.registry import all_jobs
from walletwatch.session import build_session
from walletwatch.sources.csv_files import write_csv
from walletwatch.sources.database import Database
from walletwatch.streaming.runtime import Pace

MAX_DISPLAY_ROWS = 30

OPTION_HELP = {
    "location": "folder of the input tables, or the output of an earlier job",
    "output": "where the job publishes its tables; a new scratch folder if left out",
    "database": "JSON file with the url and optional properties, connections and text_type of a database",
    "feed": "delivered files, or the output of an export or ingest job, instead of the feed table at the location",
    "feed_format": "parquet or csv",
    "load_id": "name under which this load is done only once; a digest of the feed if left out",
    "csv_files": "path of headed CSV files, instead of the table at the location",
    "model": "where the trained model is saved",
    "month": "the one month to refresh, such as 2024-03",
    "query": "SQL whose result is extracted instead of the table",
    "statement": "SQL for the database to run; by default it lists the analysable transactions",
    "max_fit_rows": "most training rows, drawn in class proportion, that the deep forest is grown on",
    "key": "integer column on which the read is split",
    "seed": "seed of the random choices",
}


def build_parser(
    jobs: Mapping[str, Callable] | None = None, program: str = "walletwatch"
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. `jobs` defaults to the fraud analytics jobs."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run a job on Spark, and show or save its result."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job_func in (jobs or all_jobs()).items():
        description = inspect.getdoc(job_func)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job_func)
        for parameter in list(inspect.signature(job_func).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--master", help="Spark master, if not set by spark-submit"
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to a new folder instead of showing it",
        )
        subparser.add_argument(
            "--save-format", choices=("parquet", "csv"), default="parquet"
        )
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.annotation is Pace:
        subparser.add_argument(
            "--files-per-batch", type=int, help="most files in one micro-batch"
        )
        subparser.add_argument(
            "--interval",
            help="keep running, with a batch this often, such as '1 minute'",
        )
        return
    arg_type = (
        _read_database
        if parameter.name == "database"
        else int if parameter.annotation is int else str
    )
    help_text = OPTION_HELP.get(parameter.name, "")
    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name, type=arg_type, help=help_text)
    else:
        default_suffix = "" if parameter.default is None else " (default: %(default)s)"
        flag = f"--{parameter.name.replace('_', '-')}"
        subparser.add_argument(
            flag,
            type=arg_type,
            default=parameter.default,
            help=help_text + default_suffix,
        )


def _read_database(path: str) -> Database:
    try:
        return Database(**json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"cannot read database settings from {path}: {error}"
        ) from error


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run the job named in `argv`, and show or save its result."""
    options = vars((parser or build_parser()).parse_args(argv))
    job_func, master, save_path, save_format = (
        options.pop(name) for name in ("job", "master", "save", "save_format")
    )
    if "interval" in options:
        options["pace"] = Pace(
            files_per_batch=options.pop("files_per_batch"),
            interval=options.pop("interval"),
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("walletwatch").setLevel(logging.INFO)
    result_df = job_func(build_session(master), **options)
    if not save_path:
        result_df.show(MAX_DISPLAY_ROWS, truncate=40)
    elif save_format == "csv":
        write_csv(result_df, save_path)
    else:
        result_df.write.parquet(save_path)
