"""Command-line interface with one subcommand per job, generated from the job's signature.

Positional parameters become positional arguments and keyword-only ones become options. A job that
takes a study loads it from ``--tables``, or from the text files given by the other input options.
"""

import argparse
import inspect
import json
import sys
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

import strandwork
from strandwork.catalog import Job, discover_jobs
from strandwork.session import start_session
from strandwork.sinks.tables import write_table
from strandwork.streaming.deliveries import Deliveries
from strandwork.study import Study

STUDY_FILE_OPTIONS = {
    "manifest": "CSV file that lists the samples and their BED files",
    "samples": "comma-separated uuids that narrow the manifest",
    "beds": "the samples' BED files, if not those that the manifest lists",
    "tracks": "annotation BED files",
    "reference": "the genome's FASTA files, one per chromosome",
    "reference_rows": "table written by load_reference_rows, in place of --reference",
    "reads": "the samples' read files, named UUID.fa",
    "screens": "FASTA files of known contaminants",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected job and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    try:
        _run_job(start_session(job.__name__), job, options)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"{job.__name__}: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each job."""
    parser = argparse.ArgumentParser(prog="strandwork", description=strandwork.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_job_arguments(subparser, job)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    signature = inspect.signature(job)
    takes_study = "study" in signature.parameters
    for parameter in list(signature.parameters.values())[1:]:
        if parameter.name == "study":
            _add_study_options(parser)
        elif parameter.name == "deliveries":
            _add_streaming_options(parser)
        elif not (takes_study and parameter.name in STUDY_FILE_OPTIONS):
            _add_parameter(parser, parameter)
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--result", help="write the rows here as Parquet instead of a preview"
        )


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    default = parameter.default
    kwargs: dict[str, Any] = {"type": int if parameter.annotation is int else str}
    if isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, tuple):
        kwargs = {"type": type(default[0]), "nargs": "*"}
    elif isinstance(default, Mapping):
        kwargs = {"type": json.loads, "metavar": "JSON"}
    if default is not parameter.empty:
        kwargs |= {"default": default, "help": "default: %(default)s"}

    if parameter.kind is parameter.KEYWORD_ONLY:
        parser.add_argument(_to_cli_flag(parameter.name), **kwargs)
    else:
        nargs = "?" if "default" in kwargs else None
        parser.add_argument(parameter.name, nargs=nargs, **kwargs)


def _add_study_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group(
        "inputs", "Files may be given as folders or patterns."
    )
    group.add_argument("--tables", help="folder of the study's Parquet tables")
    for name, help_text in STUDY_FILE_OPTIONS.items():
        group.add_argument(_to_cli_flag(name), help=help_text)


def _add_streaming_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("arriving lines")
    group.add_argument("--deliveries", help="folder in which new files appear")
    group.add_argument("--file-format", choices=("parquet", "text"), default="parquet")
    group.add_argument(
        "--poll-interval", help='keep looking this often, such as "1 minute"'
    )


def _run_job(spark: SparkSession, job: Job, options: dict[str, Any]) -> None:
    result_path = options.pop("result", None)
    if "tables" in options:
        tables = options.pop("tables")
        files = {name: options.pop(name) for name in STUDY_FILE_OPTIONS}
        options["study"] = Study.from_files(spark, tables=tables, **files)
    if "deliveries" in options:
        stream_options = {
            name: options.pop(name) for name in ("file_format", "poll_interval")
        }
        if options["deliveries"] is not None:
            options["deliveries"] = Deliveries(options["deliveries"], **stream_options)

    result = job(spark, **options)
    if result_path is not None:
        write_table(result, result_path)
    elif not isinstance(result, DataFrame):
        print(result)
    elif options.get("output") is None:
        result.show(truncate=60)


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
