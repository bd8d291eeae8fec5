"""Run a job from the command line: `python -m tillworks <job> --data-dir <dir> [options]`."""

import argparse
import inspect
import json
import logging
import types
import typing
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from tillworks.jobs import Job, discover_jobs
from tillworks.plans.exports.extraction import extract_orders
from tillworks.plans.ingest.shop_import import import_shop_folders
from tillworks.plans.ingest.text_report import report_text_folders
from tillworks.plans.sales.fact_table import reload_sales_months
from tillworks.session import build_session
from tillworks.sources.formats import AVRO, CSV, JSON_LINES, ORC, PARQUET
from tillworks.sql import sql

_EXTRA_COMMANDS = (
    sql,
    import_shop_folders,
    extract_orders,
    report_text_folders,
    reload_sales_months,
)
_FORMATS = {
    "parquet": PARQUET,
    "orc": ORC,
    "avro": AVRO,
    "json": JSON_LINES,
    "csv": CSV.using(header=True),
}

# Help text for shared options. Job-specific options are documented in each job's docstring.
_OPTION_HELP = {
    "data_dir": "folder with the input tables as <name>.parquet",
    "input_dir": "folder with the raw input files",
    "output_dir": "folder for the files that the job writes",
    "mode": "'error' refuses an output that exists, 'overwrite' replaces it",
    "files_per_batch": "most input files in one micro-batch",
    "every_seconds": "keep running, and look for new files at this interval",
    "seed": "the same seed, files and settings give the same rows",
}


def build_parser(jobs: Sequence[Job] = ()) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter. Defaults to the retail jobs."""
    parser = argparse.ArgumentParser(
        prog="tillworks", description="Analytics jobs for Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in jobs or (*_EXTRA_COMMANDS, *discover_jobs().values()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        for parameter in _get_job_parameters(job):
            _add_option(subparser, parameter)
        result_group = subparser.add_argument_group("result")
        result_group.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="(default: %(default)s)",
        )
        result_group.add_argument(
            "--save-to", help="folder for the whole result, which is then not shown"
        )
        result_group.add_argument("--save-format", choices=_FORMATS, default="parquet")
        result_group.add_argument(
            "--save-mode",
            choices=("error", "append", "ignore", "overwrite"),
            default="error",
        )
        subparser.set_defaults(job=job)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job in the given session, then save or show its result."""
    job_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_parameters(args.job)
    }
    result_df = args.job(spark, **job_kwargs)
    if args.save_to:
        _FORMATS[args.save_format].write(result_df, args.save_to, args.save_mode)
    else:
        result_df.show(args.show, truncate=60)


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] = ()) -> None:
    """Parse the command-line arguments and run the selected job in its own Spark session."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)
    with build_session(f"tillworks {args.job.__name__}") as spark:
        run(spark, args)


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(job).parameters.values()
        if parameter.name != "spark"
    ]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    required = parameter.default is inspect.Parameter.empty
    help_parts = [
        _OPTION_HELP.get(parameter.name),
        None if required or not parameter.default else "(default: %(default)s)",
    ]
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=required,
        default=None if required else parameter.default,
        help=" ".join(filter(None, help_parts)),
        **_get_argument_kwargs(parameter.annotation),
    )


def _get_argument_kwargs(annotation: type) -> dict:
    """Map a type annotation to `add_argument` kwargs for a flag, a list, a JSON object or a single value."""
    if isinstance(annotation, types.UnionType):
        (annotation,) = set(typing.get_args(annotation)) - {types.NoneType}
    if annotation is bool:
        return {"action": "store_true"}
    if typing.get_origin(annotation) is Sequence:
        return {"nargs": "+"}
    if typing.get_origin(annotation) is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    return {"type": annotation}
