"""Command-line interface: ``python -m macroloom JOB --input FOLDER --output FOLDER [options]``."""

import argparse
import inspect
import typing
from collections.abc import Callable, Mapping, Sequence

from macroloom.jobs import JOBS
from macroloom.options import OptionError
from macroloom.session import build_session
from macroloom.sources.output import Output


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run a job. If it writes no tables of its own, store its result under ``results``."""
    parser = _build_parser(jobs)
    options = vars(parser.parse_args(argv))
    job_name, data_dir, output_dir = (
        options.pop(key) for key in ("job", "input", "output")
    )
    store_result = options.pop("store_result")
    job, spark = jobs[job_name], build_session()
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output_dir
    else:
        store_result = True
    try:
        result_df = job(spark, data_dir, **options)
    except OptionError as error:
        parser.error(str(error))
    if store_result:
        Output(spark, output_dir).table(f"results/{job_name}").replace(result_df)


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="macroloom", description="Run one job on landed tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job_name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job_name,
            help=description.partition("\n")[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--input", required=True, help="folder of the landed tables"
        )
        subparser.add_argument(
            "--output", required=True, help="folder for the job's tables"
        )
        subparser.add_argument(
            "--store-result",
            action="store_true",
            help="also store what the job returns",
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for param in inspect.signature(job).parameters.values():
        if param.kind is param.KEYWORD_ONLY:
            accepted_types = (param.annotation, *typing.get_args(param.annotation))
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=next(
                    (
                        arg_type
                        for arg_type in (int, float)
                        if arg_type in accepted_types
                    ),
                    str,
                ),
                default=param.default,
                help="default: %(default)r",
            )
