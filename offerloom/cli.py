"""Command-line interface: ``python -m offerloom JOB DATA_DIR [options]``.

A job's keyword arguments become options. Spark settings come from ``spark-submit`` or ``--conf``.
"""

import argparse
import inspect
import typing
from collections.abc import Sequence
from datetime import datetime

from offerloom.jobs import COMMANDS, Jobs
from offerloom.session import build_session
from offerloom.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None, jobs: Jobs = COMMANDS) -> None:
    """Run one job, and write its result to ``--result-dir`` or show its first rows."""
    arguments = vars(build_parser(jobs).parse_args(argv))
    job = jobs[arguments.pop("job")]
    result_dir = arguments.pop("result_dir")
    spark = build_session(
        dict(setting.split("=", 1) for setting in arguments.pop("conf"))
    )
    with scratch_scope():
        result = job(spark, **arguments)
        if result_dir is None:
            result.show(truncate=60)
        else:
            result.write.parquet(result_dir, mode="errorifexists")


def build_parser(jobs: Jobs = COMMANDS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="offerloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--result-dir", help="a new folder to write the result to, as Parquet"
        )
        subparser.add_argument(
            "--conf", action="append", default=[], metavar="KEY=VALUE"
        )
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
        return
    # ``X | None`` and ``Sequence[X]`` both take values of type X.
    value_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=datetime.fromisoformat if value_type is datetime else value_type,
        nargs="+" if typing.get_origin(parameter.annotation) is Sequence else None,
        default=parameter.default,
        help="default: %(default)s",
    )
