"""Run a job on a directory of input tables, and display or save the result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from slipcast.plans import (
    changes,
    evaluation,
    features,
    forecasting,
    linking,
    loading,
    quality,
    relations,
    reports,
    sampling,
    scoring,
    training,
    tuning,
)
from slipcast.session import build_session
from slipcast.streaming import jobs as streams

JOB_MODULES = (
    loading,
    quality,
    linking,
    relations,
    features,
    sampling,
    evaluation,
    training,
    tuning,
    scoring,
    forecasting,
    reports,
    changes,
    streams,
)
# Extra job parameters become CLI options if they are booleans or have one of these annotations. Lists are comma-separated.
OPTION_TYPES = {
    "str": str,
    "int": int,
    "float": float,
    "Sequence[str]": lambda value: value.split(","),
    "Versions": lambda value: [int(version) for version in value.split(",")],
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="slipcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("folder", help="the folder of input tables")
        subparser.add_argument(
            "--result",
            help="a new folder for the result; without it the first rows are shown",
        )
        subparser.add_argument("--master", help="a Spark master URL, such as local[8]")
        subparser.add_argument(
            "--format", default="parquet", choices=("parquet", "csv", "json")
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = f"--{parameter.name.replace('_', '-')}"
            is_required = parameter.default is parameter.empty
            if parameter.annotation == "bool":
                subparser.add_argument(
                    flag,
                    action=argparse.BooleanOptionalAction,
                    default=argparse.SUPPRESS,
                )
            elif converter := OPTION_TYPES.get(
                parameter.annotation.removesuffix(" | None")
            ):
                subparser.add_argument(
                    flag,
                    type=converter,
                    required=is_required,
                    default=argparse.SUPPRESS,
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("result")
    output_format = options.pop("format")
    result_df = job(build_session(options.pop("master")), **options)
    if output_path:
        result_df.write.format(output_format).save(output_path, header=True)
    else:
        result_df.show(truncate=False)
