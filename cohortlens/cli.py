"""Command-line interface: ``python -m cohortlens <job> <arguments>``.

A job is any public function in ``plans`` or ``streaming`` that takes ``spark`` followed by
parameters of supported types. Its parameters become CLI arguments and its docstring the help text.
"""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from cohortlens import plans, streaming
from cohortlens.session import build_session
from cohortlens.sources.outputs import Output

Jobs = dict[str, Callable[..., DataFrame]]

_ARGUMENT_TYPES = {
    str: {"type": str},
    str | None: {"type": str},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    Sequence[str]: {"type": str, "nargs": "+"},
    Sequence[float]: {"type": float, "nargs": "+"},
}


def _is_job(name: str, function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters.values())
    return (
        not name.startswith("_")
        and [parameter.name for parameter in parameters[:1]] == ["spark"]
        and all(parameter.annotation in _ARGUMENT_TYPES for parameter in parameters[1:])
    )


def get_module_jobs(module: ModuleType) -> Jobs:
    """Return the jobs defined in a module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(name, function)
    }


def find_jobs() -> Jobs:
    """Discover all study jobs and return them keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. ``jobs`` defaults to all study jobs."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    common.add_argument(
        "--show", type=int, default=25, help="how many result rows to print"
    )
    common.add_argument(
        "--save", metavar="FOLDER", help="also store the whole result as Parquet"
    )
    parser = argparse.ArgumentParser(prog="cohortlens")
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or find_jobs()).items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(
            name, help=summary, description=docstring, parents=[common]
        )
        command.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            options = _ARGUMENT_TYPES[parameter.annotation]
            if parameter.default is parameter.empty:
                command.add_argument(parameter.name, **options)
            else:
                flag = f"--{parameter.name.replace('_', '-')}"
                command.add_argument(
                    flag,
                    default=parameter.default,
                    help="default: %(default)s",
                    **options,
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run the requested job and print the first rows of its result."""
    arguments = vars(build_parser(jobs).parse_args(argv))
    job, master, show, save = (
        arguments.pop(key) for key in ("job", "master", "show", "save")
    )
    spark = build_session(master)
    result = job(spark, **arguments)
    if save:
        result = Output(spark, save).write(result)
    result.show(show, truncate=60)
