"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame

from lapsewatch import plans
from lapsewatch.session import get_or_create_session
from lapsewatch.sources.storage import write_table

Jobs = Mapping[str, Callable[..., DataFrame]]

_ARG_PARSERS = {date: date.fromisoformat, int: int, float: float}


def discover_jobs() -> Jobs:
    """Return the public functions of :mod:`lapsewatch.plans`, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.ispkg or module_info.name.startswith("_"):
            continue
        module = import_module(f"{plans.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                jobs[name] = function
    return jobs


def build_parser(available: Jobs | None = None) -> argparse.ArgumentParser:
    """Build an argument parser that returns the selected ``job`` and its arguments."""
    parser = argparse.ArgumentParser(
        prog="lapsewatch", description="Customer-retention jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted((available or discover_jobs()).items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _, input_dir_param, *option_params = inspect.signature(job).parameters.values()
        subparser.add_argument(input_dir_param.name, help="folder of raw tables")
        for param in option_params:
            _add_option(subparser, param)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as a Parquet table"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None, available: Jobs | None = None) -> None:
    """Run the selected job and print its first rows. Jobs default to :func:`discover_jobs`."""
    arguments = vars(build_parser(available).parse_args(argv))
    job, output_path, num_rows = (
        arguments.pop(name) for name in ("job", "save", "show")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result_df = job(get_or_create_session(), **arguments)
    if output_path:
        result_df = write_table(result_df, output_path)
    result_df.show(num_rows)


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    flag = "--" + param.name.replace("_", "-")
    if param.default is param.empty:
        parser.add_argument(flag, required=True)
    elif param.annotation is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=param.default
        )
    elif param.annotation == Sequence[int]:
        parser.add_argument(flag, type=int, nargs="+", default=param.default)
    else:
        arg_type = _ARG_PARSERS.get(param.annotation, str)
        help_text = "default: %(default)s" if arg_type is not str else None
        parser.add_argument(flag, type=arg_type, default=param.default, help=help_text)
