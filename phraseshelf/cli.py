"""Command-line interface: `python -m phraseshelf JOB DATA_DIR [options]`.

Every public function in `plans` and `streaming` that takes `(spark, data_dir)` is exposed as a job,
and its keyword-only parameters become the job's options.
"""

import argparse
import importlib
import inspect
import pkgutil
import typing
from collections.abc import Callable, Sequence
from types import ModuleType, NoneType, UnionType

from pyspark.sql import DataFrame

from phraseshelf import plans, streaming
from phraseshelf.session import build_session
from phraseshelf.sinks.warehouse import Warehouse

Job = Callable[..., DataFrame]


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs in `plans` and `streaming`, keyed by name."""
    modules = [
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return discover_jobs(*modules)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(
    argv: Sequence[str] | None = None, offered: dict[str, Job] | None = None
) -> None:
    """Run a job from `offered` (default: `get_all_jobs()`) and show or save its result."""
    options = vars(_build_parser(offered or get_all_jobs()).parse_args(argv))
    job = options.pop("job")
    data_dir = options.pop("data_dir")
    save_path = options.pop("save")
    num_rows = options.pop("show")
    spark = build_session(options.pop("master"))
    if "warehouse" in options:
        options["warehouse"] = Warehouse(
            spark, options["warehouse"], options.pop("database")
        )
    result_df = job(spark, data_dir, **options)
    if save_path is None:
        result_df.show(num_rows, truncate=60)
    else:
        result_df.write.parquet(save_path)


def _build_parser(offered: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="phraseshelf", description="Run one job.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in offered.items():
        description = inspect.getdoc(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--master", help="where Spark runs, unless spark-submit says so"
        )
        subparser.add_argument(
            "--save", help="write the result as Parquet to this new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="or print this many of its rows"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    option_type = parameter.annotation
    if isinstance(option_type, UnionType):
        (option_type,) = set(typing.get_args(option_type)) - {NoneType}
    if option_type is Warehouse:
        parser.add_argument(
            flag, required=True, help="the folder of the tables that jobs keep"
        )
        parser.add_argument(
            "--database", help="the catalog database that names those tables"
        )
    elif parameter.name == "output":
        parser.add_argument(
            flag, required=True, help="the folder for the exported files"
        )
    elif option_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif option_type == list[str]:
        parser.add_argument(flag, nargs="+")
    else:
        help_text = None if parameter.default is None else "default: %(default)s"
        parser.add_argument(
            flag, type=option_type, default=parameter.default, help=help_text
        )
