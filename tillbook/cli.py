"""CLI that exposes each public function in a `queries` module as a subcommand, with its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.model import ALL_TABLES, FULL, LITE, Profile, Table
from tillbook.models import queries as models
from tillbook.plans import maintenance
from tillbook.plans import queries as plans
from tillbook.quality import queries as quality
from tillbook.reports import queries as reports
from tillbook.session import build_session, local_session, scale_shuffle_partitions
from tillbook.sources.csv_files import write_csv
from tillbook.sources.files import Location
from tillbook.streaming import queries as streaming

Command = Callable[..., DataFrame]


def get_public_functions(*modules) -> dict[str, Command]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Command]:
    """Return all queries by name. Each takes a SparkSession and an extracts directory and returns a DataFrame."""
    return get_public_functions(reports, quality, plans, streaming, models)


def _make_choice_parser(choices: Mapping[str, object]) -> Callable[[str], object]:
    def parse_choice(name: str) -> object:
        if name not in choices:
            raise argparse.ArgumentTypeError(f"choose from {', '.join(choices)}")
        return choices[name]

    return parse_choice


def _build_parser(commands: dict[str, Command]) -> argparse.ArgumentParser:
    converters = {
        int: int,
        int | None: int,
        date: date.fromisoformat,
        date | None: date.fromisoformat,
        Profile: _make_choice_parser({"full": FULL, "lite": LITE}),
        Table: _make_choice_parser({table.name: table for table in ALL_TABLES}),
    }
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Sales and stock analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in commands.items():
        description = inspect.getdoc(command)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            converter = converters.get(parameter.annotation, str)
            flag = f"--{parameter.name.replace('_', '-')}"
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, type=converter)
            elif parameter.annotation is bool:
                subparser.add_argument(flag, action="store_true")
            else:
                subparser.add_argument(flag, type=converter, default=parameter.default)
        subparser.add_argument(
            "--output",
            help="write the whole result to this new folder: CSV if *.csv, else Parquet",
        )
        subparser.add_argument(
            "--local-cores",
            type=int,
            help="run on this machine alone, tuned for this many cores",
        )
    return parser


def _get_input_bytes(spark: SparkSession, arguments: Mapping[str, object]) -> int:
    input_dirs = [
        path for name, path in arguments.items() if name.endswith("_dir") and path
    ]
    return max(Location(spark, path).size() for path in input_dirs)


def main(
    argv: Sequence[str] | None = None, commands: dict[str, Command] | None = None
) -> None:
    """Parse the arguments and run one of `commands`, which defaults to all queries and maintenance commands."""
    commands = commands or {**all_queries(), **get_public_functions(maintenance)}
    arguments = vars(_build_parser(commands).parse_args(argv))
    name, output, cores = (
        arguments.pop(option) for option in ("command", "output", "local_cores")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)

    spark = local_session(cores) if cores else build_session()
    # Streaming queries shuffle one micro-batch at a time, regardless of the input directory's size.
    if name not in get_public_functions(streaming):
        scale_shuffle_partitions(spark, _get_input_bytes(spark, arguments))
    result = commands[name](spark, **arguments)
    if output and output.endswith(".csv"):
        write_csv(result, output)
    elif output:
        result.write.parquet(output)
    else:
        result.show(truncate=120)
