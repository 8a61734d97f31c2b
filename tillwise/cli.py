"""The command line: one subcommand per job, with the job's settings as its options."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from importlib import import_module
from pathlib import Path
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tillwise import plans, streaming
from tillwise.plans.common import Target
from tillwise.session import build_session
from tillwise.sources.database import Database
from tillwise.thresholds import Thresholds

_HELPER_MODULES = ("common", "feeds")
_HELP = {
    "target": "folder or database table to write to; without it the job only rehearses",
    "published": "folder or database table of published rules; without it the source's own",
    "feed_folder": "folder for the CSV feed; without it the export is only rehearsed",
    "landing": "folder in which files arrive; without it the source is replayed",
    "raw_folder": "folder of raw till files; without it they are restored from the source",
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of the job modules, by name."""
    modules = [
        import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
        if module.name not in _HELPER_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """The parser for all jobs. Their help texts are their docstrings."""
    parser = argparse.ArgumentParser(
        "tillwise", description="Market-basket jobs on Spark."
    )
    commands = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        text = inspect.getdoc(job)
        command = commands.add_parser(name, help=text.splitlines()[0], description=text)
        command.set_defaults(job=job)
        source = command.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--source", metavar="FOLDER", help="folder of Parquet source tables"
        )
        source.add_argument("--source-db", dest="source", **_DATABASE_OPTION)
        for setting in _get_job_parameters(job):
            _add_option(command, setting)
        command.add_argument(
            "--output", metavar="FOLDER", help="new folder for the whole result"
        )
    return parser


def run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run the job that parsed arguments name."""
    values = dict(vars(arguments))
    if "thresholds" in inspect.signature(arguments.job).parameters:
        values["thresholds"] = Thresholds(
            arguments.min_support, arguments.min_confidence
        )
    for table in ("target", "published"):
        if database := values.get(f"{table}_db"):
            if not values[table]:
                raise ValueError(f"--{table}-db needs the table's name as --{table}")
            values[table] = database.table(spark, values[table])
    settings = {
        setting.name: values[setting.name]
        for setting in _get_job_parameters(arguments.job)
    }
    return arguments.job(spark, arguments.source, **settings)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and store its result or show the first rows."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    result = run(build_session(), arguments)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=80)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """A job's parameters after the session and the source."""
    return list(inspect.signature(job).parameters.values())[2:]


def _database(path: str) -> Database:
    """A database from a JSON file, which keeps the login off the command line."""
    return Database(**json.loads(Path(path).read_text("utf-8")))


def _number_range(text: str) -> range:
    first, last = text.split("..")
    return range(int(first), int(last) + 1)


_DATABASE_OPTION = {
    "type": _database,
    "metavar": "FILE",
    "help": "JSON file describing a database",
}
_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    range: _number_range,
}


def _add_option(command: argparse.ArgumentParser, setting: inspect.Parameter) -> None:
    def add(name: str, annotation: object, default: object) -> None:
        kind = next(iter(get_args(annotation)), annotation)
        command.add_argument(
            f"--{name.replace('_', '-')}",
            type=_PARSERS.get(kind, kind),
            nargs="+" if get_origin(annotation) is Sequence else None,
            metavar={range: "FIRST..LAST", str: "TEXT"}.get(
                kind, kind.__name__.upper()
            ),
            default=default,
            help=_HELP.get(name) if default is None else "default: %(default)s",
        )

    if setting.annotation is Thresholds:
        for field in fields(Thresholds):
            add(field.name, field.type, getattr(setting.default, field.name))
    else:
        add(setting.name, setting.annotation, setting.default)
    if setting.annotation == Target | None:
        command.add_argument(f"--{setting.name}-db", **_DATABASE_OPTION)
