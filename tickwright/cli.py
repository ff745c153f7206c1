"""The command line: ``python -m tickwright JOB --data-dir TABLES [--output-dir FOLDER]``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import SparkSession

from tickwright.catalog import discover_jobs, steps
from tickwright.errors import TickwrightError
from tickwright.operators.alerts import AlertRule
from tickwright.session import build_session
from tickwright.sources.formats import write_files

# Converters for arguments whose types JSON cannot represent directly.
_ARGUMENT_CONVERTERS: dict[str, Callable[[Any], Any]] = {
    "as_of": datetime.fromisoformat,
    "experiment": str,
    "snapshot": str,
    "alert_rules": lambda rules: [AlertRule(**rule) for rule in rules],
}

_FOLDER_ARGUMENT_HELP = {
    "data_dir": "the folder of input tables",
    "output_dir": "where the job's tables go",
    "folder": "the output folder of the job to continue from",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job. Return exit status 1 on a ``TickwrightError`` or a failed performance gate."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    job = (discover_jobs() | steps())[options.job]
    try:
        arguments = parse_job_arguments(job, options.set)
    except (TypeError, ValueError) as error:
        parser.error(str(error))
    arguments |= {
        name: getattr(options, name)
        for name in _FOLDER_ARGUMENT_HELP
        if name in options
    }

    try:
        result = job(spark or build_session(options.master), **arguments)
    except TickwrightError as error:
        print(f"{options.job}: {error}", file=sys.stderr)
        return 1
    if options.result:
        write_files(result, options.result, "parquet")
    else:
        result.show(options.show, truncate=40)
    return int(
        options.job == "performance_gate" and not result.where("NOT passed").isEmpty()
    )


def parse_job_arguments(
    job: Callable[..., Any], assignments: Sequence[str]
) -> dict[str, Any]:
    """Parse ``name=value`` and ``name.field=value`` into a job's keyword arguments.

    Values are parsed as JSON, falling back to plain strings. ``name.field`` overrides one field of
    a dataclass argument such as ``rules``, ``spec`` or ``limits``.
    """
    signature = inspect.signature(job)
    arguments: dict[str, Any] = {}
    for assignment in assignments:
        target, _, raw_value = assignment.partition("=")
        name, _, field = target.partition(".")
        value = _ARGUMENT_CONVERTERS.get(name, lambda x: x)(_parse_value(raw_value))
        if field:
            if name not in signature.parameters:
                raise ValueError(f"{job.__name__} has no argument {name!r}")
            current = arguments.get(name, signature.parameters[name].default)
            value = dataclasses.replace(current, **{field: value})
        arguments[name] = value
    signature.bind_partial(**arguments)
    return arguments


def _parse_value(raw_value: str) -> Any:
    try:
        value = json.loads(raw_value)
    except json.JSONDecodeError:
        return raw_value
    return tuple(value) if isinstance(value, list) else value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickwright", description="Run a job or a query."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (discover_jobs() | steps()).items():
        job_doc = inspect.getdoc(job).replace("%", "%%")
        command = commands.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        _, *parameters = inspect.signature(job).parameters
        settable = [param for param in parameters if param not in _FOLDER_ARGUMENT_HELP]
        for param in (param for param in parameters if param in _FOLDER_ARGUMENT_HELP):
            command.add_argument(
                f"--{param.replace('_', '-')}",
                required=True,
                help=_FOLDER_ARGUMENT_HELP[param],
            )
        command.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME[.FIELD]=VALUE",
            help=f"change an argument: {', '.join(settable) or 'this job has none'}",
        )
        command.add_argument(
            "--result", help="write the result as Parquet to this new folder"
        )
        command.add_argument(
            "--show", type=int, default=20, help="else print so many of its rows"
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
    return parser
