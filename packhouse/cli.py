"""Command-line interface: ``python -m packhouse JOB FOLDER [--option VALUE ...]``.

Options are generated from each job's function signature, so the two stay in sync.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType

from pyspark.sql import DataFrame

from packhouse.plans import (
    changes,
    dependencies,
    health,
    loading,
    lookups,
    models,
    quality,
    reports,
    usage,
)
from packhouse.session import build_session
from packhouse.streaming import changes as change_streams
from packhouse.streaming import requests as request_streams
from packhouse.streaming.runner import Pace

_BATCH_JOB_MODULES = (
    reports,
    lookups,
    dependencies,
    health,
    usage,
    quality,
    changes,
    loading,
    models,
)

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(*_BATCH_JOB_MODULES, request_streams, change_streams)

_JSON_OPTIONS = {"parameters", "properties", "table_names"}


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run one job, then save its result or show the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output_path = options.pop("save_to")
    if "interval" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))
    logging.basicConfig()
    logging.getLogger("packhouse").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=60)


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. ``@FILE`` reads more arguments from a file."""
    parser = argparse.ArgumentParser(prog="packhouse", fromfile_prefix_chars="@")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--save-to", help="a new folder for the result, as Parquet"
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    default_kwargs = {"default": default, "help": "default: %(default)s"}
    if default is parameter.empty:
        # Later directories override earlier ones on a per-table basis.
        parser.add_argument(
            parameter.name, nargs="+" if parameter.name.endswith("_dir") else None
        )
    elif isinstance(default, Pace):
        parser.add_argument(
            "--files-per-batch", type=int, help="default: all that have arrived"
        )
        parser.add_argument(
            "--interval", help='keep running, looking every "1 minute", say'
        )
    elif parameter.name == "run_time":
        help_text = (
            "the UTC time to log for changes that bring none; repeat it to resume a run"
        )
        parser.add_argument(
            flag, type=datetime.fromisoformat, required=True, help=help_text
        )
    elif parameter.name in _JSON_OPTIONS:
        parser.add_argument(flag, type=json.loads, metavar="JSON", default=default)
    elif default is False:
        parser.add_argument(flag, action="store_true")
    elif isinstance(default, tuple):
        parser.add_argument(flag, nargs="+", **default_kwargs)
    elif isinstance(default, date):
        parser.add_argument(flag, type=type(default).fromisoformat, **default_kwargs)
    else:
        parser.add_argument(
            flag, type=str if default is None else type(default), **default_kwargs
        )
