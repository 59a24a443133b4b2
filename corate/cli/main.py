"""Build, evaluate and query a recommender whose files lie under one storage root."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from corate.cli.commands import COMMAND_REGISTRY
from corate.cli.modes import MODES, Listing, Report
from corate.errors import CorateError, OptionError
from corate.jobs.options import JobOptions
from corate.plans.scratch import scratch_scope
from corate.queries.index import discover_queries
from corate.session import start_session
from corate.sources.storage import Storage

_ROWS_SHOWN = 100

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command; ``run`` is implied if none is named. Exits with 2 on bad options and 1 if the job cannot run."""
    argv = list(sys.argv[1:] if argv is None else argv)
    parser, names = _build_parser()
    if not argv or argv[0] not in (*names, "-h", "--help"):
        argv.insert(0, "run")
    arguments = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("corate").setLevel(logging.INFO)
    try:
        arguments.pop("handler")(**arguments)
    except CorateError as error:
        parser.exit(2 if isinstance(error, OptionError) else 1, f"corate: {error}\n")


def _build_parser() -> tuple[argparse.ArgumentParser, list[str]]:
    parser = argparse.ArgumentParser(prog="corate", description=__doc__)
    commands = parser.add_subparsers(metavar="command")

    def add(name: str, summary: str, handler: Callable) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=summary, description=summary)
        command.set_defaults(handler=handler)
        return command

    run = add(
        "run",
        "Build, evaluate or recommend, as nine positional options choose. The default.",
        _run_mode,
    )
    option_names = " ".join(field.name for field in fields(JobOptions))
    run.add_argument(
        "--config", type=Path, help="a JSON file with the same options by name"
    )
    run.add_argument(
        "args", nargs=argparse.REMAINDER, help=f"in order, all optional: {option_names}"
    )

    for function, arguments in COMMAND_REGISTRY.items():
        command = add(
            function.__name__.replace("_", "-"),
            _get_doc_summary(function),
            partial(_run_command, function),
        )
        command.add_argument(
            "--root",
            required=True,
            help="the storage root: a folder or any URI Hadoop can open",
        )
        for name, settings in arguments.items():
            command.add_argument(name, **settings)
    add("queries", "List the ready-made queries.", _list_queries)
    return parser, list(commands.choices)


def _run_mode(args: list[str], config: Path | None) -> None:
    if config and args:
        raise OptionError("give either --config or positional arguments")
    options = (
        JobOptions.from_config(_read_config(config))
        if config
        else JobOptions.from_args(args)
    )
    log.info("Running %s", options.mode)
    master = "local[*]" if options.local else None
    _execute(
        partial(MODES[options.mode], options=options),
        options.storage_root or ".",
        master,
    )


def _run_command(function: Callable[..., Report], root: str, **arguments) -> None:
    if not root:
        raise OptionError("a storage root is required")
    _execute(partial(function, **arguments), root)


def _execute(
    job: Callable[[Storage], Report], root: str, master: str | None = None
) -> None:
    spark = start_session(master)
    with scratch_scope(spark):
        report = job(Storage(spark, root))
        if isinstance(report, Listing):
            report.rows.show(report.rows.count(), truncate=False)
        elif isinstance(report, DataFrame):
            report.show(_ROWS_SHOWN, truncate=False)
        else:
            print(report)


def _list_queries() -> None:
    for name, function in discover_queries().items():
        print(f"{name:<30}{_get_doc_summary(function)}")


def _read_config(path: Path) -> dict:
    try:
        config = json.loads(path.read_text())
    except (OSError, ValueError) as error:
        raise OptionError(f"cannot read {path}: {error}") from error
    if not isinstance(config, dict):
        raise OptionError(f"{path} must hold a JSON object")
    return config


def _get_doc_summary(function: Callable) -> str:
    return function.__doc__.partition("\n")[0]
