"""Command-line interface with one subcommand per job, intended for use by a scheduler."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from varve import hr
from varve.commands import COMMANDS, COMMANDS_WITHOUT_LAKE
from varve.days import parse_day
from varve.entities import Registry
from varve.errors import InvalidDay, VarveError
from varve.plans.catalog import named_queries
from varve.session import start_session
from varve.sources.lake import LAYERS, Lake


def _parse_day_arg(text: str) -> date:
    try:
        return parse_day(text)
    except InvalidDay as error:
        raise argparse.ArgumentTypeError(str(error)) from None


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) == 0:
        raise argparse.ArgumentTypeError("expected a number above 0")
    return int(text)


def _parse_layer_root(text: str) -> tuple[str, str]:
    layer, _, path = text.partition("=")
    if layer not in LAYERS or not path:
        raise argparse.ArgumentTypeError(
            f"expected LAYER=FOLDER, with one of {', '.join(LAYERS)}"
        )
    return layer, path


# Maps job parameter names to CLI options. An option is required if its parameter has no default.
OPTIONS: dict[str, tuple[str, dict]] = {
    "entity": ("--entity", {"help": "a registered entity"}),
    "entities": (
        "--entity",
        {"action": "append", "help": "may be repeated; all entities by default"},
    ),
    "day": ("--date", {"type": _parse_day_arg, "help": "a day as yyyy-MM-dd"}),
    "run_day": (
        "--date",
        {"type": _parse_day_arg, "help": "the day of the run, as yyyy-MM-dd"},
    ),
    "first_day": ("--from", {"type": _parse_day_arg, "help": "the first day"}),
    "last_day": ("--to", {"type": _parse_day_arg, "help": "the last day"}),
    "cutoff": (
        "--cutoff",
        {"type": _parse_day_arg, "help": "the first day that stays complete"},
    ),
    "grace_days": (
        "--grace-days",
        {"type": int, "help": "how long a deleted key keeps its data"},
    ),
    "loads_too": (
        "--loads-too",
        {"action": "store_true", "help": "erase from bronze as well"},
    ),
    "file": ("--file", {"help": "a CSV file, or a folder of CSV parts"}),
    "strict": (
        "--strict",
        {"action": "store_true", "help": "fail on a bad row instead of going on"},
    ),
    "guard": (
        "--guard",
        {"action": "store_true", "help": "hold back a load that deletes over a fifth"},
    ),
    "target": ("--target", {"help": "a new folder to write to"}),
    "folder": ("--source", {"help": "a folder of Parquet days"}),
    "feed": ("--feed", {"help": "a folder that Parquet files are added to"}),
    "layer": ("--layer", {"choices": ["bronze", "silver"]}),
    "n_rows": (
        "--rows",
        {"type": int, "help": "the size of the table on its first day"},
    ),
    "application": (
        "--application",
        {"help": "the system whose landing zone is watched"},
    ),
    "every": (
        "--every",
        {"help": "keep running and look this often, such as '1 minute'"},
    ),
    "version": ("--version", {"type": int, "help": "the version to return to"}),
    "keep": (
        "--keep",
        {"type": _parse_positive_int, "help": "how many versions must stay readable"},
    ),
    "name": ("--name", {"help": "a lower-case name for the entity"}),
    "key": (
        "--key",
        {"action": "append", "help": "a header name of the key; may be repeated"},
    ),
    "statement": ("--statement", {"help": "a SQL query"}),
    "query": (
        "--query",
        {"choices": list(named_queries()), "metavar": "NAME", "help": "%(choices)s"},
    ),
    "data": ("--data", {"help": "the folder of an extract, or the root of a lake"}),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, deriving help text from job docstrings and options from job signatures."""
    parser = argparse.ArgumentParser(
        "varve", description="Change history from daily full loads."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        summary = inspect.getdoc(job).partition("\n")[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        needs_lake = name not in COMMANDS_WITHOUT_LAKE
        subparser.add_argument(
            "--lake", required=needs_lake, default=".", help="the lake's root folder"
        )
        subparser.add_argument(
            "--root",
            action="append",
            default=[],
            type=_parse_layer_root,
            metavar="LAYER=FOLDER",
            help="keep a layer elsewhere, such as in a bucket of its own; may be repeated",
        )
        subparser.add_argument(
            "--registry", help="a JSON file of entities; those of HR by default"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in OPTIONS:
                flag, settings = OPTIONS[parameter.name]
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag,
                    dest=parameter.name,
                    required=required,
                    default=argparse.SUPPRESS,
                    **settings,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 2 for a usage error and 1 if the job rejects its input."""
    arguments = vars(build_parser().parse_args(argv))
    job, root, layer_roots, registry_file = (
        arguments.pop(name) for name in ("job", "lake", "root", "registry")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("varve").setLevel(logging.INFO)
    try:
        registry = (
            Registry.from_json(Path(registry_file).read_text())
            if registry_file
            else hr.REGISTRY
        )
        if "entity" in arguments:
            arguments["entity"] = registry[arguments["entity"]]
        if "entities" in arguments:
            arguments["entities"] = [registry[name] for name in arguments["entities"]]
        job(
            Lake(start_session(), root, registry, layers=dict(layer_roots)), **arguments
        )
    except VarveError as error:
        print(f"varve: {error}", file=sys.stderr)
        return 1
    return 0
