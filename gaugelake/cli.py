"""The command line: run streams, mend tables, watch the board, and ask for reports."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import fields

from gaugelake import commands
from gaugelake.config import LAYERS, TABLE_FORMATS, Settings, every_trigger
from gaugelake.jobs.compaction import TARGET_FILE_BYTES
from gaugelake.models.catalog import MODELS
from gaugelake.plans.catalog import PLANS
from gaugelake.session import build_session, get_connector_packages
from gaugelake.sources.lake import Lake
from gaugelake.sources.workspace import tidied
from gaugelake.streaming.catalog import STREAMS, TOPIC_STREAMS
from gaugelake.streaming.runner import StreamFailed

log = logging.getLogger(__name__)

_SETTING_NAMES = [field.name for field in fields(Settings)]


def main(arguments: Sequence[str] | None = None) -> int:
    """Carry out one command and return the exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gaugelake").setLevel(logging.INFO)
    parser = build_parser()
    options = vars(parser.parse_args(arguments))
    try:
        settings = _pop_settings(options)
    except ValueError as problem:
        parser.error(str(problem))

    name = options.pop("name")
    command = options.pop("command")
    if name == "packages":
        print(",".join(get_connector_packages(settings)))
    elif name == "list":
        for plan_name, plan in PLANS.items():
            print(f"{plan_name:30}{_get_help_summary(plan)}")
    else:
        spark = build_session(name, settings, _uses_topic(name, options))
        try:
            with tidied(spark):
                command(Lake(spark, settings), **options)
        except StreamFailed:
            log.exception("%s ended with an error", name)
            return 1
        except KeyboardInterrupt:
            log.info("%s was interrupted", name)
            return 130
    return 0


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per function in `gaugelake.commands`; each also takes every setting."""
    parser = argparse.ArgumentParser(prog="gaugelake", description=__doc__)
    subcommands = parser.add_subparsers(dest="name", required=True, metavar="command")
    shared = _settings_parser()

    def add(command: Callable, by_day: bool = False) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        own = subcommands.add_parser(
            name, parents=[shared], help=_get_help_summary(command)
        )
        own.set_defaults(command=command)
        if by_day:
            own.add_argument(
                "--days",
                nargs="+",
                type=commands.utc_day,
                help="UTC dates; default: all",
            )
        return own

    add(commands.stream).add_argument("names", nargs="+", choices=STREAMS)
    add(commands.medallion)
    board = add(commands.dashboard)
    board.add_argument("--refreshes", type=int, help="default: until interrupted")
    board.add_argument(
        "--output", help="folder for the three feeds; default: the board path"
    )

    add(commands.reprocess)
    add(commands.reset_gold)
    replay = add(commands.replay)
    replay.add_argument(
        "--into", default="replay", help="prefix of the tables to write"
    )
    start = replay.add_mutually_exclusive_group(required=True)
    start.add_argument(
        "--since", type=commands.utc_time, help="time of arrival in ISO 8601"
    )
    start.add_argument(
        "--offsets", help='JSON such as {"sensor-readings": {"0": 1200}}'
    )
    add(commands.catch_up)
    other_bronze = add(commands.import_bronze)
    other_bronze.add_argument(
        "source", help="folder of the other table; it is only read"
    )
    other_bronze.add_argument("--source-format", choices=TABLE_FORMATS, default="delta")
    add(commands.drop_repeats, by_day=True)
    add(commands.merge_late, by_day=True)
    add(commands.backfill, by_day=True)
    add(commands.reflag)
    add(commands.redrive).add_argument(
        "--into-silver", action="store_true", help="also add them to silver"
    )
    add(commands.rollups, by_day=True)
    add(commands.publish, by_day=True)
    compact = add(commands.compact, by_day=True)
    compact.add_argument("layer", choices=[*LAYERS, "dead_letters"])
    compact.add_argument(
        "--target-bytes", type=int, default=TARGET_FILE_BYTES, help="for Parquet tables"
    )

    add(commands.train, by_day=True).add_argument("model", choices=MODELS)
    score = add(commands.score, by_day=True)
    score.add_argument("model", choices=MODELS)
    query = add(commands.query)
    query.add_argument(
        "plan", choices=PLANS, metavar="plan", help="see the list command"
    )
    query.add_argument(
        "--data-dir", help="folder of exported tables; default: the live tables"
    )
    for report in (score, query):
        report.add_argument(
            "--output",
            help="new Parquet folder for the result; default: show some rows",
        )

    for name, purpose in (
        ("list", "Name all plans."),
        ("packages", "Print the connectors to submit with."),
    ):
        subcommands.add_parser(name, parents=[shared], help=purpose).set_defaults(
            command=None
        )
    return parser


def _settings_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    group = parser.add_argument_group(
        "settings", "Each overrides the environment variable of its name."
    )
    for field in fields(Settings):
        group.add_argument(
            f"--{field.name.replace('_', '-')}", help=f"default: {field.default!r}"
        )
    group.add_argument(
        "--trigger",
        help="for all streams: an interval, or available-now to drain and stop",
    )
    return parser


def _pop_settings(options: dict) -> Settings:
    """Remove the settings from the parsed `options`, leaving the command's own arguments."""
    trigger = options.pop("trigger")
    given = {
        name: text for name in _SETTING_NAMES if (text := options.pop(name)) is not None
    }
    return Settings.from_env(
        os.environ, **(every_trigger(trigger) if trigger else {}) | given
    )


def _uses_topic(command: str, options: dict) -> bool:
    """Whether a command may read or write the topic. The others start without fetching its connector."""
    if command == "stream":
        return not TOPIC_STREAMS.isdisjoint(options["names"])
    return command in ("medallion", "catch-up", "publish") or (
        command == "query" and not options["data_dir"]
    )


def _get_help_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0].replace("%", "%%")
