"""Command-line interface with one subcommand per job. The exit status is 0 on success and 1 if the job fails."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from hireloom import commands
from hireloom.catalogue import PACKAGES, all_queries, queries_of
from hireloom.errors import JobFailed
from hireloom.session import build_session

COMMANDS = {
    "land": commands.land,
    "restore": commands.restore,
    "attach": commands.attach,
    "load": commands.load,
    "load-current": commands.load_current,
    "load-mirror": commands.load_mirror,
    "load-strict": commands.load_strict,
    "build": commands.build,
    "finish-build": commands.finish_build,
    "build-extras": commands.build_extras,
    "test": commands.test,
    "show": commands.show,
    "describe": commands.describe,
    "refresh": commands.refresh,
    "refresh-chosen": commands.refresh_chosen,
    "refresh-mirror": commands.refresh_mirror,
    "resume": commands.resume,
    "preview": commands.preview,
    "compact": commands.compact,
    "export": commands.export,
    "merge": commands.merge,
    "update-star": commands.update_star,
    "backfill": commands.backfill,
    "history": commands.history,
    "company-keys": commands.company_keys,
    "train-salary": commands.train_salary,
    "train-roles": commands.train_roles,
    "backtest": commands.backtest,
    "stream": commands.stream,
    "query": commands.query,
}

# argparse settings for each command parameter, keyed by parameter name.
_OPTIONS = {
    "data": {"help": "folder of input tables, each named <table>.parquet"},
    "landing": {"help": "folder of landing files"},
    "warehouse": {"help": "folder of the warehouse"},
    "report": {"help": "folder of the table that gets each search's outcome"},
    "output": {"help": "folder to write to"},
    "page_cap": {
        "type": int,
        "help": "most result pages of one search (default: %(default)s)",
    },
    "countries": {
        "nargs": "+",
        "help": "country codes of the searches to land (default: all)",
    },
    "titles": {
        "nargs": "+",
        "help": "job titles of the searches to land (default: all)",
    },
    "stamp": {
        "type": datetime.fromisoformat,
        "help": "load_date of the loaded rows (default: now, in UTC)",
    },
    "select": {
        "help": "model to rebuild with all downstream of it; empty for all (default: %(default)s)"
    },
    "model": {"choices": [model.name for model in commands.MODELS]},
    "refresh_id": {"help": "name of the refresh; give the same one to resume it"},
    "rows": {"type": int, "help": "rows to show (default: %(default)s)"},
    "first_day": {
        "type": date.fromisoformat,
        "help": "first load day (default: the earliest)",
    },
    "last_day": {
        "type": date.fromisoformat,
        "help": "last load day, included (default: the latest)",
    },
    "test_from": {
        "type": date.fromisoformat,
        "help": "first day of the held-out postings (default: %(default)s)",
    },
    "months": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "first days of the months to test on",
    },
    "job": {"choices": commands.STREAMS},
    "every": {
        "help": "keep running, with batches this far apart, such as '1 minute' (default: catch up and stop)"
    },
    "name": {
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "a query from 'hireloom list'",
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hireloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **kwargs,
                **_OPTIONS[parameter.name],
            )
    subparsers.add_parser("list", help="List the queries that 'query' can run.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    if name == "list":
        _list_queries()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hireloom").setLevel(logging.INFO)
    try:
        COMMANDS[name](SparkSession.getActiveSession() or build_session(), **options)
    except (JobFailed, AnalysisException) as exc:
        print(f"{name} failed: {exc}", file=sys.stderr)
        return 1
    return 0


def _list_queries() -> None:
    for package in PACKAGES:
        print(package)
        for name, query in queries_of(package).items():
            print(f"  {name:30}{query.__doc__}")
