"""Command-line interface: `routebeat JOB DATA_DIR [options]`, with one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from routebeat.demand.boosting import TreeSettings
from routebeat.jobs import Job, all_jobs
from routebeat.models import Warehouse
from routebeat.period import DEFAULT_WINDOW, Period
from routebeat.session import build_session
from routebeat.sinks.tables import write_table


def _parse_period(text: str) -> Period:
    start, _, end = text.partition("..")
    try:
        return Period(start, end)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None


def _parse_report_period(text: str) -> Period | None:
    start, _, end = text.partition("..")
    return Period.optional(start or None, end or None)


def _parse_tree_settings(text: str) -> TreeSettings:
    return TreeSettings(
        **dict(zip(("n_trees", "n_partitions"), map(int, text.split(",", 1))))
    )


PERIOD_OPTION = {"type": _parse_period, "metavar": "START..END"}
OPTIONS = {
    "output_dir": {"help": "folder for the tables that the job writes and maintains"},
    "landing_dir": {"help": "take the downloads from this folder tree"},
    "feeds_dir": {"help": "folder of further feeds, one sub-folder per feed id"},
    "model_dir": {"help": "use the model saved in this folder instead of training one"},
    "window": {**PERIOD_OPTION, "help": "the days that the warehouse covers"},
    "new_window": {
        **PERIOD_OPTION,
        "help": "the days that the fact shall cover afterwards",
    },
    "period": {
        **PERIOD_OPTION,
        "type": _parse_report_period,
        "help": "the days to report on; all, unless both ends are given",
    },
    "cut_date": {
        "type": date.fromisoformat,
        "help": "first day that is not trained on",
    },
    "cut_dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "first day of each month to score",
    },
    "settings": {
        "type": _parse_tree_settings,
        "metavar": "TREES[,PARTITIONS]",
        "help": "number of trees and of tasks fitting them",
    },
    "weekday": {
        "type": int,
        "choices": range(1, 8),
        "help": "day of the week, from 1 for Monday",
    },
    "month": {"type": int, "choices": range(1, 13), "help": "month of the year"},
    "temperature": {"type": float, "help": "the day's mean temperature in °C"},
    "service_date": {
        "type": date.fromisoformat,
        "help": "the day whose timetable is used",
    },
    "feed_id": {"type": int, "help": "only this feed"},
    "route_id": {"help": "only the route with exactly this id"},
    "limit": {"type": int, "help": "rows per feed"},
    "n_classes": {"type": int, "help": "number of classes"},
    "min_share": {"type": float, "help": "least share of all passages"},
    "files_per_batch": {"type": int, "help": "most input files in one micro-batch"},
    "query": {"help": "the SQL text"},
    "strict": {
        "action": "store_true",
        "help": "end with an error unless every feed passes",
    },
}


def sql(
    spark: SparkSession, data_dir: str, query: str, window: Period = DEFAULT_WINDOW
) -> DataFrame:
    """Run a Spark SQL query with each warehouse model registered as a view of the same name."""
    Warehouse.from_folder(spark, data_dir, window).create_views()
    return spark.sql(query)


COMMANDS = {**all_jobs(), "sql": sql}
DESCRIPTION = "Build and query a warehouse of transit supply."


def build_parser(
    jobs: Mapping[str, Job] = COMMANDS,
    options: Mapping[str, dict] = OPTIONS,
    purpose: str = DESCRIPTION,
) -> argparse.ArgumentParser:
    """Build a subcommand per job, using its docstring as help. `options` maps parameters to their argparse settings."""
    parser = argparse.ArgumentParser(prog="routebeat", description=purpose)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of the input tables")
        for option, parameter in list(inspect.signature(job).parameters.items())[2:]:
            flag = f"--{option.replace('_', '-')}"
            required = parameter.default is parameter.empty
            subparser.add_argument(
                flag, required=required, default=argparse.SUPPRESS, **options[option]
            )
        subparser.add_argument(
            "--save",
            metavar="DIR",
            help=f"write the whole result to DIR/{name}.parquet",
        )
        subparser.add_argument(
            "--local-cores",
            type=int,
            metavar="N",
            help="run on this machine with N cores",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run one job. Its arguments are validated before Spark starts."""
    options = vars((parser or build_parser()).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("routebeat").setLevel(logging.INFO)
    name, job, data_dir, save_dir = map(
        options.pop, ("name", "job", "data_dir", "save")
    )
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    result = job(
        build_session(options.pop("local_cores"), spark_conf), data_dir, **options
    )
    if save_dir:
        write_table(result, save_dir, name)
    else:
        result.show(truncate=40)
