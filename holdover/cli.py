"""Watch a directory, publish into one, or run a report or job."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from holdover.plans.catalog import plans
from holdover.session import session_builder
from holdover.sources.listing import list_directory
from holdover.storage.publishing import Draft
from holdover.streaming.sinks import TickSink, VersionSink
from holdover.streaming.watcher import Watcher

# Maps each option of the watch command to the Spark config key it overrides.
WATCH_CONFIG_KEYS = {
    "directory": "spark.holdover.directory",
    "checkpoint": "spark.holdover.checkpoint",
    "interval": "spark.holdover.interval",
    "remember": "spark.holdover.minRememberDuration",
    "new-files-only": "spark.holdover.newFilesOnly",
    "include": "spark.holdover.include",
    "exclude": "spark.holdover.exclude",
    "format": "spark.holdover.format",
    "schema": "spark.holdover.schema",
    "input-format": "spark.holdover.inputFormat",
    "key-class": "spark.holdover.keyClass",
    "value-class": "spark.holdover.valueClass",
    "lister": "spark.holdover.lister",
}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("holdover").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="holdover", description=__doc__)
    commands = parser.add_subparsers(required=True)

    watch = commands.add_parser(
        "watch", help="write the snapshots of a directory to a table as they arrive"
    )
    watch.set_defaults(command=_watch)
    watch.add_argument("output", help="the Parquet table to write")
    for option, config_key in WATCH_CONFIG_KEYS.items():
        watch.add_argument(
            f"--{option}",
            dest=config_key,
            metavar="VALUE",
            help=f"overrides {config_key}",
        )
    watch.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a reader option",
    )
    watch.add_argument(
        "--every-tick",
        action="store_true",
        help="write each tick, and not each version once",
    )
    watch.add_argument(
        "--once",
        action="store_true",
        help="run the ticks that are due and exit, for use from cron",
    )

    publish = commands.add_parser(
        "publish", help="copy a Parquet table into a watched directory as one version"
    )
    publish.set_defaults(command=_publish)
    publish.add_argument("table")
    publish.add_argument("directory")
    publish.add_argument("name", help="the name of the new folder")

    listing = commands.add_parser("list", help="show the entries of a directory")
    listing.set_defaults(command=_list)
    listing.add_argument("directory")

    commands.add_parser("plans", help="describe the reports and jobs").set_defaults(
        command=_describe_plans
    )

    run = commands.add_parser("run", help="run a report or job over a folder of tables")
    run.set_defaults(command=_run_plan)
    run.add_argument("plan", choices=plans(), metavar="plan")
    run.add_argument("tables")
    run.add_argument(
        "--state", help="where a job keeps its tables and checkpoint between runs"
    )
    run.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its start",
    )
    return parser


def _get_spark_session() -> SparkSession:
    return session_builder().getOrCreate()


def _watch(arguments: argparse.Namespace) -> None:
    spark, arg_values = _get_spark_session(), vars(arguments)
    overrides = {
        key: arg_values[key]
        for key in WATCH_CONFIG_KEYS.values()
        if arg_values[key] is not None
    }
    overrides.update(
        f"spark.holdover.option.{option}".split("=", 1) for option in arguments.option
    )
    sink = (TickSink if arguments.every_tick else VersionSink)(spark, arguments.output)
    cache_kwargs = {} if arguments.every_tick else {"storage_level": None}
    with Watcher.from_settings(spark, overrides, **cache_kwargs) as watcher:
        if arguments.once:
            watcher.advance(sink)
        else:
            watcher.start(sink).awaitTermination()


def _publish(arguments: argparse.Namespace) -> None:
    print(
        Draft(
            _get_spark_session().read.parquet(arguments.table), arguments.directory
        ).publish(arguments.name)
    )


def _list(arguments: argparse.Namespace) -> None:
    for entry in list_directory(
        _get_spark_session(), arguments.directory
    ).toLocalIterator():
        print(*entry, sep="\t")


def _describe_plans(arguments: argparse.Namespace) -> None:
    for name, plan in plans().items():
        print(f"{name}: {inspect.getdoc(plan).splitlines()[0]}")


def _run_plan(arguments: argparse.Namespace) -> None:
    plan = plans()[arguments.plan]
    state_kwargs = {} if arguments.state is None else {"output": arguments.state}
    if state_kwargs and "output" not in inspect.signature(plan).parameters:
        raise SystemExit(f"{arguments.plan} keeps no state")
    result = plan(_get_spark_session(), arguments.tables, **state_kwargs)
    if arguments.save is None:
        result.show(truncate=False)
    else:
        result.write.parquet(arguments.save)
