"""The command line: run a job on a lake, keep a table current from a stream, or run a query."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from halfspace import schemas
from halfspace.plans.all_layers import run_all_layers
from halfspace.plans.bronze import init_from_export, run_bronze
from halfspace.plans.compaction import compact_files
from halfspace.plans.gold import run_gold, run_profiles
from halfspace.plans.importing import Store, import_stores
from halfspace.plans.lake import Lake
from halfspace.plans.publishing import publish_gold
from halfspace.plans.refresh import refresh_lake
from halfspace.plans.silver import run_quarantine, run_silver
from halfspace.queries import (
    feed,
    gold,
    ingestion,
    models,
    quality,
    reports,
    silver,
    streams,
)
from halfspace.queries.tables import Tables
from halfspace.session import get_session
from halfspace.sources.export import Export, scan_table
from halfspace.sources.table import Table
from halfspace.streaming import landing, monitoring, totals
from halfspace.streaming.runner import LiveTable, read_parquet_stream

# Each streaming job, the schema of its inbox and whether it needs the calendar.
STREAMS = {
    "events": (landing.stream_events, schemas.RESPONSES, False),
    "calendar": (landing.stream_calendar, schemas.RESPONSES, True),
    "player-threat": (totals.stream_player_threat, schemas.EVENTS, True),
    "scoreboard": (totals.stream_scoreboard, schemas.SHOTS, False),
    "readiness": (monitoring.stream_match_readiness, schemas.RESPONSES, False),
    "fetch-health": (monitoring.stream_fetch_health, schemas.RESPONSES, False),
}

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (ingestion, feed, silver, gold, reports, quality, models, streams)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start a lake from the collector's export."""
    init_from_export(
        Export(spark, args.export), Lake(spark, args.lake).bronze, copy=args.copy
    )


def _import_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add seasons to a lake from stores with a file per request."""
    stores = [Store(int(season_id), *paths) for season_id, *paths in args.store]
    import_stores(spark, stores, Lake(spark, args.lake).bronze.folder)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a batch of responses into the bronze tables."""
    responses = scan_table(spark, args.responses, schemas.RESPONSES)
    print(
        "ingested batch",
        run_bronze(
            responses, Lake(spark, args.lake).bronze.folder, all_fields=args.all_fields
        ),
    )


def _refine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the silver tables."""
    lake = Lake(spark, args.lake)
    run_silver(spark, lake.bronze.folder, lake.silver.folder)


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the four core gold tables."""
    lake = Lake(spark, args.lake)
    run_gold(spark, lake.silver.folder, lake.gold.folder)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest, refine and build in turn."""
    run_all_layers(
        scan_table(spark, args.responses, schemas.RESPONSES), args.lake, args.all_fields
    )


def _profiles(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the threat, finishing and per-club profile tables."""
    run_profiles(spark, args.lake)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the silver and core gold tables up to date for the matches that ingestion has changed."""
    print("refreshed", refresh_lake(Lake(spark, args.lake)).count(), "matches")


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the four core gold tables as plain Parquet at fixed paths."""
    for name, path in publish_gold(
        spark, Lake(spark, args.lake).gold.folder, args.target
    ).items():
        print(name, path)


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the actions with missing or impossible locations to the quarantine table."""
    lake = Lake(spark, args.lake)
    print(
        "set aside",
        run_quarantine(lake.bronze.events.read(), lake.silver).count(),
        "actions",
    )


def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of replaced tables and stopped writes, which can be removed once all jobs have finished."""
    for folder in Lake(spark, args.lake).unused_folders():
        print(folder)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite a folder of small Parquet files with drifting schemas as one table."""
    compact_files(args.folder, Table(spark, args.table))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from the Parquet files that land in an inbox."""
    job, schema, needs_calendar = STREAMS[args.job]
    if needs_calendar and not args.calendar_from:
        raise SystemExit(f"the {args.job} stream needs --calendar-from")
    calendar = [Tables(spark, args.calendar_from).calendar] if needs_calendar else []
    job(
        read_parquet_stream(spark, args.inbox, schema),
        *calendar,
        LiveTable(spark, args.folder, args.interval),
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query on an export or a lake, and show or store its result."""
    result = QUERIES[args.name](spark, args.folder, **args.parameters)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="halfspace", description="Football match analytics on Apache Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        handler: Callable, *paths: str, **options: object
    ) -> argparse.ArgumentParser:
        name = handler.__name__.lstrip("_").replace("_", "-")
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **options
        )
        subparser.set_defaults(handler=handler)
        for path in paths:
            subparser.add_argument(path)
        return subparser

    adopting = command(_adopt, "export", "lake")
    adopting.add_argument(
        "--copy",
        action="store_true",
        help="copy its rows into partitions instead of linking them",
    )
    store = {
        "nargs": len(Store._fields),
        "metavar": tuple(map(str.upper, Store._fields)),
        "help": "once per season",
    }
    command(_import_files, "lake").add_argument(
        "--store", action="append", required=True, **store
    )
    for handler in (_ingest, _run):
        ingesting = command(handler, "responses", "lake")
        ingesting.add_argument(
            "--all-fields",
            action="store_true",
            help="also store the feed's undeclared fields",
        )
    for handler in (_refine, _build, _profiles, _refresh, _quarantine, _unused):
        command(handler, "lake")
    command(_publish, "lake", "target")
    command(_compact, "folder", "table")

    stream = command(_stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("inbox")
    stream.add_argument(
        "folder", help="where the table and the stream's checkpoint are kept"
    )
    stream.add_argument(
        "--calendar-from", help="the export or lake whose calendar the job starts from"
    )
    stream.add_argument(
        "--interval",
        help='such as "1 minute"; without it the stream ends when it has caught up',
    )

    listing = "\n".join(
        f"  {name}\n      {function.__doc__}" for name, function in QUERIES.items()
    )
    query = command(
        _query,
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("folder")
    query.add_argument(
        "--parameters",
        type=json.loads,
        default={},
        help='as JSON, such as \'{"team": "Rovers"}\'',
    )
    query.add_argument("--output", help="a new folder for the whole result as Parquet")
    query.add_argument("--rows", type=int, default=20, help="how many rows to show")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    settings = dict(setting.split("=", 1) for setting in args.conf)
    args.handler(get_session(args.master, settings), args)
