"""Run the retail batch jobs, the fleet streams and the built-in queries."""

import argparse
import glob
import os
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart import catalog
from sparkmart.functions.dates import parse_date
from sparkmart.jobs.daily_run import RunFolders, process_landed_lines, run_retail_day
from sparkmart.jobs.export import export_snapshots, restore_snapshots
from sparkmart.jobs.gate import FeedsMissingError, check_landing_folders
from sparkmart.jobs.load import (
    ABORTED,
    ABSENT,
    load_named_file,
    load_warehouse,
    get_latest_aborted_files,
)
from sparkmart.jobs.metrics import METRIC_FEEDS, backfill, compute_daily_totals
from sparkmart.schemas import FEEDS
from sparkmart.session import build_session
from sparkmart.sinks.dated import DatedTable, preview
from sparkmart.sinks.jdbc import CONNECTIONS
from sparkmart.sinks.publication import publish_changes
from sparkmart.sinks.status_tables import status_mirror_table
from sparkmart.sinks.warehouse import Warehouse
from sparkmart.sources.landing import read_landed_lines
from sparkmart.sources.messages import read_message_stream
from sparkmart.sources.tables import read_retail, read_table, stream_files
from sparkmart.streaming.poll_ingest import (
    failure_log_table,
    start_ingest,
    status_table,
)
from sparkmart.streaming.runner import Run
from sparkmart.streaming.tracking import run_tracking
from sparkmart.streaming.upsert import (
    UpsertTables,
    bootstrap_mirror,
    start_mirror,
    start_upsert,
)
from sparkmart.workspace import short_lived_intermediates

# Exit code when files have not landed yet, so a scheduler can distinguish "retry later" from a failure.
EXIT_FEEDS_MISSING = 75

# Exit code when a file was rejected because of a malformed line, leaving its table stale.
EXIT_FILE_ABORTED = 65

# Read credentials from the environment because command-line arguments are visible in process listings.
JDBC_CREDENTIAL_ENV_VARS = {
    "user": "SPARKMART_JDBC_USER",
    "password": "SPARKMART_JDBC_PASSWORD",
}

Arguments = argparse.Namespace


def load(spark: SparkSession, args: Arguments) -> int:
    """Load the landed CSV files into the five warehouse tables."""
    report_df = load_warehouse(
        read_landed_lines(spark, args.landing),
        Warehouse(spark, args.warehouse, args.database),
    )
    preview(report_df.orderBy(F.desc("is_current"), F.desc("file_name")))
    if aborted_files := get_latest_aborted_files(report_df):
        print(
            f"Not loaded for malformed lines: {', '.join(aborted_files)}.",
            file=sys.stderr,
        )
        print(
            "The texts of an 'export' may hold line breaks; read such files with 'restore'.",
            file=sys.stderr,
        )
    return EXIT_FILE_ABORTED if aborted_files else 0


def load_file(spark: SparkSession, args: Arguments) -> int:
    """Append one landed file with any name to a warehouse table, atomically and idempotently."""
    lines_df = read_landed_lines(spark, args.landing, glob.escape(args.file))
    status = load_named_file(
        lines_df, args.file, Warehouse(spark, args.warehouse, args.database), args.feed
    )
    print(f"{args.file}: {status}")
    return {ABORTED: EXIT_FILE_ABORTED, ABSENT: EXIT_FEEDS_MISSING}.get(status, 0)


def export(spark: SparkSession, args: Arguments) -> None:
    """Export the warehouse tables as CSV snapshots for a run date."""
    preview(
        export_snapshots(
            Warehouse(spark, args.warehouse).tables(), args.date, args.landing
        )
    )


def restore(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the warehouse tables with the snapshots for a run date."""
    restore_snapshots(
        Warehouse(spark, args.warehouse, args.database), args.date, args.landing
    )


def gate(spark: SparkSession, args: Arguments) -> None:
    """Record a run request if yesterday's five files have landed, and an alert if not."""
    decision = check_landing_folders(
        spark, [args.landing], args.today, args.outbox
    ).first()
    if not decision.is_ready:
        raise FeedsMissingError(decision)
    print(decision.payload)


def metrics(spark: SparkSession, args: Arguments) -> None:
    """Publish the metrics for a run date from externally delivered CSV files."""
    process_landed_lines(
        spark,
        args.date,
        RunFolders(args.landing, args.outbox, args.output),
        args.staging,
    )


def daily(spark: SparkSession, args: Arguments) -> None:
    """Run the daily retail pipeline: export, check readiness, compute and publish."""
    folders = RunFolders(args.landing, args.outbox, args.output)
    run_retail_day(Warehouse(spark, args.warehouse).tables(), args.date, folders)


def backfill_totals(spark: SparkSession, args: Arguments) -> None:
    """Backfill the weekly totals for every run date in a date range."""
    run_dates = (
        args.first + timedelta(days=offset)
        for offset in range((args.last - args.first).days + 1)
    )
    daily_totals_df = compute_daily_totals(
        *read_retail(spark, args.warehouse, *METRIC_FEEDS), until=args.last
    )
    backfill(daily_totals_df, run_dates, DatedTable(spark, args.output))


def ingest_polls(spark: SparkSession, args: Arguments) -> None:
    """Stream landed position service responses into a JDBC table."""
    credentials = {
        name: os.environ[env_var]
        for name, env_var in JDBC_CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    table = status_table(
        spark,
        args.jdbc_url,
        args.jdbc_table,
        args.connections,
        **dict(args.jdbc_set),
        **credentials,
    )
    polls_df = stream_files(spark, args.source, "bus_polls")
    failure_log = failure_log_table(spark, args.failures)
    start_ingest(
        polls_df, table, failure_log, Run(args.checkpoint, args.every)
    ).awaitTermination()


def upsert(spark: SparkSession, args: Arguments) -> None:
    """Upsert a stream of CDC messages into a table partitioned by route."""
    run = Run(args.checkpoint, args.every)
    start_upsert(
        spark, args.source, args.table, run, args.from_latest, args.sample, args.publish
    ).awaitTermination()


def publish(spark: SparkSession, args: Arguments) -> None:
    """Refresh a plain, route-partitioned Parquet copy of the upserted table."""
    publish_changes(UpsertTables(spark, args.table).status, args.publication)


def track(spark: SparkSession, args: Arguments) -> None:
    """Run the bus tracking pipeline end to end, from landed responses through CDC messages to the upserted table."""
    status_df = read_table(spark, args.data, "bus_status")
    run_tracking(
        status_df,
        args.source,
        args.messages,
        args.table,
        Run(args.checkpoint, args.every),
    )


def mirror(spark: SparkSession, args: Arguments) -> None:
    """Replicate the status table from its CDC messages, including deletes."""
    mirror_table = status_mirror_table(spark, args.table)
    bootstrap_mirror(mirror_table, read_table(spark, args.data, "bus_status"))
    start_mirror(
        read_message_stream(spark, args.source),
        mirror_table,
        Run(args.checkpoint, args.every),
    ).awaitTermination()


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact each table of a stopped upsert stream into one directory and print the directories that can be expired."""
    tables = UpsertTables(spark, args.table)
    for table in (tables.status, tables.quarantine, tables.intake):
        table.compact()
        for folder in table.unused_folders():
            print(folder)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in query."""
    query_fn = catalog.ready_made_queries()[args.name]
    defaults = catalog.parameters(query_fn)
    overrides = {}
    for name, raw_value in args.set:
        if name not in defaults:
            raise SystemExit(
                f"{args.name} has no parameter {name!r}; it takes: {', '.join(defaults) or 'none'}"
            )
        overrides[name] = _parse_parameter_value(defaults[name], raw_value)
    _write_or_preview(query_fn(spark, args.data, **overrides), args.save)


def sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL statement over the views sales, inventory, product, store and calendar."""
    _write_or_preview(Warehouse(spark, args.warehouse).sql(args.statement), args.save)


def _parse_parameter_value(default: object, raw_value: str) -> object:
    if isinstance(default, datetime):
        timestamp = datetime.fromisoformat(raw_value)
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    if isinstance(default, tuple):
        return tuple(raw_value.split(","))
    return parse_date(raw_value) if isinstance(default, date) else raw_value


def _write_or_preview(df: DataFrame, path: str | None) -> None:
    if path is None:
        preview(df)
    else:
        df.write.parquet(path)


def _list_queries() -> None:
    for name, query_fn in catalog.ready_made_queries().items():
        usage = "".join(
            f" [{key}={default or '...'}]"
            for key, default in catalog.parameters(query_fn).items()
        )
        print(f"{name}{usage}\n    {catalog.summary(query_fn)}")


def _path_option(help_text: str) -> dict:
    return {"required": True, "metavar": "PATH", "help": help_text}


def _date_option(help_text: str) -> dict:
    return {
        "required": True,
        "type": parse_date,
        "metavar": "YYYY-MM-DD",
        "help": help_text,
    }


def _key_value_option(help_text: str) -> dict:
    def setting(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    return {
        "action": "append",
        "default": [],
        "type": setting,
        "metavar": "NAME=VALUE",
        "help": help_text,
    }


def _build_argument_specs() -> dict[str, dict]:
    return {
        "name": {
            "choices": catalog.ready_made_queries(),
            "metavar": "NAME",
            "help": "see the command 'list'",
        },
        "statement": {"help": "a Spark SQL query"},
        "--checkpoint": _path_option(
            "the stream's progress; starting again with the same one resumes it"
        ),
        "--connections": {
            "type": int,
            "default": CONNECTIONS,
            "help": "how many tasks use the database at once",
        },
        "--data": _path_option("the folder of the input tables"),
        "--database": {
            "help": "also register the tables in this database of the catalog"
        },
        "--date": _date_option("the run date"),
        "--every": {
            "metavar": "INTERVAL",
            "help": "keep running, such as every '2 minutes'; else stop when caught up",
        },
        "--failures": _path_option("the log of failed polls and rejected records"),
        "--feed": {
            "required": True,
            "choices": FEEDS,
            "help": "the table to append to",
        },
        "--file": {
            "required": True,
            "metavar": "NAME",
            "help": "the file's name in the landing folder",
        },
        "--first": _date_option("the first run date"),
        "--from-latest": {
            "action": "store_true",
            "help": "on the very first start, skip what is there already",
        },
        "--jdbc-set": _key_value_option(
            "a further connection property or option of Spark's JDBC source"
        ),
        "--jdbc-table": {
            "default": "bus_status",
            "help": "created if it does not exist",
        },
        "--jdbc-url": {
            "required": True,
            "help": f"credentials are read from {', '.join(JDBC_CREDENTIAL_ENV_VARS.values())}",
        },
        "--landing": _path_option("the folder of the <feed>_<date>.csv files"),
        "--last": _date_option("the last run date"),
        "--messages": _path_option("the folder for the change messages"),
        "--outbox": _path_option("the table of run requests and alerts"),
        "--output": _path_option("the result table, with one partition per run date"),
        "--publication": _path_option("the folder of the plain Parquet copy"),
        "--publish": {
            "metavar": "PATH",
            "help": "after every batch, bring a plain Parquet copy here up to date",
        },
        "--sample": {
            "metavar": "PATH",
            "help": "a JSON file with one message, whose fields are the table's columns",
        },
        "--save": {
            "metavar": "PATH",
            "help": "write Parquet to this new folder instead of showing the first rows",
        },
        "--set": _key_value_option("a parameter of the query"),
        "--source": _path_option(
            "a folder of Parquet files; for change messages also kafka://<host:port,...>/<topic>"
        ),
        "--staging": _path_option(
            "where the typed inputs and their malformed lines are kept"
        ),
        "--table": _path_option("the folder of the stored table"),
        "--today": _date_option("the day after the date of the required files"),
        "--warehouse": _path_option("the folder of the five warehouse tables"),
    }


COMMANDS: dict[Callable[[SparkSession, Arguments], int | None], str] = {
    load: "--landing --warehouse --database",
    load_file: "--landing --file --feed --warehouse --database",
    export: "--warehouse --landing --date",
    restore: "--landing --warehouse --database --date",
    gate: "--landing --outbox --today",
    metrics: "--landing --outbox --staging --output --date",
    daily: "--warehouse --landing --outbox --output --date",
    backfill_totals: "--warehouse --output --first --last",
    ingest_polls: "--source --jdbc-url --jdbc-table --jdbc-set --connections --failures --checkpoint --every",
    upsert: "--source --table --checkpoint --every --from-latest --sample --publish",
    publish: "--table --publication",
    track: "--source --data --messages --table --checkpoint --every",
    mirror: "--source --data --table --checkpoint --every",
    compact: "--table",
    query: "name --data --set --save",
    sql: "statement --warehouse --save",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sparkmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    arg_specs = _build_argument_specs()
    for handler, arg_names in COMMANDS.items():
        help_text = catalog.summary(handler)
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(run=handler)
        for name in arg_names.split():
            subparser.add_argument(name, **arg_specs[name])
    subparsers.add_parser(
        "list", help="List the ready-made queries and their parameters."
    ).set_defaults(run=None)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, clean up its intermediate results and return the exit code."""
    args = build_parser().parse_args(argv)
    if args.run is None:
        _list_queries()
        return 0
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with short_lived_intermediates(spark):
            return args.run(spark, args) or 0
    except FeedsMissingError as error:
        print(error, file=sys.stderr)
        return EXIT_FEEDS_MISSING
