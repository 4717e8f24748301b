"""Command-line interface. Each command parses its arguments, runs one job and prints a short result."""

import argparse
import importlib
import os
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from orderloom.fulltext.index import Catalog, FullTextIndex
from orderloom.fulltext.search import contains
from orderloom.jobs.client_sync import ACCOUNTS, USERS, ClientSync, open_sync_store
from orderloom.jobs.nightly import run_nightly
from orderloom.jobs.order_report import (
    REPORT_TABLES,
    ReportRequest,
    export_orders,
    list_orders,
)
from orderloom.jobs.table_changes import has_changes, publish_merge
from orderloom.operators.merge import merge
from orderloom.operators.paging import DEFAULT_PAGE_SIZE
from orderloom.session import build_session
from orderloom.sources.snapshot import (
    SnapshotError,
    export_snapshot,
    open_snapshot,
    restore_snapshot,
    verify_snapshot,
)
from orderloom.sources.sql_dump import load_dump, write_dump
from orderloom.sources.sql_values import DumpError
from orderloom.sources.store import TableStore, Version
from orderloom.sources.tables import SCHEMAS, Tables, load_table, load_tables
from orderloom.sources.whole_source import read_source
from orderloom.streaming.accounts import maintain_index
from orderloom.streaming.inbox import run_available_now, read_inbox
from orderloom.streaming.payloads import sync_continuously, ingest_payloads

Arguments = argparse.Namespace
Result = DataFrame | Version | None

# JDBC connection properties, read from environment variables to keep credentials off the command line.
JDBC_LOGIN = {"user": "ORDERLOOM_DB_USER", "password": "ORDERLOOM_DB_PASSWORD"}

_PATH_ARG_HELP = {
    "data": "folder with one <table>.parquet per table",
    "origin": "folder with one <table>.parquet per table, or a jdbc: URL",
    "store": "folder in which the results are published",
    "table": "path of a Parquet table",
    "source": "path of the Parquet table to merge in",
    "changes": "path of a Parquet change feed",
    "index": "folder of the index, within its catalog's folder",
    "inbox": "folder in which subfolders of Parquet files land",
    "plan": "module and function in orderloom.plans, such as orders.order_listing",
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    try:
        _print_result(
            args.run(SparkSession.getActiveSession() or build_session(), args), args
        )
    except (
        ValueError,
        LookupError,
        FileExistsError,
        AnalysisException,
        SnapshotError,
        DumpError,
    ) as error:
        print(f"orderloom: {error}", file=sys.stderr)
        return 1
    return 0


def _orders(spark: SparkSession, args: Arguments) -> Result:
    """Show a page of the order report, or export all of it."""
    request = ReportRequest(
        **{name: getattr(args, name) for name in vars(ReportRequest())}
    )
    tables = load_tables(spark, args.data, REPORT_TABLES)
    if args.synced:
        tables |= TableStore(spark, args.synced).latest().read_all([ACCOUNTS, USERS])
    if args.export:
        return export_orders(
            tables, _resolve_now(args), request, TableStore(spark, args.export)
        )
    return list_orders(tables, _resolve_now(args), request)


def _sync(spark: SparkSession, args: Arguments) -> Result:
    """Sync unprocessed payloads into a store's accounts, users and assignments."""
    return (
        _build_client_sync(spark, args)
        .run(load_table(spark, args.data, "sync_payloads"), _resolve_now(args))
        .or_raise()
    )


def _merge(spark: SparkSession, args: Arguments) -> Result:
    """Merge a source into a table, and publish the result with its change log and quarantine."""
    target = spark.read.parquet(args.table)
    source = spark.read.parquet(args.source)
    result = merge(
        target, source, args.on, args.update, args.insert, args.delete_missing
    )
    logged_columns = [
        name
        for name in dict.fromkeys([*args.update, *args.insert])
        if name not in args.on
    ]
    merged = publish_merge(
        result,
        TableStore(spark, args.store),
        "merged",
        args.on,
        logged_columns,
        strict=args.strict,
    )
    print("Rows were touched." if has_changes(merged) else "No row was touched.")
    return merged


def _read(spark: SparkSession, args: Arguments) -> Result:
    """Show a table from a store, or export it as plain Parquet."""
    return TableStore(spark, args.store).latest().read(args.name)


def _compact(spark: SparkSession, args: Arguments) -> Result:
    """Compact the tables of a store or index that have accumulated many batches."""
    return TableStore(spark, args.store).compact()


def _index_build(spark: SparkSession, args: Arguments) -> Result:
    """Build a full-text index on text columns of a table."""
    return FullTextIndex.build(
        spark.read.parquet(args.table), args.key, args.columns, args.index
    ).store.latest()


def _index_add(spark: SparkSession, args: Arguments) -> Result:
    """Add a column to an index."""
    return FullTextIndex(spark, args.index).add_column(
        spark.read.parquet(args.table), args.column
    )


def _index_drop(spark: SparkSession, args: Arguments) -> Result:
    """Drop a column from an index."""
    return FullTextIndex(spark, args.index).drop_column(args.column)


def _index_rebuild(spark: SparkSession, args: Arguments) -> Result:
    """Rebuild an index from all current rows of a table."""
    covered = [spark.read.parquet(path) for path in args.covered]
    return FullTextIndex(spark, args.index).rebuild(
        spark.read.parquet(args.table), covered
    )


def _index_update(spark: SparkSession, args: Arguments) -> Result:
    """Apply inserts, updates and deletes to an index."""
    return FullTextIndex(spark, args.index).apply_changes(
        spark.read.parquet(args.changes)
    )


def _index_optimize(spark: SparkSession, args: Arguments) -> Result:
    """Cluster an index by term, for faster searches."""
    return FullTextIndex(spark, args.index).optimize()


def _index_list(spark: SparkSession, args: Arguments) -> Result:
    """List a catalog's indexes with the size of each column."""
    return Catalog(spark, args.catalog).describe()


def _search(spark: SparkSession, args: Arguments) -> Result:
    """Find the rows of a table whose indexed column contains a word or phrase."""
    return contains(
        spark.read.parquet(args.table),
        FullTextIndex(spark, args.index),
        args.column,
        args.text,
    )


def _backup(spark: SparkSession, args: Arguments) -> Result:
    """Write a snapshot of all tables in a folder or database."""
    return export_snapshot(spark, _origin(spark, args), args.snapshot)


def _verify(spark: SparkSession, args: Arguments) -> Result:
    """Check a snapshot against its manifest."""
    return verify_snapshot(open_snapshot(spark, args.snapshot))


def _restore(spark: SparkSession, args: Arguments) -> Result:
    """Restore a snapshot into a new store."""
    return restore_snapshot(spark, args.snapshot, args.store)


def _dump(spark: SparkSession, args: Arguments) -> Result:
    """Dump all tables in a folder or database as SQL text."""
    return write_dump(spark, _origin(spark, args), args.dump, args.rows_per_statement)


def _load(spark: SparkSession, args: Arguments) -> Result:
    """Load a SQL text dump into a store."""
    return load_dump(spark, args.dump, args.store)


def _nightly(spark: SparkSession, args: Arguments) -> Result:
    """Back up, sync, update the account index and export the order report."""
    return run_nightly(
        spark,
        args.data,
        load_table(spark, args.data, "sync_payloads"),
        args.folder,
        _resolve_now(args),
    )


def _stream_sync(spark: SparkSession, args: Arguments) -> Result:
    """Sync payloads as they land."""
    payloads = read_inbox(spark, args.inbox, SCHEMAS["sync_payloads"])
    return _run_stream(
        sync_continuously(
            payloads, _build_client_sync(spark, args), lambda: _resolve_now(args)
        ),
        args,
    )


def _stream_intake(spark: SparkSession, args: Arguments) -> Result:
    """Stage, quarantine and count payloads as they land."""
    payloads = read_inbox(spark, args.inbox, SCHEMAS["sync_payloads"])
    return _run_stream(ingest_payloads(payloads, TableStore(spark, args.store)), args)


def _stream_index(spark: SparkSession, args: Arguments) -> Result:
    """Keep the account index up to date as edits land."""
    edits = read_inbox(spark, args.inbox, SCHEMAS["account_edits"])
    return _run_stream(maintain_index(edits, FullTextIndex(spark, args.index)), args)


def _plan(spark: SparkSession, args: Arguments) -> Result:
    """Run one of the predefined plans."""
    module, _, name = args.plan.partition(".")
    try:
        plan = getattr(importlib.import_module(f"orderloom.plans.{module}"), name)
    except (ModuleNotFoundError, AttributeError) as error:
        raise LookupError(f"There is no plan {args.plan}") from error
    return plan(spark, args.data)


def _resolve_now(args: Arguments) -> datetime:
    return args.now or datetime.now(timezone.utc)


def _build_client_sync(spark: SparkSession, args: Arguments) -> ClientSync:
    warehouses, orders = load_tables(
        spark, args.data, ["warehouses", "sales_orders"]
    ).values()
    return ClientSync(
        open_sync_store(TableStore(spark, args.store), args.data), warehouses, [orders]
    )


def _origin(spark: SparkSession, args: Arguments) -> Tables:
    credentials = {
        name: os.environ[env_var]
        for name, env_var in JDBC_LOGIN.items()
        if env_var in os.environ
    }
    return read_source(spark, args.origin, args.tables, credentials)


def _run_stream(writer: DataStreamWriter, args: Arguments) -> None:
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _print_result(result: Result, args: Arguments) -> None:
    if isinstance(result, Version):
        print(f"Version {result.number} of {result.store.folder.path}")
        for name, table in result.tables.items():
            print(f"  {name}" if table.rows is None else f"  {name}: {table.rows} rows")
    elif result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orderloom", description="Spark jobs for an order portal's tables."
    )
    parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        help="the UTC time of the run (default: the clock)",
    )
    parser.add_argument(
        "--output",
        help="write resulting rows to this Parquet folder instead of showing them",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        help="how many resulting rows to show (default: 50)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, run: Callable[[SparkSession, Arguments], Result], *arg_names: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, help=_PATH_ARG_HELP.get(arg_name))
        return subparser

    orders_parser = add_command("orders", _orders, "data")
    orders_parser.add_argument(
        "--company",
        dest="company_id",
        type=int,
        default=0,
        help="0 means every company",
    )
    orders_parser.add_argument("--from", dest="date_from", type=date.fromisoformat)
    orders_parser.add_argument("--to", dest="date_to", type=date.fromisoformat)
    orders_parser.add_argument(
        "--search", help="a pattern with the wildcards %%, _ and [a-c]"
    )
    orders_parser.add_argument("--page-size", type=int, default=DEFAULT_PAGE_SIZE)
    orders_parser.add_argument("--page", type=int, default=1)
    orders_parser.add_argument("--order-by", help="a report column or its header")
    orders_parser.add_argument("--direction", default="ASC")
    orders_parser.add_argument(
        "--all", dest="skip_pagination", action="store_true", help="all pages"
    )
    orders_parser.add_argument(
        "--synced",
        metavar="STORE",
        help="take accounts and users from the store of a sync",
    )
    orders_parser.add_argument(
        "--export", metavar="STORE", help="publish the whole report in this folder"
    )

    add_command("sync", _sync, "data", "store")
    merge_parser = add_command("merge", _merge, "table", "source", "store")
    merge_parser.add_argument("--on", nargs="+", required=True, help="key columns")
    merge_parser.add_argument(
        "--update", nargs="*", default=[], help="columns that a matched row takes"
    )
    merge_parser.add_argument(
        "--insert", nargs="+", required=True, help="columns that a new row takes"
    )
    merge_parser.add_argument(
        "--delete-missing",
        action="store_true",
        help="delete the rows that the source lacks",
    )
    merge_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on a conflict instead of quarantining it",
    )
    add_command("read", _read, "store", "name")
    add_command("compact", _compact, "store")

    add_command("index-build", _index_build, "index", "table", "key").add_argument(
        "columns", nargs="+"
    )
    add_command("index-add", _index_add, "index", "table", "column")
    add_command("index-drop", _index_drop, "index", "column")
    rebuild_parser = add_command("index-rebuild", _index_rebuild, "index", "table")
    rebuild_parser.add_argument(
        "--covered",
        nargs="*",
        default=[],
        help="Parquet change feeds that the table holds already",
    )
    add_command("index-update", _index_update, "index", "changes")
    add_command("index-optimize", _index_optimize, "index")
    add_command("index-list", _index_list, "catalog")
    add_command("search", _search, "index", "table", "column", "text")

    backup_parser = add_command("backup", _backup, "origin", "snapshot")
    dump_parser = add_command("dump", _dump, "origin", "dump")
    dump_parser.add_argument("--rows-per-statement", type=int, default=1)
    for export_parser in (backup_parser, dump_parser):
        export_parser.add_argument("--tables", nargs="+", help="copy these tables only")
    add_command("verify", _verify, "snapshot")
    add_command("restore", _restore, "snapshot", "store")
    add_command("load", _load, "dump", "store")
    add_command("nightly", _nightly, "data", "folder")

    for stream_parser in (
        add_command("stream-sync", _stream_sync, "inbox", "data", "store"),
        add_command("stream-intake", _stream_intake, "inbox", "store"),
        add_command("stream-index", _stream_index, "inbox", "index"),
    ):
        stream_parser.add_argument(
            "--every",
            help='go on at an interval such as "1 minute" (default: stop when done)',
        )
    add_command("plan", _plan, "plan", "data")
    return parser
