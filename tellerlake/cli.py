"""Commands for a scheduler or a shell. Each exits with 0 on success and 1 if its run failed."""

from __future__ import annotations

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tellerlake.catalog import QUERIES
from tellerlake.flows import runs
from tellerlake.plans.bank import clean_transactions
from tellerlake.plans.capture.snapshots import (
    DEFAULT_TOPIC_PREFIX,
    build_snapshot_messages,
)
from tellerlake.plans.insights.failures import FailureModel, labeled_debits, is_debit
from tellerlake.plans.ledger.books import Books
from tellerlake.plans.ledger.history import build_account_history
from tellerlake.plans.loading import compaction, loader, mending
from tellerlake.plans.loading.loader import LoadReport, OnFault
from tellerlake.plans.loading.warehouse import Warehouse, open_bank
from tellerlake.plans.marts import publish as publishing
from tellerlake.plans.marts.incremental import DailyTotals
from tellerlake.plans.marts.serving import ServedModels
from tellerlake.plans.quality.checks import (
    SOURCE_CHECKS,
    Check,
    all_passed,
    check_layers,
)
from tellerlake.plans.quality.removal import Removal
from tellerlake.runtime import build_session
from tellerlake.schemas import ENTITIES, TABLE_SCHEMAS, TRANSACTIONS
from tellerlake.sources.landing import FolderLanding, open_landing
from tellerlake.sources.store import Store
from tellerlake.sources.streams import message_stream, parquet_stream
from tellerlake.streaming.activity import FailureAlerts, HourlyVolume
from tellerlake.streaming.changes import LiveReplica, LiveTotals, PostingMatches
from tellerlake.streaming.dashboard import LiveCustomerSummary
from tellerlake.streaming.landing import ROWS_PER_FILE, await_all, start_landing
from tellerlake.streaming.payments import LiveBooks

Command = Callable[[SparkSession, Namespace], int | None]

_ENTITIES = {entity.name: entity for entity in ENTITIES}

# Each live table, with the input table whose columns its stream has.
_STREAMING_TABLES = {
    "totals": (LiveTotals, "change_messages"),
    "posting-matches": (PostingMatches, "change_messages"),
    "hourly-volume": (HourlyVolume, "bank_transactions"),
    "failure-bursts": (FailureAlerts, "bank_transactions"),
    "books": (LiveBooks, "payment_requests"),
}


def land(spark: SparkSession, args: Namespace) -> None:
    """Land change messages as Parquet under <table>/date=<day>, resuming from the progress."""
    dead_letters = args.dead_letters or f"{args.landing}/dead_letters"
    locations = args.source, args.landing, args.progress, dead_letters
    await_all(
        start_landing(
            spark, *locations, args.every, args.rows_per_file, dict(args.option)
        )
    )


def adopt(spark: SparkSession, args: Namespace) -> None:
    """Start a warehouse on top of a data folder's tables and ledger, without copying them."""
    Warehouse(spark, args.warehouse).adopt_data_folder(args.data_dir)


def load(spark: SparkSession, args: Namespace) -> int:
    """Validate the new landing files and append them to the warehouse."""
    landing = open_landing(spark, args.landing)
    warehouse = Warehouse(spark, args.warehouse)
    return _print_load_report(loader.load(landing, warehouse, OnFault(args.on_fault)))


def publish(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the nine standard marts, or the current ones, from the warehouse."""
    rebuild = publishing.publish_current if args.current else publishing.publish_tables
    rebuild(open_bank(spark, args.warehouse), Store(spark, args.marts))


def serve(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the marts, and register them and the views in the catalog's <prefix>* schemas."""
    ServedModels(args.prefix).publish(spark, args.warehouse, Store(spark, args.marts))


def roll(spark: SparkSession, args: Namespace) -> None:
    """Load the new account and transaction files, and bring every balance forward over them."""
    landing = open_landing(spark, args.landing)
    warehouse = Warehouse(spark, args.warehouse)
    _write_or_show(runs.load_and_roll_forward(landing, warehouse), args)


def repair(spark: SparkSession, args: Namespace) -> None:
    """Copy a folder of landing files to another, with base64 money decoded."""
    files = mending.repair_files(
        FolderLanding(spark, args.landing), args.repaired, args.column
    )
    counts = files.selectExpr(
        "count(*) AS files", "count_if(decoded_rows > 0) AS rewritten"
    )
    print(json.dumps(counts.first().asDict()))


def refresh(spark: SparkSession, args: Namespace) -> int:
    """Load the new landing files, then rebuild the marts."""
    landing = open_landing(spark, args.landing)
    warehouse = Warehouse(spark, args.warehouse)
    marts = Store(spark, args.marts)
    return _print_load_report(
        runs.load_and_publish(landing, warehouse, marts, OnFault(args.on_fault))
    )


def run_all(spark: SparkSession, args: Namespace) -> None:
    """Land, load and publish in one run, keeping everything under one root."""
    runs.run_pipeline(spark, args.source, args.root)


def test(spark: SparkSession, args: Namespace) -> int:
    """Run the declared data tests; exit with 1 if any fails or cannot run."""
    checks = SOURCE_CHECKS
    if args.checks:
        checks = [Check(**entry) for entry in json.loads(args.checks.read_text())]
    results = check_layers(open_bank(spark, args.warehouse), checks)
    if args.layer:
        results = results.filter(results["layer"] == args.layer)
    outcomes = [row.asDict() for row in results.collect()]
    print("\n".join(map(json.dumps, outcomes)))
    return 0 if all_passed(outcomes) else 1


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small folders that single batches left in the warehouse or any other store."""
    print(json.dumps(Store(spark, args.store).compact()))


def compact_landing(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the rows of all landing files as a few large files per table and date."""
    landed = compaction.read_all_landed_rows(open_landing(spark, args.landing))
    _write_or_show(compaction.compact_landing(landed, args.target), args)


def compact_transactions(spark: SparkSession, args: Namespace) -> None:
    """Write the warehouse's transactions as sorted monthly partitions, without exact repeats."""
    transactions = open_bank(spark, args.warehouse).transactions
    _write_or_show(compaction.compact_transactions(transactions, args.target), args)


def history(spark: SparkSession, args: Namespace) -> None:
    """Show or export the accounts' history, with one validity interval per state."""
    _write_or_show(
        build_account_history(open_bank(spark, args.warehouse).accounts), args
    )


def fit_failures(spark: SparkSession, args: Namespace) -> None:
    """Learn from the warehouse how likely a debit is to fail, and save the model."""
    debits = labeled_debits(open_bank(spark, args.warehouse))
    FailureModel.fit(debits).save(Store(spark, args.model))


def score_failures(spark: SparkSession, args: Namespace) -> None:
    """Give payment requests their probability of failing, by a saved model."""
    requests = spark.read.schema(TRANSACTIONS.typed_schema).parquet(args.requests)
    debits = clean_transactions(requests).filter(is_debit()).drop("status")
    _write_or_show(FailureModel.load(Store(spark, args.model)).score(debits), args)


def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Write one snapshot message per row of a table, in any format, to a new location."""
    source = {
        "dbtable" if args.format == "jdbc" else "path": args.rows,
        **dict(args.option),
    }
    rows = spark.read.format(args.format).options(**source).load()
    entity = _ENTITIES[args.table]
    build_snapshot_messages(
        rows, entity, args.topic_prefix, lsn=args.lsn
    ).write.parquet(args.messages)


def replicate(spark: SparkSession, args: Namespace) -> None:
    """Keep a current copy of one source table from its change messages."""
    stream = message_stream(spark, args.source, [args.table], dict(args.option))
    replica = LiveReplica(spark, args.replica, _ENTITIES[args.table])
    replica.follow(stream, args.every).awaitTermination()


def follow(spark: SparkSession, args: Namespace) -> None:
    """Keep a live table from a stream of change messages, transactions or payment requests."""
    target, table = _STREAMING_TABLES[args.name]
    if table == "change_messages":
        stream = message_stream(spark, args.source, options=dict(args.option))
    else:
        stream = parquet_stream(
            spark, args.source, TABLE_SCHEMAS[table], dict(args.option)
        )
    live = target(spark, args.store)
    live.follow(stream, args.every).awaitTermination()
    _write_or_show(live.read(), args)


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Keep the dashboard's customer table live, starting from the warehouse."""
    summary = LiveCustomerSummary(spark, args.mart)
    summary.seed(open_bank(spark, args.warehouse))
    stream = message_stream(spark, args.source, options=dict(args.option))
    summary.follow(stream, args.every, args.progress).awaitTermination()
    _write_or_show(summary.read(), args)


def refresh_daily(spark: SparkSession, args: Namespace) -> None:
    """Correct the daily totals for what was loaded into the warehouse since the last run."""
    DailyTotals(spark, args.store).catch_up_with(Warehouse(spark, args.warehouse))


def settle(spark: SparkSession, args: Namespace) -> None:
    """Open any new accounts in the books, and post the requests that are not decided yet."""
    books = Books(spark, args.books)
    books.open_accounts(spark.read.parquet(args.accounts))
    books.post(spark.read.parquet(args.requests))


def remove(spark: SparkSession, args: Namespace) -> None:
    """Remove the requested customers, their accounts and transactions from the warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    removal = Removal.decide(warehouse.bank(), spark.read.parquet(args.requests))
    removal.apply_to(warehouse)
    print(json.dumps(dict(removal.outcomes.groupBy("outcome").count().collect())))


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a data folder."""
    _write_or_show(QUERIES[args.name](spark, args.data_dir), args)


def show(spark: SparkSession, args: Namespace) -> None:
    """Show or export a stored table, such as a mart or the warehouse's refused_files."""
    _write_or_show(Store(spark, args.store).read(args.name), args)


def unused(spark: SparkSession, args: Namespace) -> None:
    """List a store's folders that no table uses any more."""
    for folder in Store(spark, args.store).unused_folders():
        print(folder)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tellerlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Command, *locations: str, **choices: Sequence[str]
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(run=run)
        for name, allowed in choices.items():
            command.add_argument(
                name, choices=allowed, metavar=name, help=", ".join(allowed)
            )
        for name in locations:
            command.add_argument(name)
        return command

    landing = add(land, "source", "landing", "progress")
    landing.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)
    landing.add_argument(
        "--dead-letters", help="by default the folder dead_letters in landing"
    )
    copying = add(replicate, "source", "replica", table=list(_ENTITIES))
    following = add(follow, "source", "store", name=list(_STREAMING_TABLES))
    summary = add(dashboard, "source", "warehouse", "mart", "progress")
    snapshots = add(snapshot, "rows", "messages", table=list(_ENTITIES))
    for command in (landing, copying, following, summary):
        command.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
    for command in (landing, copying, following, summary, snapshots):
        command.add_argument(
            "--option",
            nargs=2,
            action="append",
            default=[],
            help="a setting of the source",
        )
    loads = add(load, "landing", "warehouse"), add(
        refresh, "landing", "warehouse", "marts"
    )
    for command in loads:
        command.add_argument(
            "--on-fault",
            choices=[p.value for p in OnFault],
            default=OnFault.SET_FILE_ASIDE.value,
        )
    add(publish, "warehouse", "marts").add_argument("--current", action="store_true")
    add(serve, "warehouse", "marts", "prefix")
    add(repair, "landing", "repaired").add_argument("--column", default="amount")
    add(fit_failures, "warehouse", "model")
    add(adopt, "data_dir", "warehouse")
    add(run_all, "source", "root")
    add(refresh_daily, "warehouse", "store")

    testing = add(test, "warehouse")
    testing.add_argument(
        "--checks", type=Path, help="JSON list of table_name, column_name, test"
    )
    testing.add_argument("--layer", choices=["raw", "staged"])
    snapshots.add_argument(
        "--format", default="parquet", help="a Spark source, such as jdbc"
    )
    snapshots.add_argument("--topic-prefix", default=DEFAULT_TOPIC_PREFIX)
    snapshots.add_argument(
        "--lsn", type=int, default=0, help="log position of the snapshot"
    )
    add(settle, "accounts", "requests", "books")
    add(remove, "warehouse", "requests")
    add(compact, "store")
    add(unused, "store")

    named = add(query, "data_dir", name=list(QUERIES))
    named.epilog = "\n".join(
        f"{name}: {function.__doc__}" for name, function in QUERIES.items()
    )
    reports = [
        add(show, "store", "name"),
        add(roll, "landing", "warehouse"),
        add(history, "warehouse"),
        add(score_failures, "model", "requests"),
        add(compact_landing, "landing", "target"),
        add(compact_transactions, "warehouse", "target"),
    ]
    for command in (named, following, summary, *reports):
        command.add_argument(
            "--output", help="write all rows as Parquet to this new location"
        )
        command.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tellerlake").setLevel(logging.INFO)
    return args.run(SparkSession.getActiveSession() or build_session(), args) or 0


def _print_load_report(report: LoadReport) -> int:
    print(json.dumps(report.summary()))
    return 1 if report.failure else 0


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.rows, truncate=False)
