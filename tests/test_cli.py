"""End-to-end tests that chain CLI commands as an operator would."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count

from tellerlake.catalog import QUERIES
from tellerlake.cli import main
from tellerlake.functions.times import utc_date
from tellerlake.plans.capture.replicas import Replica
from tellerlake.plans.capture.sql import DROPPED_MESSAGES
from tellerlake.plans.ledger.settlement import DECISION_SUMMARY
from tellerlake.plans.ledger.sql import SETTLE_REQUESTS
from tellerlake.plans.loading.warehouse import Warehouse
from tellerlake.plans.marts import sql as marts_sql
from tellerlake.plans.marts.incremental import DailyTotals
from tellerlake.plans.marts.measures import status_totals
from tellerlake.plans.quality.sql import DELETE_CUSTOMERS
from tellerlake.schemas import ACCOUNTS, MESSAGE_ID
from tellerlake.sources.store import Store
from tellerlake.sources.tables import read_table, table_path
from tests.support import (
    make_account_row,
    assert_matches_sql,
    connect,
    make_transaction_row,
    collect_sorted_rows,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, exit_code=0) -> str:
        assert main([str(arg) for arg in args]) == exit_code
        return capsys.readouterr().out

    return run_command


def test_snapshot_to_marts_end_to_end(run, spark, sample_dir, tmp_path):
    messages = tmp_path / "feed"
    landing = tmp_path / "landing"
    warehouse = tmp_path / "warehouse"
    source_rows = collect_sorted_rows(
        read_table(spark, sample_dir, "source_accounts").select(*ACCOUNTS.columns)
    )
    run("snapshot", "accounts", table_path(sample_dir, "source_accounts"), messages)
    run("land", messages, landing, tmp_path / "progress", "--rows-per-file", 20)
    file_count = len(list(landing.glob("accounts/date=*/*.parquet")))
    assert file_count >= len(source_rows) / 20

    # An account's created_at is nullable in the source but not in the warehouse.
    valid_rows = [row for row in source_rows if row[-1] is not None]
    summary = json.loads(
        run("load", landing, warehouse, "--on-fault", "set-rows-aside")
    )
    assert summary["processed"] == file_count
    assert (
        json.loads(run("refresh", landing, warehouse, tmp_path / "marts"))["skipped"]
        == file_count
    )
    assert (
        collect_sorted_rows(
            Warehouse(spark, warehouse).table("accounts").select(*ACCOUNTS.columns)
        )
        == valid_rows
    )
    assert "total_customer" in run("show", tmp_path / "marts", "total_customers")
    assert json.loads(run("compact", warehouse))["accounts"] == 0
    assert "refused_files" in run("unused", warehouse)

    run("replicate", "accounts", messages, tmp_path / "replica")
    assert (
        collect_sorted_rows(
            Replica(spark, tmp_path / "replica", ACCOUNTS).read().drop("lsn")
        )
        == source_rows
    )


def test_publishes_current_marts_from_adopted_warehouse(
    run, spark, sample_dir, tmp_path
):
    run("adopt", sample_dir, tmp_path / "warehouse")
    run("publish", tmp_path / "warehouse", tmp_path / "marts", "--current")
    marts = Store(spark, tmp_path / "marts")
    assert len(marts.tables) == 7
    for name in marts.tables:
        assert_matches_sql(
            marts.read(name), getattr(marts_sql, name.upper()), sample_dir
        )


def test_strict_load_fails_and_reports_invalid_file(run, awkward_dir, tmp_path):
    summary = json.loads(
        run("load", awkward_dir, tmp_path, "--on-fault", "stop", exit_code=1)
    )
    assert summary["failure"]["object_key"].lower().endswith(".parquet")
    assert summary["blocked"] > 0


def test_exit_code_reflects_data_quality_results(run, sample_dir, tmp_path):
    assert len(run("test", sample_dir, exit_code=1).splitlines()) == 20
    checks_path = tmp_path / "checks.json"
    checks_path.write_text(
        '[{"table_name": "accounts", "column_name": "id", "test": "not_null"}]'
    )
    run("test", sample_dir, "--checks", checks_path, "--layer", "raw")


def test_streaming_settlement_resumes_from_batch_state(run, awkward_dir, tmp_path):
    accounts_path = table_path(awkward_dir, "source_accounts")
    requests_path = table_path(awkward_dir, "payment_requests")
    pq.write_table(
        pq.read_table(requests_path, filters=[("id", "<", 300)]), tmp_path / "early"
    )
    run("settle", accounts_path, tmp_path / "early", tmp_path / "books")
    run(
        "follow",
        "books",
        requests_path,
        tmp_path / "books",
        "--output",
        tmp_path / "out",
    )
    expected = connect(awkward_dir).sql(SETTLE_REQUESTS).to_arrow_table()
    assert collect_sorted_rows(
        pq.read_table(tmp_path / "out", columns=DECISION_SUMMARY)
    ) == collect_sorted_rows(expected)


def test_incremental_load_succeeds_after_customer_deletion(
    run, spark, awkward_dir, tmp_path
):
    def read_customers():
        return Warehouse(spark, tmp_path).table("customers")

    run("adopt", awkward_dir, tmp_path)
    initial_count = read_customers().count()
    outcomes = json.loads(
        run("remove", tmp_path, table_path(awkward_dir, "deletion_requests"))
    )
    assert set(outcomes) == {"deleted", "blocked", "unknown"}
    deleted_count = sum(
        row[2] for row in connect(awkward_dir).sql(DELETE_CUSTOMERS).fetchall()
    )
    assert read_customers().count() == initial_count - deleted_count

    run("load", awkward_dir, tmp_path)
    assert read_customers().count() > initial_count
    assert read_customers().where("id = 900").isEmpty()


def test_incremental_daily_totals_match_full_rebuild(run, spark, awkward_dir, tmp_path):
    warehouse = tmp_path / "warehouse"
    daily = tmp_path / "daily"
    run("adopt", awkward_dir, warehouse)
    run("refresh-daily", warehouse, daily)
    initial_df = DailyTotals(spark, daily).read()
    assert_matches_sql(initial_df, marts_sql.REFRESH_DAILY_TOTALS, awkward_dir)

    # The streamed rows have LSNs both above and below those in the warehouse.
    run(
        "land",
        table_path(awkward_dir, "change_messages"),
        tmp_path / "in",
        tmp_path / "progress",
    )
    run("load", tmp_path / "in", warehouse, "--on-fault", "set-rows-aside")
    run("load", awkward_dir, warehouse)
    run("refresh-daily", warehouse, daily)
    current_df = Warehouse(spark, warehouse).bank().current_transactions
    rebuilt_df = current_df.groupBy(utc_date("created_at"), "txn_type").agg(
        *status_totals()
    )
    assert (
        collect_sorted_rows(DailyTotals(spark, daily).read())
        == collect_sorted_rows(rebuilt_df)
        != collect_sorted_rows(initial_df)
    )


def test_repaired_files_support_load_roll_forward_and_compaction(run, tmp_path):
    landing = tmp_path / "in"
    repaired = tmp_path / "repaired"
    warehouse = tmp_path / "warehouse"
    row_by_table = {
        "accounts": make_account_row(1),
        "transactions": make_transaction_row(1, amount="MDk="),
    }
    for table, row in row_by_table.items():
        (landing / table / "date=2024-01-01").mkdir(parents=True)
        pq.write_table(
            pa.Table.from_pylist([row]), landing / table / "date=2024-01-01/a.parquet"
        )
    assert json.loads(run("repair", landing, repaired)) == {"files": 2, "rewritten": 1}
    assert "|123.45    |-123.45" in run("roll", repaired, warehouse)
    assert "checking" in run("history", warehouse)

    run("compact-landing", repaired, tmp_path / "few")
    run("compact-transactions", warehouse, tmp_path / "months")
    for output_dir in ("few", "months"):
        assert (
            str(pq.read_table(tmp_path / output_dir / "transactions")["amount"][0])
            == "123.45"
        )


def test_landing_writes_dead_letters(run, spark, awkward_dir, tmp_path):
    run(
        "land",
        table_path(awkward_dir, "change_messages"),
        tmp_path / "in",
        tmp_path / "progress",
    )
    dead_letters = spark.read.parquet(f"{tmp_path}/in/dead_letters")
    delivery_counts = dead_letters.groupBy(*MESSAGE_ID, "reason").agg(
        count("*").alias("deliveries")
    )
    assert_matches_sql(delivery_counts, DROPPED_MESSAGES, awkward_dir)


def test_saved_model_scores_payment_requests(run, sample_dir, tmp_path):
    run("fit-failures", sample_dir, tmp_path / "model")
    requests_path = table_path(sample_dir, "payment_requests")
    run(
        "score-failures",
        tmp_path / "model",
        requests_path,
        "--output",
        tmp_path / "out",
    )
    predictions = pq.read_table(tmp_path / "out").to_pandas()
    assert set(predictions.txn_type) == {"withdrawal", "transfer"}
    assert predictions.failure_probability.between(0, 1, inclusive="neither").all()


def test_csv_snapshot_populates_live_dashboard(run, empty_dir, tmp_path):
    (tmp_path / "rows.csv").write_text(
        "id,first_name,last_name,email,created_at\n7,Ana,Diaz,ana@example.com,2024-01-01T00:00:00Z"
    )
    options = "--format csv --option header true --option inferSchema true".split()
    run("snapshot", "customers", tmp_path / "rows.csv", tmp_path / "feed", *options)
    paths = tmp_path / "feed", empty_dir, tmp_path / "mart", tmp_path / "progress"
    assert "Ana Diaz" in run("dashboard", *paths)
    assert (tmp_path / "progress" / "commits").is_dir()


def test_named_query_can_be_exported(run, sample_dir, tmp_path):
    run("query", "total_customers", sample_dir, "--output", tmp_path / "out")
    assert pq.read_table(tmp_path / "out").column_names == ["total_customer"]


def test_help_includes_every_query_docstring(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        query.__doc__ and query.__doc__ in help_text for query in QUERIES.values()
    )
