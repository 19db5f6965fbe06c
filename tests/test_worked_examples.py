"""Tests that compare reports on small synthetic datasets with hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from tellerlake.catalog import QUERIES
from tests.support import at, collect_sorted_rows, write_tables


def account(account_id, customer_id, balance, lsn, account_type="CHECKING"):
    return account_id, customer_id, account_type, Decimal(balance), "USD", at(), lsn


def make_transaction(
    txn_id, account_id, txn_type, amount, lsn, to=None, status="COMPLETED", day=0
):
    return txn_id, account_id, txn_type, Decimal(amount), to, status, at(days=day), lsn


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Return a function that runs a named report on the sample data.

    Customer 1 owns accounts 10 and 11. Account 20 was reassigned from customer 3 to customer 2.
    """
    accounts = [
        account(10, 1, 100, lsn=10),
        account(10, 1, 105, lsn=30),
        account(11, 1, 0, lsn=10, account_type=" Savings "),
        account(20, 3, 50, lsn=10),
        account(20, 2, 70, lsn=31),
    ]
    transactions = [
        make_transaction(1, 10, "DEPOSIT", 999, lsn=10),
        *[make_transaction(2, 10, " deposit ", 40, lsn=11)] * 2,
        make_transaction(3, 10, "TRANSFER", 30, lsn=12, to=20, day=31),
        make_transaction(4, 20, "TRANSFER", 10, lsn=13, to=11),
        make_transaction(5, 10, "TRANSFER", 5, lsn=14, to=11, day=31),
        make_transaction(6, 20, "WITHDRAWAL", 7, lsn=15),
        make_transaction(6, 20, "WITHDRAWAL", 7, lsn=16, status="FAILED"),
        make_transaction(7, 99, "TRANSFER", 3, lsn=17, to=11),
    ]
    tmp_dir = tmp_path_factory.mktemp("worked")
    data_dir = write_tables(
        tmp_dir, bank_accounts=accounts, bank_transactions=transactions
    )
    return lambda name: QUERIES[name](spark, data_dir)


def test_statement_opening_balance_matches_previous_closing_balance(report):
    assert collect_sorted_rows(report("monthly_statements")) == [
        (10, 202401, 1, 100, 40, 0, 140),
        (10, 202402, 2, 140, 0, 35, 105),
        (11, 202401, 2, 0, 13, 0, 13),
        (11, 202402, 1, 13, 5, 0, 18),
        (20, 202401, 1, 50, 0, 10, 40),
        (20, 202402, 1, 40, 30, 0, 70),
    ]


def test_reconciliation_flags_balance_with_uncaptured_credits(report):
    assert collect_sorted_rows(report("reconcile_balances")) == [
        (10, 100, 3, 105, 105, 0, True),
        (11, 0, 3, 18, 0, -18, False),
        (20, 50, 2, 70, 70, 0, True),
    ]


def test_transfer_flows_use_current_owners_of_known_accounts(report):
    flows = collect_sorted_rows(report("customer_transfer_flows"))
    assert flows == [(1, 30, 10, -20, 5, 1), (2, 10, 30, 20, 0, 1)]


def test_dashboard_cube_counts_distinct_customers_per_cell(report):
    cells = {row[:3]: row[3:] for row in collect_sorted_rows(report("dashboard_cube"))}
    expected_metrics = {
        (None, None): (6, 1, 1084, 2),
        (None, 202401): (4, 1, 1049, 2),
        (None, 202402): (2, 0, 35, 1),
        ("deposit", None): (2, 0, 1039, 1),
        ("deposit", 202401): (2, 0, 1039, 1),
        ("transfer", None): (3, 0, 45, 2),
        ("transfer", 202401): (1, 0, 10, 1),
        ("transfer", 202402): (2, 0, 35, 1),
        ("withdrawal", None): (1, 1, 0, 1),
        ("withdrawal", 202401): (1, 1, 0, 1),
    }
    account_types = (None, "checking")
    assert cells == {
        (account_type, *key): metrics
        for key, metrics in expected_metrics.items()
        for account_type in account_types
    }


def test_trace_funds_follows_at_most_four_subsequent_transfers(spark, tmp_path):
    transfers = [
        (1, 2, 11),
        (2, 3, 12),
        (1, 3, 50),
        (3, 4, 13),
        (4, 5, 14),
        (5, 6, 15),
        (1, 7, 10),
    ]
    rows = [
        make_transaction(1, 1, "DEPOSIT", 2000, 10),
        make_transaction(2, 8, "DEPOSIT", "1999.99", 1),
    ]
    rows += [
        make_transaction(lsn, src, "TRANSFER", 1, lsn, dst)
        for src, dst, lsn in transfers
    ]
    rows += [make_transaction(3, 1, "TRANSFER", 1, 20, to=9, status="FAILED")]
    traced_df = QUERIES["trace_funds"](
        spark, write_tables(tmp_path, bank_transactions=rows)
    )
    assert collect_sorted_rows(traced_df) == [
        (1, 0, 10),
        (2, 1, 11),
        (3, 1, 12),
        (4, 3, 13),
        (5, 4, 14),
    ]


def test_file_stays_in_backlog_until_current_etag_is_loaded(spark, tmp_path):
    landing_objects = [
        ("accounts/loaded.parquet", '"a"', 1, at(hours=1), None),
        ("Accounts/rewritten.PARQUET", '"new"', 20, at(hours=3), None),
        ("accounts/untagged.parquet", None, 300, at(hours=2), None),
        ("accounts/notes.txt", '"b"', 4_000, at(), None),
        ("customers/later.parquet", '"c"', 5, at(hours=24), None),
    ]
    loaded_objects = [
        ("accounts/loaded.parquet", "a", at(hours=1, seconds=2)),
        ("accounts/loaded.parquet", "a", at(hours=9)),
        ("Accounts/rewritten.PARQUET", "old", at(hours=9)),
    ]
    data_dir = write_tables(
        tmp_path, landing_objects=landing_objects, loaded_objects=loaded_objects
    )
    assert collect_sorted_rows(QUERIES["load_backlog"](spark, data_dir)) == [
        ("accounts", date(2024, 1, 1), 3, 2, 320, at(hours=2), 2_000_000),
        ("customers", date(2024, 1, 2), 1, 1, 5, at(hours=24), None),
    ]
