"""Tests for mart results and storage, using a ledger small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest

from tellerlake.plans.bank import Bank
from tellerlake.plans.marts import current
from tellerlake.plans.marts.dashboard import ReportFilter, filter_report
from tellerlake.plans.marts.incremental import DailyTotals
from tellerlake.plans.marts.publish import MARTS, control_totals, publish
from tellerlake.sources.store import Store
from tests.support import (
    at,
    create_dataframe,
    shuffled,
    stopping_before_commit,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def bank(spark, tmp_path_factory) -> Bank:
    """Build a bank with three test customers. Cy has no account; transaction 1 is duplicated."""
    customers = [
        (1, " Ana ", "Diaz", " ANA@Example.com ", at(), 1),
        (2, "Bo", "Kim", "bo@example.com", at(), 1),
        (3, "Cy", "Oz", "cy@example.com", at(), 1),
    ]
    balances = {
        (10, 1, "CHECKING"): [100, 125, 65],
        (11, 1, "SAVINGS"): [50],
        (20, 2, "CHECKING"): [30, 90, 0],
        (21, 2, "SAVINGS"): [10],
    }
    accounts = [
        (*account, Decimal(balance), "USD", at(), lsn)
        for account, history in balances.items()
        for lsn, balance in enumerate(history)
    ]
    transactions = [
        (1, 10, "DEPOSIT", Decimal(25), None, "COMPLETED", at(), 5),
        (1, 10, "DEPOSIT", Decimal(25), None, "COMPLETED", at(), 5),
        (2, 10, "TRANSFER", Decimal(60), 20, "COMPLETED", at(), 6),
        (3, 20, "WITHDRAWAL", Decimal(90), None, "COMPLETED", at(), 7),
        (4, 11, "WITHDRAWAL", Decimal("50.01"), None, "FAILED", at(), 8),
        (5, 20, "TRANSFER", Decimal(5), 11, "FAILED", at(), 9),
    ]
    tables = dict(
        bank_customers=customers, bank_accounts=accounts, bank_transactions=transactions
    )
    return Bank.read(spark, write_tables(tmp_path_factory.mktemp("bank"), **tables))


@pytest.fixture(scope="module")
def marts(spark, bank, tmp_path_factory) -> Store:
    store = Store(spark, tmp_path_factory.mktemp("marts"))
    publish(bank, store)
    return store


def test_all_version_marts_count_transactions_once_per_account_balance(spark, marts):
    assert spark.table("int_layer").count() == 15
    assert marts.read("customer_summary").count() == 9
    assert collect_sorted_rows(marts.read("total_txn_value")) == [
        ("", 0, 0, 0, 0),
        ("deposit", 3, 0, 75, 0),
        ("transfer", 3, 3, 180, 15),
        ("withdrawal", 3, 1, 270, Decimal("50.01")),
    ]
    assert collect_sorted_rows(marts.read("total_acct_balance")) == [
        ("", "", 0),
        ("checking", "USD", 700),
        ("savings", "USD", 0),
    ]
    top_sender = marts.read("largest_transfer").first()
    assert top_sender == ("Ana Diaz", "ana@example.com", "checking", 180)
    assert collect_sorted_rows(marts.read("total_accounts")) == [(5,)]


def test_current_marts_count_each_record_once(bank):
    assert current.wide_view(bank).count() == 7
    assert collect_sorted_rows(current.headline_counts(bank)) == [(3, 4, 1, 1)]
    assert collect_sorted_rows(current.transaction_totals(bank)) == [
        ("deposit", 1, 0, 25, 0),
        ("transfer", 1, 1, 60, 5),
        ("withdrawal", 1, 1, 90, Decimal("50.01")),
    ]
    assert collect_sorted_rows(current.balance_totals(bank)) == [
        ("checking", "USD", 2, 65),
        ("savings", "USD", 2, 60),
    ]
    assert collect_sorted_rows(current.version_inflation(bank)) == [
        (10, 6, 255, 85, 170),
        (20, 6, 270, 90, 180),
    ]


def test_filters_match_exactly_and_are_optional(marts):
    filters = {
        "all": ReportFilter(),
        "bo": ReportFilter("checking", "Bo Kim"),
        "wrong case": ReportFilter(customer_name="bo kim"),
    }
    filtered_df = filter_report(marts.read("customer_summary"), filters)
    assert collect_sorted_rows(filtered_df.groupBy("selection").count()) == [
        ("all", 9),
        ("bo", 3),
    ]


def test_interrupted_publish_leaves_all_marts_unchanged(spark, bank, tmp_path):
    single_customer_bank = Bank(
        bank.customers.filter("id = 3"), bank.accounts, bank.transactions
    )
    publish(single_customer_bank, Store(spark, tmp_path))
    with stopping_before_commit():
        publish(bank, Store(spark, tmp_path))
    store = Store(spark, tmp_path)
    assert [store.read(name).count() for name in MARTS] == [1] * 9

    publish(bank, store)
    assert collect_sorted_rows(store.read("total_customers")) == [(3,)]


def test_daily_totals_update_when_transaction_changes_month(spark, tmp_path):
    def make_transaction_version(id, day, status, lsn):
        return id, 1, "DEPOSIT", Decimal(10), None, status, at(days=day), lsn

    versions = [
        make_transaction_version(1, 0, "COMPLETED", 1),
        make_transaction_version(2, 31, "FAILED", 2),
    ]
    transactions_df = create_dataframe(
        spark,
        "bank_transactions",
        [*versions, make_transaction_version(1, 60, "FAILED", 3)],
    )
    mart = DailyTotals(spark, tmp_path)
    mart.catch_up(transactions_df, up_to=2)
    february_dirs = mart.store.folders(mart.MART, [202402])
    assert (mart.last_lsn, mart.read().count()) == (2, 2)

    with stopping_before_commit():
        mart.catch_up(transactions_df)
    mart = DailyTotals(spark, tmp_path)
    mart.catch_up(transactions_df)
    assert collect_sorted_rows(mart.read()) == [
        (date(2024, 2, 1), "deposit", 0, 1, 0, 10),
        (date(2024, 3, 1), "deposit", 0, 1, 0, 10),
    ]
    assert mart.store.folders(mart.MART, [202402]) == february_dirs

    version_before_replay = mart.store.version
    mart.apply(transactions_df)
    assert (mart.store.version, mart.last_lsn) == (version_before_replay, 3)


def test_publish_shuffles_transactions_once_for_marts_and_once_per_view(
    spark, tmp_path, small_tasks, nothing_is_small
):
    deposits = [
        (n, 1, "DEPOSIT", Decimal(1), None, "COMPLETED", at(), n) for n in range(5_000)
    ]
    data_dir = write_tables(
        tmp_path / "in",
        bank_customers=[(1, "A", "B", "c", at(), 1)],
        bank_accounts=[(1, 1, "SAVINGS", Decimal(1), "USD", at(), 1)],
        bank_transactions=deposits + deposits[:10],
    )
    with shuffled(spark) as shuffle_metrics:
        models = publish(Bank.read(spark, data_dir), Store(spark, tmp_path / "marts"))
        totals = collect_sorted_rows(control_totals(models))
    assert ("int_layer", "view", 5_000, 5_000) in totals
    assert shuffle_metrics["rows"] < 3.5 * len(deposits)
