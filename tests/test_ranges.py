"""Tests that upserts are independent of batching and read only the affected partitions."""

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tellerlake.plans.bank import Bank
from tellerlake.plans.ledger.books import Books
from tellerlake.streaming.activity import FailureAlerts, HourlyVolume
from tellerlake.streaming.dashboard import LiveCustomerSummary
from tests.support import (
    at,
    envelope,
    folders_read,
    create_dataframe,
    make_cdc_message,
    make_transaction_row,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("small_tasks")


def partitions(directories: set[str], column: str = "id_range") -> set[int]:
    return {
        int(value) for value in re.findall(rf"{column}=(\d+)", " ".join(directories))
    }


def apply(target, table_name: str, rows) -> None:
    with target.store.commit() as commit:
        target.apply(commit, create_dataframe(target.store.spark, table_name, rows))


@pytest.mark.parametrize(
    ("kind", "total"), [(HourlyVolume, "total_amount"), (FailureAlerts, "failed_value")]
)
def test_late_arriving_version_recomputes_only_affected_month(
    spark, tmp_path, kind, total
):
    def make_failed_transaction(id, amount=9, lsn=5):
        return (
            id,
            1,
            "FEE",
            Decimal(amount),
            None,
            "FAILED",
            at(days=14 + id // 30 * 30),
            lsn,
        )

    target = kind(spark, tmp_path)
    apply(target, "bank_transactions", map(make_failed_transaction, range(150)))
    with folders_read() as scanned_dirs:
        apply(
            target,
            "bank_transactions",
            [
                make_failed_transaction(31, amount=1, lsn=1),
                make_failed_transaction(150),
            ],
        )
    assert partitions(scanned_dirs) == {1, 6}
    assert partitions(scanned_dirs, "_month") == {202402, 202406}
    assert collect_sorted_rows(target.read().select(total))[-5:] == [
        (262,),
        *[(270,)] * 4,
    ]


def test_posting_reads_only_affected_account_and_request_ranges(spark, tmp_path):
    def make_deposit(id, account_id):
        return id, account_id, "DEPOSIT", Decimal(1), None, at()

    ledger = Books(spark, tmp_path)
    accounts = [(id, id, "SAVINGS", Decimal(0), "USD", at(), id) for id in range(100)]
    ledger.open_accounts(create_dataframe(spark, "source_accounts", accounts))
    ledger.post(
        create_dataframe(
            spark, "payment_requests", [make_deposit(id, id) for id in range(100)]
        )
    )
    with folders_read() as scanned_dirs:
        ledger.post(create_dataframe(spark, "payment_requests", [make_deposit(100, 1)]))
    assert partitions(scanned_dirs) == {0, 4}
    assert ledger.accounts().agg(F.sum("balance")).first()[0] == 101
    assert ledger.store.compact()["decided_requests"] == 2


def test_live_summary_reads_only_ranges_affected_by_batch(spark, tmp_path):
    ids = range(100)
    accounts = [(id, id, "SAVINGS", Decimal(1), "USD", at(), 1) for id in ids]
    transactions = [
        (id, id, "DEPOSIT", Decimal(1), None, "COMPLETED", at(), 1) for id in ids
    ]
    summary = LiveCustomerSummary(spark, tmp_path)
    summary.seed(
        Bank(
            create_dataframe(
                spark, "bank_customers", [(id, "A", "B", "c", at(), 1) for id in ids]
            ),
            create_dataframe(spark, "bank_accounts", accounts),
            create_dataframe(spark, "bank_transactions", transactions),
        )
    )
    update_event = envelope("u", 2, make_transaction_row(99, account_id=1))
    with folders_read() as scanned_dirs:
        apply(
            summary,
            "change_messages",
            [make_cdc_message("transactions", 0, update_event)],
        )
    assert partitions(scanned_dirs) == {0, 4}
    changed_df = (
        summary.read()
        .filter("total_deposit <> 1")
        .select("customer_id", "total_deposit")
    )
    assert collect_sorted_rows(changed_df) == [(1, 6), (99, 0)]
