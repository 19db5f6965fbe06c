"""Settlement, balance and history queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tellerlake.plans.bank import Bank
from tellerlake.plans.ledger import history, postings
from tellerlake.plans.ledger.books import Books, record_decisions
from tellerlake.plans.ledger.settlement import DECISION_SUMMARY, settle
from tellerlake.runtime import new_scratch_dir
from tellerlake.sources.store import Store, save_table
from tellerlake.sources.tables import read_table


def settle_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle a batch of requests under the no-overdraft rule and record the decisions."""
    accounts = read_table(spark, data_dir, "source_accounts")
    decisions = settle(accounts, read_table(spark, data_dir, "payment_requests"))
    with Store(spark, new_scratch_dir(spark, "settlement")).commit() as commit:
        return record_decisions(commit, decisions).select(*DECISION_SUMMARY)


def settle_closing_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post a batch of requests to the ledger and return each account's closing balance."""
    ledger = Books(spark, new_scratch_dir(spark, "books"))
    ledger.open_accounts(read_table(spark, data_dir, "source_accounts"))
    ledger.post(read_table(spark, data_dir, "payment_requests"))
    return ledger.accounts().select(
        col("id").alias("account_id"),
        "opening_balance",
        "credits",
        "debits",
        col("balance").alias("closing_balance"),
    )


def balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signed postings, two per transfer, with each account's running balance."""
    return postings.running_balances(Bank.read(spark, data_dir))


def reconcile_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare captured balances with opening balances plus postings to detect missing changes."""
    return postings.reconciliation(Bank.read(spark, data_dir))


def monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opening balance, credits, debits and closing balance per account and month."""
    return postings.statements(Bank.read(spark, data_dir))


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the account history table, with one validity interval per state."""
    intervals = history.build_account_history(
        read_table(spark, data_dir, "bank_accounts")
    )
    return save_table(intervals, new_scratch_dir(spark, "history"), "account_history")


def customer_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer name or email change with its old value, new value and LSN."""
    return history.detect_customer_changes(
        read_table(spark, data_dir, "bank_customers")
    )


def transactions_with_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with the account version that was valid at its LSN."""
    return history.transactions_as_of(Bank.read(spark, data_dir))
