"""Staging views and marts over the ``bank_*`` tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerlake.plans.bank import Bank
from tellerlake.plans.marts import current, dashboard, staging
from tellerlake.plans.marts.all_versions import AllVersionMarts
from tellerlake.plans.marts.dashboard import ReportFilter
from tellerlake.plans.marts.incremental import DailyTotals
from tellerlake.plans.marts.publish import control_totals, publish
from tellerlake.runtime import new_scratch_dir
from tellerlake.sources.store import Store
from tellerlake.sources.tables import read_table


def _build_marts(spark: SparkSession, data_dir: str) -> AllVersionMarts:
    return AllVersionMarts(Bank.read(spark, data_dir))


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, deduplicated customer versions with timestamps truncated to seconds."""
    return staging.stage_customers(read_table(spark, data_dir, "bank_customers"))


def stg_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, deduplicated account versions with timestamps truncated to seconds."""
    return staging.stage_accounts(read_table(spark, data_dir, "bank_accounts"))


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, deduplicated transaction versions with timestamps truncated to seconds."""
    return staging.stage_transactions(read_table(spark, data_dir, "bank_transactions"))


def int_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide view joining all customer, account and transaction versions."""
    return _build_marts(spark, data_dir).int_layer()


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-version completed totals per customer version, account type and balance."""
    return _build_marts(spark, data_dir).customer_summary()


def largest_deposit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten (holder, account type) pairs by all-version completed deposit total."""
    return _build_marts(spark, data_dir).largest_deposit()


def largest_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten (holder, account type) pairs by all-version completed withdrawal total."""
    return _build_marts(spark, data_dir).largest_withdrawal()


def largest_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten (holder, account type) pairs by all-version outgoing transfer total."""
    return _build_marts(spark, data_dir).largest_transfer()


def total_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct accounts in the wide view."""
    return _build_marts(spark, data_dir).total_accounts()


def total_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers in the wide view."""
    return _build_marts(spark, data_dir).total_customers()


def total_acct_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum balances over the wide view's completed rows by account type and currency."""
    return _build_marts(spark, data_dir).total_acct_balance()


def total_txn_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed and failed counts and values per transaction type, over all versions."""
    return _build_marts(spark, data_dir).total_txn_value()


def txn_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed and failed counts per transaction type, over all versions."""
    return _build_marts(spark, data_dir).txn_status()


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four views and nine marts, and return their row counts and control totals."""
    store = Store(spark, new_scratch_dir(spark, "marts"))
    return control_totals(publish(Bank.read(spark, data_dir), store))


def filter_customer_summary(
    spark: SparkSession,
    data_dir: str,
    account_type: str = "savings",
    customer_name: str = "Mirel Strovawick",
) -> DataFrame:
    """Filter the customer summary for the dashboard by account type, by name, and by both."""
    filters = {
        "type": ReportFilter(account_type=account_type),
        "name": ReportFilter(customer_name=customer_name),
        "both": ReportFilter(account_type, customer_name),
    }
    return dashboard.filter_report(customer_summary(spark, data_dir), filters)


def int_layer_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide view of current rows only, with nulls where a join has no match."""
    return current.wide_view(Bank.read(spark, data_dir))


def customer_summary_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current account counts, balances and completed totals per customer and type."""
    return current.customer_summary(Bank.read(spark, data_dir))


def largest_totals_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten (holder, account type) pairs per transaction type, over current rows."""
    return current.largest_totals(Bank.read(spark, data_dir))


def largest_single_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest completed transactions per type, with their account owners."""
    return current.largest_single_transactions(Bank.read(spark, data_dir))


def total_acct_balance_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum current balances by account type and currency."""
    return current.balance_totals(Bank.read(spark, data_dir))


def total_txn_value_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed and failed counts and values per type, counting each transaction once."""
    return current.transaction_totals(Bank.read(spark, data_dir))


def dashboard_totals_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers, accounts, customers without accounts and idle accounts."""
    return current.headline_counts(Bank.read(spark, data_dir))


def version_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts whose all-version and current completed values differ, and by how much."""
    return current.version_inflation(Bank.read(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions for every combination of account type, transaction type and month."""
    return dashboard.transaction_cube(Bank.read(spark, data_dir))
