"""Staging views: clean text, truncate timestamps to seconds and drop exact duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tellerlake.functions.times import floor_timestamp
from tellerlake.plans.bank import (
    Bank,
    clean_accounts,
    clean_customers,
    clean_transactions,
)

CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "email"]
ACCOUNT_COLUMNS = ["account_id", "customer_id", "account_type", "balance", "currency"]
TRANSACTION_COLUMNS = [
    "transaction_id",
    "account_id",
    "txn_type",
    "amount",
    "related_account_id",
    "status",
]


def stage_customers(customers: DataFrame) -> DataFrame:
    return _to_staging_view(clean_customers(customers), CUSTOMER_COLUMNS)


def stage_accounts(accounts: DataFrame) -> DataFrame:
    return _to_staging_view(clean_accounts(accounts), ACCOUNT_COLUMNS)


def stage_transactions(transactions: DataFrame) -> DataFrame:
    return _to_staging_view(clean_transactions(transactions), TRANSACTION_COLUMNS)


def staged_tables(bank: Bank) -> dict[str, DataFrame]:
    """Return the three staging views, keyed by source table name."""
    return {
        "customers": stage_customers(bank.customers),
        "accounts": stage_accounts(bank.accounts),
        "transactions": stage_transactions(bank.transactions),
    }


def _to_staging_view(cleaned: DataFrame, columns: list[str]) -> DataFrame:
    return cleaned.select(
        *columns, floor_timestamp("created_at").alias("created_at")
    ).distinct()
