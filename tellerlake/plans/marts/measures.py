"""Columns and measures shared by the all-version and current-state marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if

from tellerlake.functions.basics import total
from tellerlake.plans.bank import is_completed, is_failed
from tellerlake.schemas import DEPOSIT, TRANSFER, WITHDRAWAL

TOP_LIST_SIZE = 10

# Top-N reports identify holders by name and email, not by id. This is also the tie-break order.
ACCOUNT_HOLDER_COLUMNS = ["first_name", "last_name", "email", "account_type"]

WIDE_COLUMNS = [
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "account_id",
    "account_customer_id",
    "account_type",
    "account_balance",
    "account_currency",
    "transaction_id",
    "transaction_account_id",
    "txn_type",
    "amount",
    "related_account_id",
    "status",
]

STATUS_COUNTS = ["completed_txn_count", "failed_txn_count"]
STATUS_VALUES = ["completed_txn_value", "failed_txn_value"]

# Maps each completed total in the customer summary to its transaction type (None for all types).
COMPLETED_TOTALS = {
    "total_withdrawal": WITHDRAWAL,
    "total_transfer": TRANSFER,
    "total_deposit": DEPOSIT,
    "total_txn_value": None,
}


def status_totals() -> list[Column]:
    """Return aggregates for completed and failed counts and values over cleaned transactions."""
    return [
        count_if(is_completed()).alias("completed_txn_count"),
        count_if(is_failed()).alias("failed_txn_count"),
        total("amount", is_completed()).alias("completed_txn_value"),
        total("amount", is_failed()).alias("failed_txn_value"),
    ]


def account_activity(transactions: DataFrame) -> DataFrame:
    """Return transaction counts and completed totals per originating account."""
    return transactions.groupBy("account_id").agg(
        count("*").alias("transactions"),
        count_if(is_completed()).alias("completed"),
        *(
            total("amount", is_completed(txn_type)).alias(name)
            for name, txn_type in COMPLETED_TOTALS.items()
        ),
    )
