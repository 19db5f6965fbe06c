"""Current-state reports that count each customer, account and transaction once.

Where possible, transactions are pre-aggregated by account to avoid join skew: even the busiest
account contributes a single row to the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc, col, count, count_if, desc, inline, lit

from tellerlake.functions.basics import count_or_zero, full_name, money_or_zero, total
from tellerlake.operators.frames import named_struct, top_per_group, union_all
from tellerlake.plans.bank import Bank, is_completed
from tellerlake.plans.marts.all_versions import AllVersionMarts
from tellerlake.plans.marts.measures import (
    COMPLETED_TOTALS,
    ACCOUNT_HOLDER_COLUMNS,
    STATUS_COUNTS,
    STATUS_VALUES,
    TOP_LIST_SIZE,
    WIDE_COLUMNS,
    account_activity,
    status_totals,
)
from tellerlake.plans.marts.staging import CUSTOMER_COLUMNS, TRANSACTION_COLUMNS
from tellerlake.schemas import TXN_TYPES


def wide_view(bank: Bank) -> DataFrame:
    """Join customers to their accounts and transactions, leaving nulls where there is no match."""
    accounts = bank.current_accounts.select(
        "account_id",
        "customer_id",
        "account_type",
        col("customer_id").alias("account_customer_id"),
        col("balance").alias("account_balance"),
        col("currency").alias("account_currency"),
    )
    transactions = bank.current_transactions.select(
        *TRANSACTION_COLUMNS, col("account_id").alias("transaction_account_id")
    )
    customers = bank.current_customers.select(*CUSTOMER_COLUMNS)
    customer_accounts = bank.join_on_owner(accounts, customers)
    matched = bank.join_on_origin(transactions, customer_accounts, "right")
    # Customers without accounts skip the transaction join, where their null keys would cause skew.
    unmatched = customers.join(
        accounts.select("customer_id").distinct(), "customer_id", "anti"
    )
    return union_all([matched, unmatched]).select(*WIDE_COLUMNS)


def customer_summary(bank: Bank) -> DataFrame:
    """Return account counts, balances and completed totals per customer and account type."""
    return summarize_holdings(bank.current_customers, _holdings_by_type(bank))


def summarize_holdings(customers: DataFrame, holdings: DataFrame) -> DataFrame:
    """Join cleaned customers to their totals per account type, filling missing totals with 0."""
    return customers.join(holdings, "customer_id", "left").select(
        "customer_id",
        full_name().alias("customer_name"),
        "email",
        "account_type",
        money_or_zero("account_balance").alias("account_balance"),
        count_or_zero("num_of_account").alias("num_of_account"),
        *(money_or_zero(name).alias(name) for name in COMPLETED_TOTALS),
    )


def largest_totals(bank: Bank, k: int = TOP_LIST_SIZE) -> DataFrame:
    """Return the top k (holder, account type) pairs by completed total per transaction type."""
    holder_totals = (
        _holdings_by_type(bank)
        .join(bank.current_customers, "customer_id")
        .groupBy(*ACCOUNT_HOLDER_COLUMNS)
        .agg(*(total(name).alias(name) for name in COMPLETED_TOTALS))
    )
    type_structs = [
        named_struct(txn_type=txn_type, total=col(name))
        for name, txn_type in COMPLETED_TOTALS.items()
        if txn_type is not None
    ]
    candidates = holder_totals.select(
        *ACCOUNT_HOLDER_COLUMNS, inline(array(*type_structs))
    )
    order_by = [desc("total"), *map(asc, ACCOUNT_HOLDER_COLUMNS)]
    return top_per_group(candidates, "txn_type", order_by, k).select(
        "txn_type",
        "place",
        full_name().alias("account_name"),
        "email",
        "account_type",
        "total",
    )


def largest_single_transactions(bank: Bank, k: int = TOP_LIST_SIZE) -> DataFrame:
    """Return the k largest completed transactions per type, with their account and owner."""
    names = bank.current_customers.select(
        "customer_id", full_name().alias("account_name")
    )
    accounts = bank.current_accounts.select("account_id", "customer_id", "account_type")
    completed_txns = bank.current_transactions.filter(
        is_completed() & col("txn_type").isin(*TXN_TYPES)
    ).select("txn_type", "transaction_id", "amount", "created_at", "account_id")
    candidates = bank.join_on_origin(
        completed_txns, bank.join_on_owner(accounts, names)
    )
    order_by = [desc("amount"), asc("transaction_id")]
    return top_per_group(candidates, "txn_type", order_by, k).select(
        "txn_type",
        "place",
        "transaction_id",
        "amount",
        "created_at",
        "account_id",
        "account_type",
        "account_name",
    )


def balance_totals(bank: Bank) -> DataFrame:
    """Sum current balances by account type and currency."""
    return bank.owned_accounts.groupBy(
        "account_type", col("currency").alias("account_currency")
    ).agg(count("*").alias("accounts"), total("balance").alias("total_balance"))


def transaction_totals(bank: Bank) -> DataFrame:
    """Return completed and failed counts and values per type for accounts with a known owner."""
    return (
        bank.current_transactions.groupBy("account_id", "txn_type")
        .agg(*status_totals())
        .join(bank.owned_accounts.select("account_id"), "account_id")
        .groupBy("txn_type")
        .agg(
            *(F.sum(name).alias(name) for name in STATUS_COUNTS),
            *(total(name).alias(name) for name in STATUS_VALUES),
        )
    )


def headline_counts(bank: Bank) -> DataFrame:
    """Count customers, their accounts, customers without accounts and never-used accounts."""
    active = bank.current_transactions.select(
        "account_id", lit(True).alias("active")
    ).distinct()
    account_counts = (
        bank.current_accounts.join(active, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("accounts"), count_if(col("active").isNull()).alias("idle")
        )
    )
    return bank.customer_ids.join(account_counts, "customer_id", "left").agg(
        count("*").alias("total_customer"),
        count_or_zero(F.sum("accounts")).alias("total_accounts"),
        count_if(col("accounts").isNull()).alias("customers_without_account"),
        count_or_zero(F.sum("idle")).alias("idle_accounts"),
    )


def version_inflation(bank: Bank) -> DataFrame:
    """Return accounts whose all-version and current completed values differ, and by how much."""
    marts = AllVersionMarts(bank)
    reported_totals = (
        marts.fan_out.filter(col("account_id") != 0)
        .join(marts.activity, "account_id")
        .select(
            "account_id",
            (col("copies") * col("transactions")).alias("wide_rows"),
            money_or_zero(col("copies") * col("total_txn_value")).alias(
                "reported_value"
            ),
        )
    )
    current_totals = (
        account_activity(bank.current_transactions)
        .join(bank.owned_accounts, "account_id")
        .select("account_id", col("total_txn_value").alias("current_value"))
    )
    return (
        reported_totals.join(current_totals, "account_id", "left")
        .withColumn("current_value", money_or_zero("current_value"))
        .withColumn("excess", col("reported_value") - col("current_value"))
        .filter(col("excess") != 0)
    )


def _holdings_by_type(bank: Bank) -> DataFrame:
    return (
        bank.current_accounts.join(
            account_activity(bank.current_transactions), "account_id", "left"
        )
        .groupBy("customer_id", "account_type")
        .agg(
            total("balance").alias("account_balance"),
            count("*").alias("num_of_account"),
            *(total(name).alias(name) for name in COMPLETED_TOTALS),
        )
    )
