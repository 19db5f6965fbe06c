"""The three warehouse tables, and the cleaned and current views that all reports start from."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, raise_error, struct, trim

from tellerlake.functions.basics import label
from tellerlake.operators.frames import latest_per_key
from tellerlake.operators.skew import HotKeys, find_hot_keys, salted_join
from tellerlake.schemas import COMPLETED, ENTITY_NAMES, FAILED
from tellerlake.sources.tables import read_table


def clean_customers(customers: DataFrame) -> DataFrame:
    cleaned = {
        "first_name": trim("first_name"),
        "last_name": trim("last_name"),
        "email": label("email"),
    }
    return customers.withColumns(cleaned).withColumnRenamed("id", "customer_id")


def clean_accounts(accounts: DataFrame) -> DataFrame:
    cleaned = {"account_type": label("account_type"), "currency": trim("currency")}
    return accounts.withColumns(cleaned).withColumnRenamed("id", "account_id")


def clean_transactions(transactions: DataFrame) -> DataFrame:
    cleaned = {"txn_type": label("txn_type"), "status": label("status")}
    return transactions.withColumns(cleaned).withColumnRenamed("id", "transaction_id")


def version_order(versions: DataFrame) -> Column:
    """Return a sort key that orders the versions of an ID by log sequence number (LSN).

    Landing files may omit the LSN. Their rows sort after all rows that have one, by file
    modification time, file name and position in the file.
    """
    if "landed_at" not in versions.columns:
        return col("lsn")
    missing_lsn = col("lsn").isNull().alias("unlogged")
    return struct(missing_lsn, "lsn", "landed_at", "object_key", "load_no", "row_no")


def current_rows(versions: DataFrame) -> DataFrame:
    return latest_per_key(versions, by=version_order(versions))


def is_completed(txn_type: str | None = None) -> Column:
    """Check whether a cleaned transaction is completed and matches ``txn_type``, if given."""
    completed = col("status") == COMPLETED
    return completed if txn_type is None else completed & (col("txn_type") == txn_type)


def is_failed() -> Column:
    return col("status") == FAILED


@dataclass(frozen=True)
class Bank:
    """Stored customers, accounts and transactions: a row per captured version, with duplicates."""

    customers: DataFrame
    accounts: DataFrame
    transactions: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Bank:
        return cls(
            *(read_table(spark, data_dir, f"bank_{name}") for name in ENTITY_NAMES)
        )

    @property
    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in ENTITY_NAMES}

    def in_log_order(self) -> Bank:
        """Return a ``Bank`` that requires an LSN on every account and transaction row.

        Reports that compare LSNs would be wrong without one, so reading a null LSN raises an error.
        """
        error_message = (
            "This report orders accounts and transactions by their log position, but some rows "
            "were loaded from files without the column lsn. The balance roll needs none."
        )
        lsn = coalesce("lsn", raise_error(error_message))
        validated = (
            df.withColumn("lsn", lsn) for df in (self.accounts, self.transactions)
        )
        return Bank(self.customers, *validated)

    @cached_property
    def current_customers(self) -> DataFrame:
        return clean_customers(current_rows(self.customers))

    @cached_property
    def current_accounts(self) -> DataFrame:
        return clean_accounts(current_rows(self.accounts))

    @cached_property
    def current_transactions(self) -> DataFrame:
        return clean_transactions(current_rows(self.transactions))

    @cached_property
    def customer_ids(self) -> DataFrame:
        return self.customers.select(col("id").alias("customer_id")).distinct()

    @cached_property
    def owned_accounts(self) -> DataFrame:
        """Current accounts whose owner is a known customer."""
        return self.join_on_owner(self.current_accounts, self.customer_ids, "semi")

    @cached_property
    def hot_owners(self) -> HotKeys:
        return find_hot_keys(self.accounts, "customer_id")

    @cached_property
    def hot_origins(self) -> HotKeys:
        return find_hot_keys(self.transactions, "account_id")

    @cached_property
    def hot_receivers(self) -> HotKeys:
        transfers = self.transactions.filter(col("related_account_id").isNotNull())
        return find_hot_keys(transfers, "related_account_id")

    @cached_property
    def hot_accounts(self) -> HotKeys:
        """Accounts that are hot keys as either the origin or the receiver of transactions."""
        return self.hot_origins + self.hot_receivers

    def join_on_owner(
        self, df: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join distinct account rows on ``customer_id``, salting hot keys."""
        return salted_join(
            df, lookup, "customer_id", how, self.hot_owners, distinct=True
        )

    def join_on_origin(
        self, df: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join distinct transaction rows on ``account_id``, salting hot keys."""
        return salted_join(
            df, lookup, "account_id", how, self.hot_origins, distinct=True
        )

    def join_on_receiver(
        self, df: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join distinct transfers on a non-null ``related_account_id``, salting hot keys."""
        hot = self.hot_receivers
        return salted_join(df, lookup, "related_account_id", how, hot, distinct=True)
