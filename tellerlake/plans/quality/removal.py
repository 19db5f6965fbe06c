"""Bulk-delete customers, following the source's CASCADE and RESTRICT foreign key rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tellerlake.functions.basics import count_or_zero
from tellerlake.operators.frames import union_all
from tellerlake.operators.skew import salted_join
from tellerlake.plans.bank import Bank
from tellerlake.plans.loading.warehouse import Warehouse, rewrite_table
from tellerlake.runtime import cached, materialize
from tellerlake.sources.store import Store

UNKNOWN = "unknown"
BLOCKED = "blocked"
DELETED = "deleted"
BLOCKED_CUSTOMERS = "blocked_customers"

_ROW_COUNTS = {
    "customers": "customer_rows",
    "accounts": "account_rows",
    "transactions": "transaction_rows",
}


@dataclass(frozen=True)
class Removal:
    """An evaluated batch of deletion requests. No table changes until it is written or applied.

    ``outcomes`` has one row per requested customer. ``doomed`` has the ``table_name`` and ``id``
    of every record to delete, with the ``customer_id`` whose request triggered the deletion.
    """

    bank: Bank
    outcomes: DataFrame
    doomed: DataFrame

    @classmethod
    def decide(cls, bank: Bank, requests: DataFrame) -> Removal:
        """Plan customer deletions, cascading to their accounts and the transactions they originate.

        A deletion is blocked if another party's transaction references one of the customer's
        accounts as the receiver. All requests are evaluated against the pre-deletion snapshot.
        """
        known_ids = bank.customer_ids.withColumn("known", lit(True))
        requested = (
            requests.select("customer_id")
            .distinct()
            .join(known_ids, "customer_id", "left")
        )
        account_owners = bank.current_accounts.select("account_id", "customer_id")
        accounts = bank.join_on_owner(
            account_owners, requested.select("customer_id"), "semi"
        )
        key_columns = ["transaction_id", "account_id", "related_account_id"]
        # ``customer_id`` identifies the originator if they requested deletion; otherwise null.
        txns = bank.join_on_origin(
            bank.current_transactions.select(*key_columns), accounts, "left"
        )
        txns = txns.dropna(how="all", subset=["customer_id", "related_account_id"])
        with cached(accounts, txns):
            outcomes = materialize(
                _deletion_outcomes(bank, requested, accounts, txns), "removal-outcomes"
            )
            ids_to_delete = materialize(
                _ids_to_delete(outcomes, accounts, txns), "removed-ids"
            )
        return cls(bank, outcomes, ids_to_delete)

    def remaining(self) -> dict[str, DataFrame]:
        """Return the three tables, excluding all versions of the records marked for deletion."""
        return {
            name: salted_join(df, self._doomed_in(name), "id", "anti")
            for name, df in self.bank.tables.items()
        }

    def blocked(self) -> DataFrame:
        return self.outcomes.filter(col("outcome") == BLOCKED).select("customer_id")

    def write_to(self, target: Store) -> None:
        """Commit the remaining rows and the blocked customers to a separate store."""
        with target.commit() as commit:
            commit.replace_all({**self.remaining(), BLOCKED_CUSTOMERS: self.blocked()})

    def apply_to(self, warehouse: Warehouse) -> None:
        """Apply the deletions in a single commit to the warehouse the plan was built from."""
        with warehouse.store.commit() as commit:
            for name, df in self.remaining().items():
                rewrite_table(commit, name, df)
            commit.replace(BLOCKED_CUSTOMERS, self.blocked())

    def report(self) -> DataFrame:
        """Return each request's ``outcome`` and the number of stored rows it deletes per table."""
        deleted = union_all(
            df.groupBy("id").count().join(self._doomed_in(name), "id")
            for name, df in self.bank.tables.items()
        )
        counts = (
            deleted.groupBy("customer_id")
            .pivot("table_name", list(_ROW_COUNTS))
            .sum("count")
        )
        return self.outcomes.join(counts, "customer_id", "left").select(
            "customer_id",
            "outcome",
            *(
                count_or_zero(table).alias(column)
                for table, column in _ROW_COUNTS.items()
            ),
        )

    def _doomed_in(self, table: str) -> DataFrame:
        return self.doomed.filter(col("table_name") == table)


def _deletion_outcomes(
    bank: Bank, requested: DataFrame, accounts: DataFrame, txns: DataFrame
) -> DataFrame:
    receivers = accounts.withColumnsRenamed(
        {"account_id": "related_account_id", "customer_id": "receiver"}
    )
    transfers = txns.filter(col("related_account_id").isNotNull())
    payers = transfers.select("related_account_id", "customer_id").distinct()
    blocked = (
        bank.join_on_receiver(payers, receivers)
        .filter(~col("customer_id").eqNullSafe(col("receiver")))
        .select(col("receiver").alias("customer_id"), lit(True).alias("blocked"))
        .distinct()
    )
    outcome = (
        when(col("known").isNull(), UNKNOWN)
        .when(col("blocked"), BLOCKED)
        .otherwise(DELETED)
    )
    flagged_requests = requested.join(blocked, "customer_id", "left")
    return flagged_requests.select("customer_id", outcome.alias("outcome"))


def _ids_to_delete(
    outcomes: DataFrame, accounts: DataFrame, txns: DataFrame
) -> DataFrame:
    customers_to_delete = outcomes.filter(col("outcome") == DELETED).select(
        "customer_id"
    )
    candidates = union_all(
        df.select("customer_id", lit(table).alias("table_name"), col(key).alias("id"))
        for table, df, key in [
            ("customers", customers_to_delete, "customer_id"),
            ("accounts", accounts, "account_id"),
            ("transactions", txns.dropna(subset=["customer_id"]), "transaction_id"),
        ]
    )
    return salted_join(candidates, customers_to_delete, "customer_id", "semi")
