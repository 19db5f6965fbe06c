"""Incrementally maintain the dashboard's customer summary from all three CDC topics.

Changes propagate through the joins as deltas: from transactions to per-account totals, from
accounts to per-customer holdings, and from there to the summary. Each stage is range-partitioned by
its own key, so a batch reads only the ranges of the accounts and customers it affects. Totals are
also stored for orphan rows, so they are included as soon as the parent row arrives.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tellerlake.functions.basics import total
from tellerlake.operators.frames import union_all
from tellerlake.plans.bank import (
    Bank,
    clean_accounts,
    clean_customers,
    clean_transactions,
)
from tellerlake.plans.capture.replicas import Replica
from tellerlake.plans.marts.current import summarize_holdings
from tellerlake.plans.marts.measures import COMPLETED_TOTALS, account_activity
from tellerlake.runtime import run_in_parallel, materialize, temporary_scratch
from tellerlake.schemas import ACCOUNTS, CUSTOMERS, ENTITIES, MONEY_TOTAL
from tellerlake.sources.ranges import SIGN, RangeTable
from tellerlake.sources.store import Commit, Store
from tellerlake.streaming.sink import StreamTarget

_TOTALS_SCHEMA = ", ".join(f"{name} {MONEY_TOTAL}" for name in COMPLETED_TOTALS)
_HOLDINGS_SCHEMA = f"account_type string, account_balance {MONEY_TOTAL}, num_of_account bigint, {_TOTALS_SCHEMA}"


class LiveCustomerSummary(StreamTarget):
    """Current account counts, balances and completed totals per customer and account type."""

    _ACTIVITY = RangeTable("account_activity", ("account_id",))
    _HOLDINGS = RangeTable("holdings", ("customer_id", "account_type"))
    _SUMMARY = RangeTable("customer_summary_current", ("customer_id", "account_type"))

    def __init__(self, spark: SparkSession, location: str):
        self._replicas = {
            entity: Replica(spark, location, entity) for entity in ENTITIES
        }
        self.store = Store(spark, location)
        with self.store.commit() as commit:
            self._ACTIVITY.create(commit, f"account_id bigint, {_TOTALS_SCHEMA}")
            self._HOLDINGS.create(commit, f"customer_id bigint, {_HOLDINGS_SCHEMA}")
            customer_schema = "customer_id bigint, customer_name string, email string"
            self._SUMMARY.create(commit, f"{customer_schema}, {_HOLDINGS_SCHEMA}")

    def read(self) -> DataFrame:
        return self._SUMMARY.read(self.store)

    def seed(self, bank: Bank) -> None:
        """Load the initial state from the warehouse's current rows, unless already seeded."""
        with temporary_scratch(self.store.spark), self.store.commit() as commit:
            if not commit.note("seeded"):
                seed_tasks = (
                    partial(replica.seed_into, commit, bank.tables[entity.name])
                    for entity, replica in self._replicas.items()
                )
                self._carry(commit, *run_in_parallel(commit.spark, seed_tasks))
                commit.set_note("seeded", True)

    def apply(self, commit: Commit, batch_df: DataFrame) -> None:
        merge_tasks = (
            partial(replica.merge_into, commit, batch_df)
            for replica in self._replicas.values()
        )
        self._carry(commit, *run_in_parallel(commit.spark, merge_tasks))

    def _carry(
        self,
        commit: Commit,
        customer_deltas: DataFrame,
        account_deltas: DataFrame,
        txn_deltas: DataFrame,
    ) -> None:
        """Propagate the replicas' signed deltas (inserts and retractions) to the downstream tables."""
        signed_txns = _apply_sign(clean_transactions(txn_deltas), "amount")
        activity_deltas = account_activity(signed_txns).select(
            "account_id", *COMPLETED_TOTALS
        )
        activity_deltas = materialize(
            activity_deltas.filter(col("account_id").isNotNull()), "moved-totals"
        )
        holding_deltas = materialize(
            self._gains(commit, clean_accounts(account_deltas), activity_deltas),
            "gains",
        )

        def merge_activity(existing_df: DataFrame) -> DataFrame:
            totals = (total(name).alias(name) for name in COMPLETED_TOTALS)
            return (
                existing_df.unionByName(activity_deltas)
                .groupBy("account_id")
                .agg(*totals)
            )

        def merge_holdings(existing_df: DataFrame) -> DataFrame:
            return _aggregate_holdings(existing_df.unionByName(holding_deltas)).filter(
                col("num_of_account") > 0
            )

        update_tasks = [
            partial(self._ACTIVITY.update, commit, activity_deltas, merge_activity),
            partial(self._HOLDINGS.update, commit, holding_deltas, merge_holdings),
        ]
        run_in_parallel(commit.spark, update_tasks)

        affected_ids = holding_deltas.select("customer_id").union(
            customer_deltas.select("id")
        )
        customers = clean_customers(
            self._replicas[CUSTOMERS].near(commit, affected_ids.toDF("id"))
        )
        affected_customers = customers.join(affected_ids, "customer_id", "semi")
        updated_summary = summarize_holdings(
            affected_customers, self._HOLDINGS.named(commit, affected_ids)
        )
        self._SUMMARY.replace(commit, affected_ids, updated_summary)

    def _gains(
        self, commit: Commit, account_deltas: DataFrame, activity_deltas: DataFrame
    ) -> DataFrame:
        """Compute each holding's delta. A changed account's prior totals move to its new holding."""
        accounts_with_totals = (
            account_deltas.join(
                self._ACTIVITY.named(commit, account_deltas), "account_id", "left"
            )
            .withColumnRenamed("balance", "account_balance")
            .withColumn("num_of_account", col(SIGN))
        )
        current_accounts = self._replicas[ACCOUNTS].near(
            commit, activity_deltas.selectExpr("account_id AS id")
        )
        contributions = [
            _apply_sign(accounts_with_totals, "account_balance", *COMPLETED_TOTALS),
            activity_deltas.join(clean_accounts(current_accounts), "account_id"),
        ]
        return _aggregate_holdings(
            union_all(contributions).filter(col("customer_id").isNotNull())
        )


def _apply_sign(df: DataFrame, *amount_cols: str) -> DataFrame:
    is_insert = col(SIGN) > 0
    return df.withColumns(
        {c: when(is_insert, col(c)).otherwise(-col(c)) for c in amount_cols}
    )


def _aggregate_holdings(df: DataFrame) -> DataFrame:
    return df.groupBy("customer_id", "account_type").agg(
        F.sum("num_of_account").alias("num_of_account"),
        *(total(name).alias(name) for name in ("account_balance", *COMPLETED_TOTALS)),
    )
