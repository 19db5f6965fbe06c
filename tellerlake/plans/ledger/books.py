"""Persistent account ledger that posts batches of requests, each request at most once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, struct, when

from tellerlake.functions.basics import money_or_zero
from tellerlake.plans.bank import clean_transactions
from tellerlake.plans.ledger.postings import credit_and_debit_totals, transaction_legs
from tellerlake.plans.ledger.settlement import REJECTED, settle
from tellerlake.runtime import temporary_scratch
from tellerlake.schemas import ACCOUNTS, MONEY, MONEY_TOTAL, TRANSACTIONS
from tellerlake.sources.ranges import RangeTable
from tellerlake.sources.store import Commit, Layout, Store

_DECISIONS_TABLE = "decisions"
_DECISIONS_LAYOUT = Layout("kept_in", rebalance=False)
_SETTLED = "transactions"
_SET_ASIDE = "rejected_requests"
_ACCOUNT_SCHEMA = (
    f"{ACCOUNTS.typed_schema.replace(MONEY, MONEY_TOTAL)}, group_id bigint, "
    f"opening_balance {MONEY}, credits {MONEY_TOTAL}, debits {MONEY_TOTAL}"
)


def record_decisions(commit: Commit, decisions: DataFrame) -> DataFrame:
    """Append settlement decisions and return the written rows.

    A single pass writes completed and failed requests to the ``transactions`` partition and
    rejected requests to the ``rejected_requests`` partition.
    """
    partition = when(col("status") == REJECTED, _SET_ASIDE).otherwise(_SETTLED)
    return commit.append(
        _DECISIONS_TABLE, decisions.withColumn("kept_in", partition), _DECISIONS_LAYOUT
    )


class Books:
    """Stores each account's running credits, debits and balance, and all settlement decisions."""

    _ACCOUNTS = RangeTable("accounts", ("id",))
    _DECIDED = RangeTable("decided_requests", ("id",))

    def __init__(self, spark: SparkSession, location: str):
        self.store = Store(spark, location)
        with self.store.commit() as commit:
            decision_fields = (
                f"balance_after {MONEY_TOTAL}, rejection string, kept_in string"
            )
            commit.create(
                _DECISIONS_TABLE,
                f"{TRANSACTIONS.typed_schema}, {decision_fields}",
                _DECISIONS_LAYOUT,
            )
            self._DECIDED.create(commit, "id bigint")
            self._ACCOUNTS.create(commit, _ACCOUNT_SCHEMA)

    def accounts(self) -> DataFrame:
        return self._ACCOUNTS.read(self.store)

    def decisions(self) -> DataFrame:
        return self.store.read(_DECISIONS_TABLE)

    def transactions(self) -> DataFrame:
        """Return completed and failed requests with the columns of the transactions table."""
        return (
            self.decisions()
            .filter(col("kept_in") == _SETTLED)
            .select(*TRANSACTIONS.columns)
        )

    def rejected_requests(self) -> DataFrame:
        return self.decisions().filter(col("kept_in") == _SET_ASIDE).drop("kept_in")

    def open_accounts(self, accounts: DataFrame) -> None:
        """Insert new accounts with their ``group_id``. Existing accounts are left unchanged."""
        zero = lit(0).cast(MONEY_TOTAL)
        initialized = accounts.select(*ACCOUNTS.columns, "group_id").withColumns(
            {
                "opening_balance": col("balance"),
                "credits": zero,
                "debits": zero,
                "balance": col("balance").cast(MONEY_TOTAL),
            }
        )
        with self.store.commit() as commit:
            new_accounts = initialized.join(
                self._ACCOUNTS.near(commit, accounts), "id", "anti"
            )
            self._ACCOUNTS.append(commit, new_accounts.dropDuplicates(["id"]))

    def post(self, requests: DataFrame) -> None:
        with temporary_scratch(self.store.spark), self.store.commit() as commit:
            self.post_into(commit, requests)

    def post_into(self, commit: Commit, requests: DataFrame) -> None:
        """Settle requests that have no recorded decision and update the account balances."""
        account_ids = requests.select(
            explode(array("account_id", "related_account_id")).alias("id")
        )
        decided_ids = self._DECIDED.near(commit, requests)
        decisions = settle(
            self._ACCOUNTS.near(commit, account_ids), requests, decided_ids
        )
        written = record_decisions(commit, decisions)
        self._DECIDED.append(commit, written.select("id"))

        legs = transaction_legs(clean_transactions(written)).withColumnRenamed(
            "account_id", "id"
        )
        batch_totals = legs.groupBy("id").agg(
            struct(*credit_and_debit_totals()).alias("moved")
        )
        credits = money_or_zero("moved.credits")
        debits = money_or_zero("moved.debits")
        updates = {
            "credits": col("credits") + credits,
            "debits": col("debits") + debits,
            "balance": col("balance") + credits - debits,
        }

        def update_balances(accounts: DataFrame) -> DataFrame:
            return (
                accounts.join(batch_totals, "id", "left")
                .withColumns(updates)
                .drop("moved")
            )

        self._ACCOUNTS.rewrite(commit, legs, update_balances)
