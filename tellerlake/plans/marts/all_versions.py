"""The wide view and the nine standard marts, computed over all captured row versions.

The wide view joins each distinct version of a customer with each distinct version of their
accounts and of those accounts' transactions. An account that has had five balances therefore
shows each transaction five times. Unmatched rows are filled with 0 and ''. See ``current`` for
reports without this join fan-out.

The marts are defined over the wide view but never materialize it. They aggregate each account's
transactions once and multiply by the account's fan-out, so their cost scales with the input
tables rather than the join output.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, desc, lit

from tellerlake.functions.basics import count_or_zero, full_name, total
from tellerlake.operators.skew import (
    SALT,
    HotKeys,
    find_hot_keys,
    find_join_fanout_keys,
    grouped_join,
    salted_join,
    add_salt,
)
from tellerlake.plans.bank import (
    Bank,
    clean_accounts,
    clean_customers,
    clean_transactions,
)
from tellerlake.plans.marts.measures import (
    COMPLETED_TOTALS,
    ACCOUNT_HOLDER_COLUMNS,
    STATUS_COUNTS,
    STATUS_VALUES,
    TOP_LIST_SIZE,
    WIDE_COLUMNS,
    status_totals,
)
from tellerlake.plans.marts.staging import (
    ACCOUNT_COLUMNS,
    CUSTOMER_COLUMNS,
    TRANSACTION_COLUMNS,
)


class AllVersionMarts:
    """Lazy mart DataFrames for a bank. Shared intermediates are properties callers can cache."""

    def __init__(self, bank: Bank):
        self.bank = bank

    @cached_property
    def customers(self) -> DataFrame:
        return clean_customers(self.bank.customers).select(*CUSTOMER_COLUMNS).distinct()

    @cached_property
    def deliveries(self) -> DataFrame:
        """Cleaned transactions. Deduplication is deferred until they are partitioned by account."""
        return clean_transactions(self.bank.transactions).select(*TRANSACTION_COLUMNS)

    @cached_property
    def accounts(self) -> DataFrame:
        return clean_accounts(self.bank.accounts).select(*ACCOUNT_COLUMNS).distinct()

    @cached_property
    def holdings(self) -> DataFrame:
        """Each customer id with its account versions and its ``owner_versions`` count."""
        owners = self.customers.groupBy("customer_id").agg(
            count("*").alias("owner_versions")
        )
        hot = self.bank.hot_owners
        return self._with_accounts(
            owners, hot and hot.among(self.bank.accounts, "customer_id")
        )

    @cached_property
    def fan_out(self) -> DataFrame:
        """Per account, the number of times each of its transactions appears in the wide view."""
        return self.holdings.groupBy("account_id").agg(
            F.sum("owner_versions").alias("copies")
        )

    @cached_property
    def type_totals(self) -> DataFrame:
        """Totals per account and transaction type, the marts' only source of transaction data."""
        return (
            add_salt(
                self.deliveries, "account_id", self.bank.hot_origins, distinct=True
            )
            .repartition("account_id", SALT)
            .distinct()
            .groupBy("account_id", "txn_type")
            .agg(count("*").alias("transactions"), *status_totals())
        )

    @cached_property
    def activity(self) -> DataFrame:
        """One row per account, with its transaction counts and completed totals."""

        def sum_completed(txn_type: str | None) -> Column:
            type_filter = None if txn_type is None else col("txn_type") == txn_type
            return total("completed_txn_value", type_filter)

        return self.type_totals.groupBy("account_id").agg(
            F.sum("transactions").alias("transactions"),
            F.sum("completed_txn_count").alias("completed"),
            *(
                sum_completed(txn_type).alias(name)
                for name, txn_type in COMPLETED_TOTALS.items()
            ),
        )

    @cached_property
    def holder_totals(self) -> DataFrame:
        """The wide view's completed totals per account holder and account type."""
        per_customer = (
            self.holdings.groupBy("customer_id", "account_type", "account_id")
            .agg(count("*").alias("versions"))
            .join(self.activity, "account_id", "left")
            .groupBy("customer_id", "account_type")
            .agg(
                *(
                    total(col(name) * col("versions")).alias(name)
                    for name in COMPLETED_TOTALS
                )
            )
        )
        hot_keys = find_hot_keys(self.bank.customers, "id")
        return (
            salted_join(self.customers, per_customer, "customer_id", hot=hot_keys)
            .groupBy(*ACCOUNT_HOLDER_COLUMNS)
            .agg(*(total(name).alias(name) for name in COMPLETED_TOTALS))
        )

    def int_layer(self) -> DataFrame:
        """Build the wide view, excluding orphaned accounts and their transactions.

        Both joins fan out, so customer and account keys are salted by estimated output size.
        The estimates use raw row counts, including duplicates, which are cheap to compute.
        """
        customer_counts = self.bank.customers.groupBy(
            col("id").alias("customer_id")
        ).count()
        hot_owners = find_join_fanout_keys(
            self.bank.accounts, customer_counts, "customer_id"
        )
        accounts = self.bank.accounts.groupBy("id", "customer_id").agg(
            count("*").alias("stored")
        )
        row_count = F.sum(col("stored") * col("count"))
        fan_out = (
            self.bank.join_on_owner(accounts, customer_counts)
            .groupBy("id")
            .agg(row_count)
        )
        # Customers without accounts all share placeholder account 0.
        placeholder = customer_counts.groupBy(lit(0).cast("bigint").alias("id")).sum(
            "count"
        )
        key_counts = (
            fan_out.union(placeholder).toDF("id", "copies").groupBy("id").sum("copies")
        )
        hot_keys = find_join_fanout_keys(
            self.bank.transactions, key_counts, "account_id"
        )
        holdings = self._with_accounts(self.customers, hot_owners)
        extra_cols = [col("account_id").alias("transaction_account_id")]
        joined = grouped_join(
            self.deliveries,
            TRANSACTION_COLUMNS,
            extra_cols,
            holdings,
            "account_id",
            "right",
            hot_keys,
        )
        return (
            joined.withColumns(
                _fill_nulls(0, "transaction_id", "transaction_account_id", "amount")
            )
            .withColumns(_fill_nulls("", "txn_type", "status"))
            .withColumnsRenamed(
                {"balance": "account_balance", "currency": "account_currency"}
            )
            .select(*WIDE_COLUMNS)
        )

    def customer_summary(self) -> DataFrame:
        """Return completed totals per customer version, account type and balance.

        ``num_of_account`` counts rows of the wide view, not accounts.
        """
        hot_accounts = find_hot_keys(self.bank.accounts, "id")
        joined = salted_join(
            self.holdings, self.activity, "account_id", "left", hot_accounts
        )
        keys = ["customer_id", "account_type", "balance"]
        aggs = [
            F.sum(coalesce("transactions", lit(1))).alias("num_of_account"),
            *(total(name).alias(name) for name in COMPLETED_TOTALS),
        ]
        owners = self.customers
        hot_owners = self.bank.hot_owners
        return grouped_join(
            joined, keys, aggs, owners, "customer_id", "inner", hot_owners
        ).select(
            "customer_id",
            full_name().alias("customer_name"),
            "email",
            "account_type",
            col("balance").alias("account_balance"),
            "num_of_account",
            *COMPLETED_TOTALS,
        )

    def largest_deposit(self) -> DataFrame:
        return self._largest("total_deposit", shown_as="total_deposits")

    def largest_withdrawal(self) -> DataFrame:
        return self._largest("total_withdrawal", shown_as="total_withdrawal")

    def largest_transfer(self) -> DataFrame:
        return self._largest("total_transfer", shown_as="total_transfers")

    def total_accounts(self) -> DataFrame:
        """Count distinct accounts in the wide view, including the placeholder account."""
        account_keys = self.bank.accounts.select("customer_id", "id").distinct()
        joined = self.bank.join_on_owner(account_keys, self.bank.customer_ids, "right")
        return joined.agg(
            count_distinct(coalesce("id", lit(0))).alias("total_accounts")
        )

    def total_customers(self) -> DataFrame:
        return self.bank.customer_ids.agg(count("*").alias("total_customer"))

    def total_acct_balance(self) -> DataFrame:
        """Sum each balance version once per completed transaction, without currency conversion."""
        return (
            self.holdings.groupBy("account_id", "account_type", "currency")
            .agg(F.sum(col("balance") * col("owner_versions")).alias("balances"))
            .join(self.activity, "account_id", "left")
            .groupBy("account_type", col("currency").alias("account_currency"))
            .agg(total(col("balances") * col("completed")).alias("total_balance_usd"))
        )

    def total_txn_value(self) -> DataFrame:
        """Return completed and failed counts and values per type. Idle accounts get type ''."""
        multiplier = col("copies")
        return (
            self.fan_out.join(self.type_totals, "account_id", "left")
            .groupBy(coalesce("txn_type", lit("")).alias("txn_type"))
            .agg(
                *(
                    count_or_zero(F.sum(col(c) * multiplier)).alias(c)
                    for c in STATUS_COUNTS
                ),
                *(total(col(c) * multiplier).alias(c) for c in STATUS_VALUES),
            )
        )

    def txn_status(self) -> DataFrame:
        return self.total_txn_value().select(
            "txn_type",
            col("completed_txn_count").alias("completed_txn"),
            col("failed_txn_count").alias("failed_txn"),
        )

    def _with_accounts(self, customers: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Join account versions. Unmatched customers, never in ``hot_keys``, get account 0."""
        accounts = self.accounts.withColumn("account_customer_id", col("customer_id"))
        joined = salted_join(
            accounts,
            customers,
            "customer_id",
            "right",
            hot_keys,
            distinct=True,
            matched=True,
        )
        numeric_cols = _fill_nulls(0, "account_id", "account_customer_id", "balance")
        return joined.withColumns(
            numeric_cols | _fill_nulls("", "account_type", "currency")
        )

    def _largest(self, measure: str, shown_as: str) -> DataFrame:
        return (
            self.holder_totals.orderBy(desc(measure), *ACCOUNT_HOLDER_COLUMNS)
            .limit(TOP_LIST_SIZE)
            .select(
                full_name().alias("account_name"),
                "email",
                "account_type",
                col(measure).alias(shown_as),
            )
        )


def _fill_nulls(fill_value: int | str, *columns: str) -> dict[str, Column]:
    return {name: coalesce(name, lit(fill_value)) for name in columns}
