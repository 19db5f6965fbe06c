"""Account and customer change history, and point-in-time lookups by log sequence number (LSN)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    unix_micros,
    when,
)

from tellerlake.operators.frames import named_struct
from tellerlake.operators.timeline import PIECE, Timeline, lead, lag, running_sum
from tellerlake.plans.bank import Bank, clean_accounts, clean_customers, version_order

_ACCOUNT_STATE = ["customer_id", "account_type", "balance", "currency"]
_AUDITED_FIELDS = ["first_name", "last_name", "email"]
_END_OF_LOG = 2**62


def build_account_history(accounts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per LSN interval of unchanged account state.

    An interval bound is null if the version at that bound has no LSN.
    """
    versions, timeline = _build_version_timeline(
        clean_accounts(accounts), "account_id", _ACCOUNT_STATE
    )
    state = struct(*_ACCOUNT_STATE)
    versions = versions.withColumn(PIECE, timeline.piece())
    state_changes = (
        timeline.annotate(versions, ["version"], before=lag(state))
        .filter(~state.eqNullSafe(col("before")))
        .drop("before")
    )
    numbered = timeline.annotate(
        state_changes,
        ["version"],
        version_no=running_sum(lit(1)),
        after=lead(struct("lsn")),
    )
    return numbered.select(
        "account_id",
        "version_no",
        *_ACCOUNT_STATE,
        col("lsn").alias("valid_from_lsn"),
        col("after.lsn").alias("valid_to_lsn"),
        col("after").isNull().alias("is_current"),
    )


def detect_customer_changes(customers: DataFrame) -> DataFrame:
    """Return one row per name or email field that differs from the customer's previous version."""
    versions, timeline = _build_version_timeline(
        clean_customers(customers), "customer_id", _AUDITED_FIELDS
    )
    comparisons = (
        named_struct(
            field_name=name, old_value=col("before")[name], new_value=col(name)
        )
        for name in _AUDITED_FIELDS
    )
    return (
        timeline.annotate(versions, ["version"], before=lag(struct(*_AUDITED_FIELDS)))
        .select("customer_id", "lsn", inline(array(*comparisons)))
        .filter(col("old_value") != col("new_value"))
    )


def transactions_as_of(bank: Bank) -> DataFrame:
    """As-of join each current transaction to the single account version valid at its LSN."""
    bank = bank.in_log_order()
    positions = bank.transactions.select("account_id", "lsn").union(
        bank.accounts.select("id", "lsn")
    )
    timeline = Timeline.fit(positions, "account_id", "lsn")
    version = named_struct(
        account_lsn=col("lsn"),
        customer_id=col("customer_id"),
        account_type=col("account_type"),
        account_balance=col("balance"),
    )
    versions = clean_accounts(bank.accounts).withColumn("version", version)
    events = bank.current_transactions.select(
        "transaction_id", "account_id", "amount", "lsn"
    )
    return timeline.as_of(events, versions, "version").select(
        "transaction_id", "account_id", "amount", "version.*"
    )


def _build_version_timeline(
    df: DataFrame, key: str, columns: list[str]
) -> tuple[DataFrame, Timeline]:
    """Return the rows with a ``version`` sort key, and a timeline over their ``position``.

    ``position`` is an integer that is non-decreasing in ``version`` order.
    """
    position = col("lsn")
    if "landed_at" in df.columns:
        arrival_position = _END_OF_LOG + greatest(unix_micros("landed_at"), lit(0))
        position = when(position.isNull(), arrival_position).otherwise(
            least("lsn", lit(_END_OF_LOG))
        )
    order_columns = position.alias("position"), version_order(df).alias("version")
    versions = df.select(key, "lsn", *columns, *order_columns)
    timeline = Timeline.fit(versions, key, "position")
    return timeline.without_hot_copies(versions), timeline
