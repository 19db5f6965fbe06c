"""Queries that decode, monitor and merge the ``change_messages`` table of a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tellerlake.operators.frames import ensure_parallelism
from tellerlake.plans.capture import monitoring
from tellerlake.plans.capture.envelopes import extract_after_images
from tellerlake.plans.capture.replicas import (
    MonthlyTransactionReplica,
    Replica,
    rebuild_current_state,
)
from tellerlake.plans.capture.snapshots import build_snapshot_messages
from tellerlake.runtime import materialize, new_scratch_dir
from tellerlake.schemas import ACCOUNTS, CUSTOMERS, MESSAGE_ID, TRANSACTIONS, Entity
from tellerlake.sources.store import Layout, save_table
from tellerlake.sources.tables import read_table


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir, "change_messages"), *MESSAGE_ID
    )


def _distinct_after_images(messages: DataFrame, entity: Entity) -> DataFrame:
    # Deduplicate after decoding, so that only the narrow typed rows are shuffled.
    images = extract_after_images(messages, entity)
    return images.select(*MESSAGE_ID, "op", "lsn", *entity.columns).distinct()


def customer_after_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer messages as typed rows, with their operation and LSN."""
    return _distinct_after_images(_read_messages(spark, data_dir), CUSTOMERS)


def account_after_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account messages as typed rows, with balances decoded exactly."""
    return _distinct_after_images(_read_messages(spark, data_dir), ACCOUNTS)


def transaction_after_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction messages as typed rows, with amounts decoded exactly."""
    return _distinct_after_images(_read_messages(spark, data_dir), TRANSACTIONS)


def dropped_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write dropped messages to a dead-letter table, and return the reason for each."""
    dead_letters = monitoring.dead_letters(_read_messages(spark, data_dir))
    saved = save_table(
        dead_letters, new_scratch_dir(spark, "feed"), "dead_letters", Layout()
    )
    return saved.select(*MESSAGE_ID, "reason", "deliveries")


def offset_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset to commit for each topic partition, with its replays and gaps."""
    return monitoring.offset_progress(_read_messages(spark, data_dir))


def change_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, missing and retyped fields in each table's messages, and when they were seen."""
    return monitoring.detect_schema_drift(_read_messages(spark, data_dir))


def approx_capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag from source commit to broker, per topic and day."""
    return monitoring.capture_lag(_read_messages(spark, data_dir))


def rebuild_current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild customers from the change log, keeping the latest versions and applying deletes."""
    return rebuild_current_state(_read_messages(spark, data_dir), CUSTOMERS)


def merge_account_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge account changes into a replica seeded with the warehouse's current rows."""
    accounts = Replica(spark, new_scratch_dir(spark, "accounts"), ACCOUNTS)
    accounts.seed(read_table(spark, data_dir, "bank_accounts"))
    accounts.merge(_read_messages(spark, data_dir))
    return accounts.read()


def merge_transaction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge transaction changes into a month-partitioned replica seeded from the warehouse."""
    transactions = MonthlyTransactionReplica(
        spark, new_scratch_dir(spark, "transactions")
    )
    transactions.seed(read_table(spark, data_dir, "bank_transactions"))
    transactions.merge(_read_messages(spark, data_dir))
    return transactions.read()


def snapshot_source_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one snapshot message per source account, and decode the written messages."""
    accounts = read_table(spark, data_dir, "source_accounts")
    messages = materialize(build_snapshot_messages(accounts, ACCOUNTS), "snapshot")
    return extract_after_images(messages, ACCOUNTS).select(
        "topic",
        col("msg_key").cast("string"),
        col("msg_value").cast("string"),
        "op",
        *ACCOUNTS.columns,
    )
