"""Transaction totals updated incrementally with each load, without a full refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tellerlake.functions.basics import count_or_zero, total
from tellerlake.functions.times import year_month, utc_date
from tellerlake.plans.bank import (
    clean_transactions,
    is_completed,
    is_failed,
    version_order,
)
from tellerlake.plans.loading.warehouse import Warehouse
from tellerlake.plans.marts.measures import STATUS_COUNTS, STATUS_VALUES
from tellerlake.runtime import temporary_scratch
from tellerlake.schemas import MONEY_TOTAL
from tellerlake.sources.ranges import SIGN, RangeTable, signed
from tellerlake.sources.store import Layout, Store

# ``transactions`` counts all statuses and is used to detect empty groups.
TOTALS_SCHEMA = ", ".join(
    [
        *(f"{name} bigint" for name in ("transactions", *STATUS_COUNTS)),
        *(f"{name} {MONEY_TOTAL}" for name in STATUS_VALUES),
    ]
)


def apply_deltas(totals: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Add signed transaction changes to stored totals and drop groups that become empty."""
    sign = col(SIGN)
    deltas = changes.select(
        *keys,
        sign.alias("transactions"),
        when(is_completed(), sign).alias("completed_txn_count"),
        when(is_failed(), sign).alias("failed_txn_count"),
        when(is_completed(), sign * col("amount")).alias("completed_txn_value"),
        when(is_failed(), sign * col("amount")).alias("failed_txn_value"),
    )
    return (
        totals.unionByName(deltas)
        .groupBy(*keys)
        .agg(
            *(
                count_or_zero(F.sum(name)).alias(name)
                for name in ("transactions", *STATUS_COUNTS)
            ),
            *(total(name).alias(name) for name in STATUS_VALUES),
        )
        .filter(col("transactions") > 0)
    )


class DailyTotals:
    """A materialized mart of completed and failed totals per day and type, partitioned by month.

    The store also tracks the last applied version of each transaction, so its contribution can
    be retracted from the original day and type when a newer version arrives.
    """

    MART = "daily_totals"
    _KEYS = ["txn_month", "txn_date", "txn_type"]
    _LAYOUT = Layout("txn_month", ("txn_date",))
    _COUNTED = RangeTable("counted_transactions", ("transaction_id",))

    def __init__(self, spark: SparkSession, location: str):
        self.store = Store(spark, location)
        with self.store.commit() as commit:
            schema = f"txn_month int, txn_date date, txn_type string, {TOTALS_SCHEMA}"
            commit.create(self.MART, schema, self._LAYOUT)

    @property
    def last_lsn(self) -> int | None:
        """The highest log sequence number (LSN) applied so far."""
        return self.store.note("last_lsn")

    def read(self) -> DataFrame:
        mart = self.store.read(self.MART)
        return mart.select("txn_date", "txn_type", *STATUS_COUNTS, *STATUS_VALUES)

    def catch_up(self, transactions: DataFrame, up_to: int | None = None) -> None:
        """Apply rows after ``last_lsn`` through ``up_to``, assuming rows arrive in LSN order."""
        lsn_filter = col("lsn").isNotNull()
        if self.last_lsn is not None:
            lsn_filter &= col("lsn") > self.last_lsn
        if up_to is not None:
            lsn_filter &= col("lsn") <= up_to
        self.apply(transactions.filter(lsn_filter))

    def catch_up_with(self, warehouse: Warehouse) -> None:
        """Apply rows from all files loaded since the last call, regardless of LSN."""
        txns = warehouse.table("transactions")
        watermark = self.store.note("last_load_no")
        self.apply(
            txns if watermark is None else txns.filter(col("load_no") > watermark)
        )
        with self.store.commit() as commit:
            commit.set_note("last_load_no", warehouse.last_load_no)

    def apply(self, batch: DataFrame) -> None:
        """Apply a batch of transaction versions idempotently, ignoring those already seen."""
        versions = clean_transactions(batch).select(
            "transaction_id",
            "lsn",
            version_order(batch).alias("version"),
            utc_date("created_at").alias("txn_date"),
            "txn_type",
            "status",
            "amount",
        )
        with temporary_scratch(self.store.spark), self.store.commit() as commit:
            self._COUNTED.create(commit, versions.schema.toDDL())
            changes = signed(self._COUNTED.upsert(commit, versions, "version"))
            changes = changes.withColumn("txn_month", year_month("txn_date"))
            max_lsn_by_month = dict(
                changes.groupBy("txn_month").agg(F.max("lsn")).collect()
            )
            if not max_lsn_by_month:
                return
            partition_dirs = self.store.folders(self.MART, max_lsn_by_month)
            updated = apply_deltas(
                self.store.read(self.MART, partition_dirs), changes, self._KEYS
            )
            commit.replace(self.MART, updated, self._LAYOUT, partition_dirs)
            lsns = {self.last_lsn, *max_lsn_by_month.values()} - {None}
            commit.set_note("last_lsn", max(lsns, default=None))
