"""Tables maintained incrementally from the stream of loaded transaction versions.

They accept arbitrarily late data, so they use no watermark. Their state grows with the data and
is persisted in tables rather than in the executors' state stores.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    timestamp_micros,
    unix_micros,
)

from tellerlake.functions.basics import total
from tellerlake.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_timestamp,
    months_in_range,
    utc_month,
)
from tellerlake.plans.bank import clean_transactions, is_failed
from tellerlake.runtime import materialize
from tellerlake.schemas import MONEY, MONEY_TOTAL
from tellerlake.sources.ranges import SIGN, RangeTable, signed
from tellerlake.sources.store import Commit, Layout, Snapshot, Store
from tellerlake.streaming.sink import StreamTarget

BURST_GAP_SECONDS = 10 * MINUTE
BURST_MIN_FAILURES = 3

_GAP_MICROS = BURST_GAP_SECONDS * MICROS_PER_SECOND


@dataclass(frozen=True)
class _FirstVersions:
    """The earliest captured version of each transaction.

    Rows are stored by ID to deduplicate replays, and by month to recompute aggregates.
    """

    name: str
    columns: str

    _BY_MONTH = Layout("txn_month", ("created_at",))

    def create(self, commit: Commit) -> None:
        schema = (
            "transaction_id bigint, lsn bigint, created_at timestamp, txn_month int"
        )
        self._by_id.create(commit, f"{schema}, {self.columns}")
        commit.create(self.name, f"{schema}, {self.columns}", self._BY_MONTH)

    def of_months(self, snapshot: Snapshot, months: Collection[int]) -> DataFrame:
        return snapshot.read(self.name, snapshot.folders(self.name, months))

    def take_in(
        self, commit: Commit, versions_df: DataFrame
    ) -> tuple[DataFrame, list[Row]]:
        """Upsert versions and return the signed changes and a summary of each affected month.

        In each summary, ``lost`` is true if a row was retracted, and ``since`` and ``until`` are
        the minimum and maximum ``created_at`` of the changed rows, in epoch microseconds.
        """
        with_month_df = versions_df.withColumn("txn_month", utc_month("created_at"))
        changes_df = signed(
            self._by_id.upsert(commit, with_month_df, "lsn", lowest_wins=True)
        )
        month_stats = (
            changes_df.groupBy("txn_month")
            .agg(
                (F.min(SIGN) < 0).alias("lost"),
                unix_micros(F.min("created_at")).alias("since"),
                unix_micros(F.max("created_at")).alias("until"),
            )
            .collect()
        )
        to_rewrite = commit.folders(
            self.name, [row.txn_month for row in month_stats if row.lost]
        )
        unchanged_df = commit.read(self.name, to_rewrite).join(
            changes_df, "transaction_id", "anti"
        )
        inserted_df = changes_df.filter(col(SIGN) > 0).drop(SIGN)
        commit.replace(
            self.name, unchanged_df.unionByName(inserted_df), self._BY_MONTH, to_rewrite
        )
        return changes_df, month_stats

    @property
    def _by_id(self) -> RangeTable:
        return RangeTable(f"{self.name}_by_id", ("transaction_id",))


class HourlyVolume(StreamTarget):
    """Count, total and maximum amount per hour and type, using each transaction's first version."""

    _HOURS = "hourly_volume"
    _KEYS = ["txn_month", "hour_start", "txn_type"]
    _LAYOUT = Layout("txn_month", ("hour_start",))
    _COUNTED = _FirstVersions("first_versions", f"txn_type string, amount {MONEY}")

    def __init__(self, spark: SparkSession, location: str):
        self.store = Store(spark, location)
        with self.store.commit() as commit:
            schema = (
                "txn_month int, hour_start timestamp, txn_type string, transactions bigint, "
                f"total_amount {MONEY_TOTAL}, max_amount {MONEY}"
            )
            commit.create(self._HOURS, schema, self._LAYOUT)
            self._COUNTED.create(commit)

    def read(self) -> DataFrame:
        return self.store.read(self._HOURS).drop("txn_month")

    def apply(self, commit: Commit, batch_df: DataFrame) -> None:
        changes_df, month_stats = self._COUNTED.take_in(
            commit, clean_transactions(batch_df)
        )
        if not month_stats:
            return
        # A maximum cannot be retracted incrementally, so recompute months that have retractions.
        recompute_months = [row.txn_month for row in month_stats if row.lost]
        insert_only_months = [row.txn_month for row in month_stats if not row.lost]
        inserted_df = changes_df.filter(col("txn_month").isin(insert_only_months)).drop(
            SIGN
        )
        hourly_df = self._add(
            commit.read(self._HOURS, commit.folders(self._HOURS, insert_only_months)),
            inserted_df.unionByName(self._COUNTED.of_months(commit, recompute_months)),
        )
        to_rewrite = commit.folders(
            self._HOURS, [*insert_only_months, *recompute_months]
        )
        commit.replace(self._HOURS, hourly_df, self._LAYOUT, to_rewrite)

    def _add(self, hourly_df: DataFrame, txns_df: DataFrame) -> DataFrame:
        deltas_df = txns_df.withColumn(
            "hour_start", floor_timestamp("created_at", HOUR)
        ).select(
            *self._KEYS,
            lit(1).alias("transactions"),
            col("amount").alias("total_amount"),
            col("amount").alias("max_amount"),
        )
        return (
            hourly_df.unionByName(deltas_df)
            .groupBy(*self._KEYS)
            .agg(
                F.sum("transactions").alias("transactions"),
                total("total_amount").alias("total_amount"),
                F.max("max_amount").alias("max_amount"),
            )
        )


class FailureAlerts(StreamTarget):
    """Bursts of failed transactions per account, including bursts that may still be open."""

    _ALERTS = "failure_bursts"
    _LAYOUT = Layout("first_month", ("account_id", "first_at"))
    _FAILURES = _FirstVersions("failures", f"account_id bigint, amount {MONEY}")
    _LONGEST = "longest_burst_micros"

    def __init__(self, spark: SparkSession, location: str):
        self.store = Store(spark, location)
        with self.store.commit() as commit:
            schema = (
                "account_id bigint, first_at timestamp, last_at timestamp, failures bigint, "
                f"failed_value {MONEY_TOTAL}, first_month int"
            )
            commit.create(self._ALERTS, schema, self._LAYOUT)
            self._FAILURES.create(commit)

    def read(self) -> DataFrame:
        return self.store.read(self._ALERTS).drop("first_month")

    def apply(self, commit: Commit, batch_df: DataFrame) -> None:
        """Recompute the bursts within one session gap of an inserted or retracted failure.

        An affected burst consists of new failures and adjacent existing bursts, so it extends at
        most one gap plus the longest known burst duration from a change. Only that range is read.
        """
        failed_df = clean_transactions(batch_df).filter(is_failed())
        changes_df, month_stats = self._FAILURES.take_in(commit, failed_df)
        if not month_stats:
            return
        max_duration = commit.note(
            self._LONGEST, (BURST_MIN_FAILURES - 2) * _GAP_MICROS
        )
        margin_micros = max_duration + _GAP_MICROS
        periods = [
            (row.since - margin_micros, row.until + margin_micros)
            for row in month_stats
        ]
        affected_months = {
            month for period in periods for month in months_in_range(*period)
        }
        failures_df = self._FAILURES.of_months(commit, affected_months).filter(
            _in_periods(periods)
        )

        spans_df = changes_df.groupBy(
            col("account_id").alias("changed_account"), "txn_month"
        ).agg(
            (unix_micros(F.min("created_at")) - _GAP_MICROS).alias("since"),
            (unix_micros(F.max("created_at")) + _GAP_MICROS).alias("until"),
        )
        overlaps = expr("""account_id = changed_account
            AND unix_micros(first_at) <= until AND unix_micros(last_at) >= since""")
        bursts_df = bursts(
            bucket_failures(failures_df.join(changes_df, "account_id", "semi"))
        )
        new_df = bursts_df.join(spans_df, overlaps, "semi").withColumn(
            "first_month", utc_month("first_at")
        )
        new_df = materialize(new_df, "bursts")
        (duration,) = new_df.agg(
            F.max(unix_micros("last_at") - unix_micros("first_at"))
        ).first()
        commit.set_note(self._LONGEST, max(max_duration, duration or 0))

        to_rewrite = commit.folders(self._ALERTS, affected_months)
        unchanged_df = commit.read(self._ALERTS, to_rewrite).join(
            spans_df, overlaps, "anti"
        )
        commit.replace(
            self._ALERTS, unchanged_df.unionByName(new_df), self._LAYOUT, to_rewrite
        )


def _in_periods(periods: list[tuple[int, int]]) -> Column:
    bounds = (
        [timestamp_micros(lit(micros)) for micros in period] for period in periods
    )
    return reduce(or_, (col("created_at").between(*pair) for pair in bounds))


def bucket_failures(failures_df: DataFrame) -> DataFrame:
    """Pre-aggregate failures by account and ten-minute bucket.

    Failures in one bucket always belong to the same burst. An account's bucket count is bounded by
    the time range rather than its failure count, which protects the window in ``bursts`` from skew.
    """
    return failures_df.groupBy(
        "account_id", floor_timestamp("created_at", BURST_GAP_SECONDS)
    ).agg(
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        count("*").alias("failures"),
        F.sum("amount").alias("failed_value"),
    )


def bursts(buckets_df: DataFrame) -> DataFrame:
    """Sessionize buckets into bursts of failures at most ten minutes apart.

    Only bursts with at least ``BURST_MIN_FAILURES`` failures are returned.
    """
    account_window = Window.partitionBy("account_id").orderBy("first_at")
    gap_micros = unix_micros("first_at") - unix_micros(
        lag("last_at").over(account_window)
    )
    return (
        buckets_df.withColumn("after_pause", gap_micros > _GAP_MICROS)
        .withColumn("burst", count_if("after_pause").over(account_window))
        .groupBy("account_id", "burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("failures").alias("failures"),
            total("failed_value").alias("failed_value"),
        )
        .filter(col("failures") >= BURST_MIN_FAILURES)
        .drop("burst")
    )
