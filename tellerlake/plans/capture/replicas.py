"""Current-state replicas of source tables, maintained from CDC events, including deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from tellerlake.functions.times import utc_month
from tellerlake.operators.frames import (
    distinct_values,
    latest_per_key,
    named_struct,
    union_all,
)
from tellerlake.plans.bank import current_rows
from tellerlake.plans.capture.envelopes import extract_row_changes
from tellerlake.runtime import cached, temporary_scratch
from tellerlake.schemas import TRANSACTIONS, Entity
from tellerlake.sources.ranges import RangeTable, near_ids_of, signed
from tellerlake.sources.store import Commit, Layout, Snapshot, Store

POSITION_TYPE = (
    "struct<lsn: bigint, msg_offset: bigint, partition_no: int, topic: string>"
)
_MAX_OFFSET = 2**63 - 1


def rebuild_current_state(messages: DataFrame, entity: Entity) -> DataFrame:
    """Rebuild a table's current state using only its change log."""
    return _exclude_deleted(
        latest_per_key(extract_row_changes(messages, entity), by="position"), entity
    )


class Replica:
    """A persisted replica of any entity. A merge rewrites only the affected id ranges.

    Deletes are kept as tombstones so that a late-arriving older change cannot restore the row.
    """

    def __init__(self, spark: SparkSession, location: str, entity: Entity):
        self.store = Store(spark, location)
        self.entity = entity
        self._rows = RangeTable(entity.name, ("id",))
        with self.store.commit() as commit:
            metadata_schema = f"lsn bigint, deleted boolean, position {POSITION_TYPE}"
            self._rows.create(commit, f"{entity.typed_schema}, {metadata_schema}")

    def read(self) -> DataFrame:
        return _exclude_deleted(self._rows.read(self.store), self.entity)

    def near(self, snapshot: Snapshot, ids: DataFrame) -> DataFrame:
        """Return the current rows whose ``id`` is in ``ids``. Other rows may be included."""
        return _exclude_deleted(self._rows.named(snapshot, ids), self.entity)

    def seed(self, versions: DataFrame) -> None:
        """Seed the replica with the current rows of a warehouse table."""
        with temporary_scratch(self.store.spark), self.store.commit() as commit:
            self.seed_into(commit, versions)

    def seed_into(self, commit: Commit, versions: DataFrame) -> DataFrame:
        rows = _with_log_position(versions, self.entity).withColumn(
            "deleted", lit(False)
        )
        return self._offer(commit, rows)

    def merge(self, messages: DataFrame) -> None:
        with temporary_scratch(self.store.spark), self.store.commit() as commit:
            self.merge_into(commit, messages)

    def merge_into(self, commit: Commit, messages: DataFrame) -> DataFrame:
        """Merge within an existing commit and return added and removed rows as a signed delta."""
        return self._offer(commit, extract_row_changes(messages, self.entity))

    def _offer(self, commit: Commit, rows: DataFrame) -> DataFrame:
        return signed(self._rows.upsert(commit, rows, "position")).filter(
            ~col("deleted")
        )


class MonthlyTransactionReplica:
    """Current transactions, partitioned by month. A merge rewrites only the affected partitions.

    Delete events have no date, so partitions are located by scanning only ids and log positions.
    """

    _ROWS = "transactions"
    _LAYOUT = Layout("txn_month", ("id",))
    _DELETED = RangeTable("deleted_transactions", ("id",))

    def __init__(self, spark: SparkSession, location: str):
        self.store = Store(spark, location)
        with self.store.commit() as commit:
            metadata_schema = f"lsn bigint, position {POSITION_TYPE}, txn_month int"
            commit.create(
                self._ROWS,
                f"{TRANSACTIONS.typed_schema}, {metadata_schema}",
                self._LAYOUT,
            )
            self._DELETED.create(commit, f"id bigint, position {POSITION_TYPE}")

    def read(self) -> DataFrame:
        return self.store.read(self._ROWS).drop("position")

    def seed(self, versions: DataFrame) -> None:
        """Seed the replica with a warehouse table's current rows, unless it already has data."""
        with self.store.commit() as commit:
            if not (
                self.store.folders(self._ROWS) or self.store.folders(self._DELETED.name)
            ):
                rows = _with_txn_month(_with_log_position(versions, TRANSACTIONS))
                commit.append(self._ROWS, rows, self._LAYOUT)

    def merge(self, messages: DataFrame) -> list[int | None]:
        """Apply a batch of change messages, and return the months that were rewritten."""
        changes = _with_txn_month(
            latest_per_key(extract_row_changes(messages, TRANSACTIONS), by="position")
        )
        with self.store.commit() as commit, cached(changes):
            newer_changes = self._newer_than_stored(changes)
            with cached(newer_changes):
                months = self._months_affected(newer_changes)
                self._DELETED.append(
                    commit, newer_changes.filter("deleted").select("id", "position")
                )
                if months:
                    folders = self.store.folders(self._ROWS, months)
                    unchanged = self.store.read(self._ROWS, folders).join(
                        newer_changes, "id", "anti"
                    )
                    upserts = newer_changes.filter(~col("deleted")).select(
                        *unchanged.columns
                    )
                    merged = unchanged.unionByName(upserts)
                    commit.replace(self._ROWS, merged, self._LAYOUT, folders)
        return months

    def _newer_than_stored(self, changes: DataFrame) -> DataFrame:
        """Return changes newer than the stored state, with the replaced row's month in ``old``."""
        stored_rows = self.store.read(self._ROWS).select(
            "id", "position", struct("txn_month").alias("old")
        )
        candidates = [
            stored_rows.filter(near_ids_of(changes, "id")),
            self._DELETED.near(self.store, changes),
        ]
        matched = union_all(candidates).join(changes.select("id"), "id", "semi")
        latest_stored = latest_per_key(matched, by="position").withColumnRenamed(
            "position", "old_position"
        )
        return changes.join(latest_stored, "id", "left").filter(
            col("old_position").isNull() | (col("position") > col("old_position"))
        )

    @staticmethod
    def _months_affected(changes: DataFrame) -> list[int | None]:
        old_months = changes.filter(col("old").isNotNull()).select("old.txn_month")
        new_months = changes.filter(~col("deleted")).select("txn_month")
        return distinct_values(old_months.union(new_months), "txn_month")


def _with_log_position(versions: DataFrame, entity: Entity) -> DataFrame:
    """Return current warehouse rows, positioned to sort after every message with the same LSN."""
    position = named_struct(
        lsn=col("lsn"), msg_offset=_MAX_OFFSET, partition_no=0, topic=""
    )
    return current_rows(versions).select(
        *entity.columns, "lsn", position.alias("position")
    )


def _with_txn_month(transactions: DataFrame) -> DataFrame:
    return transactions.withColumn("txn_month", utc_month("created_at"))


def _exclude_deleted(changes: DataFrame, entity: Entity) -> DataFrame:
    return changes.filter(~col("deleted")).select(*entity.columns, "lsn")
