"""The warehouse: three append-only tables of row versions, and the ledger of loaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit

from tellerlake.functions.times import utc_month
from tellerlake.operators.frames import union_all
from tellerlake.plans.bank import Bank
from tellerlake.schemas import (
    ARRIVAL_SCHEMA,
    ENTITIES,
    ENTITY_NAMES,
    LEDGER_SCHEMA,
    LINEAGE_SCHEMA,
    Entity,
)
from tellerlake.sources.store import Commit, Layout, Store
from tellerlake.sources.tables import table_path

LEDGER = "loaded_objects"
_LAST_LOAD_NO = "last_load_no"

LAYOUTS = {
    "customers": Layout(sort_by=("id",)),
    "accounts": Layout(sort_by=("customer_id", "id")),
    "transactions": Layout("txn_month", sort_by=("account_id", "created_at", "id")),
    LEDGER: Layout(sort_by=("object_key", "etag")),
}


class Warehouse:
    """Opens the warehouse tables at a location, creating any that do not exist.

    Every loaded row carries lineage metadata: its source file, row number, file modification time,
    load number, and log sequence number (LSN) if the file provided one.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.store = Store(spark, location)
        with self.store.commit() as commit:
            commit.create(LEDGER, LEDGER_SCHEMA, LAYOUTS[LEDGER])
            for entity in ENTITIES:
                layout = LAYOUTS[entity.name]
                partition_ddl = ", txn_month int" if layout.partition_by else ""
                metadata_ddl = f"lsn bigint, {LINEAGE_SCHEMA}, {ARRIVAL_SCHEMA}"
                commit.create(
                    entity.name,
                    f"{entity.typed_schema}, {metadata_ddl}{partition_ddl}",
                    layout,
                )

    @property
    def last_load_no(self) -> int:
        """The number of the latest load that added files, or 0 if there is none."""
        return self.store.note(_LAST_LOAD_NO, 0)

    def adopt(self, **paths: str) -> None:
        """Register existing Parquet tables as history for the named tables, without copying."""
        unknown_tables = sorted(set(paths) - set(LAYOUTS))
        if unknown_tables:
            raise ValueError(f"Not warehouse tables: {', '.join(unknown_tables)}")
        with self.store.commit() as commit:
            commit.set_note("adopted", {**commit.note("adopted", {}), **paths})

    def adopt_data_folder(self, data_dir: str) -> None:
        """Register a data directory's ``bank_*`` tables and ledger as historical data."""
        paths = {name: table_path(data_dir, f"bank_{name}") for name in ENTITY_NAMES}
        self.adopt(**paths, loaded_objects=table_path(data_dir, LEDGER))

    def table(self, name: str) -> DataFrame:
        loaded_df = self.store.read(name)
        path = self.store.note("adopted", {}).get(name)
        if path is None:
            return loaded_df
        historical_df = self.store.spark.read.schema(self.store.schema(name)).parquet(
            path
        )
        return loaded_df.unionByName(with_partition_column(historical_df, name))

    def bank(self) -> Bank:
        return Bank(*(self.table(name) for name in ENTITY_NAMES))


def open_bank(spark: SparkSession, location: str) -> Bank:
    """Read the bank from a warehouse, falling back to a data directory's ``bank_*`` tables."""
    if LEDGER in Store(spark, location).tables:
        return Warehouse(spark, location).bank()
    return Bank.read(spark, location)


def append_rows(commit: Commit, entity: Entity, rows: DataFrame) -> DataFrame:
    """Append typed rows to the entity's table, filling missing lineage columns with null."""
    batch_df = with_partition_column(rows, entity.name).withColumn(
        "load_no", lit(commit.version)
    )
    empty_df = commit.read(entity.name, folders=[])
    aligned_df = union_all([empty_df, batch_df]).select(*empty_df.columns)
    return commit.append(entity.name, aligned_df, LAYOUTS[entity.name])


def rewrite_table(commit: Commit, name: str, rows: DataFrame) -> None:
    """Overwrite the whole table, including historical data registered via ``Warehouse.adopt``."""
    commit.replace(name, rows, LAYOUTS[name])
    adopted = commit.note("adopted", {})
    commit.set_note(
        "adopted", {table: path for table, path in adopted.items() if table != name}
    )


def record_files(commit: Commit, files: DataFrame) -> None:
    entries = files.select("object_key", "etag", current_timestamp().alias("loaded_at"))
    commit.append(LEDGER, entries, LAYOUTS[LEDGER])
    commit.set_note(_LAST_LOAD_NO, commit.version)


def with_partition_column(rows: DataFrame, table_name: str) -> DataFrame:
    """Add the partition column (the UTC month of ``created_at``) if the table is partitioned."""
    partition_column = LAYOUTS[table_name].partition_by
    return (
        rows.withColumn(partition_column, utc_month("created_at"))
        if partition_column
        else rows
    )
