"""Load and audit queries over the landing tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, when

from tellerlake.operators.frames import union_all
from tellerlake.plans.bank import Bank
from tellerlake.plans.loading import audits, compaction, files, mending
from tellerlake.plans.loading.loader import (
    FAILED,
    IGNORED,
    QUARANTINED_ROWS,
    OnFault,
    load,
)
from tellerlake.plans.loading.rules import (
    cast_and_validate,
    parse_value,
    quarantine_rows,
)
from tellerlake.plans.loading.warehouse import LEDGER, Warehouse
from tellerlake.runtime import new_scratch_dir
from tellerlake.schemas import (
    ACCOUNTS,
    CUSTOMERS,
    ENTITIES,
    LINEAGE_COLUMNS,
    TRANSACTIONS,
    Entity,
    FieldKind,
)
from tellerlake.sources.landing import CatalogedLanding
from tellerlake.sources.store import Layout, save_table
from tellerlake.sources.tables import read_table, table_path


def _read_listing_and_ledger(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "landing_objects"), read_table(
        spark, data_dir, LEDGER
    )


def _create_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse seeded with the data directory's ledger."""
    warehouse = Warehouse(spark, new_scratch_dir(spark, "warehouse"))
    warehouse.adopt(loaded_objects=table_path(data_dir, LEDGER))
    return warehouse


def _load_table(
    spark: SparkSession, data_dir: str, entity: Entity, *extra_columns: str
) -> DataFrame:
    warehouse = _create_warehouse(spark, data_dir)
    load(CatalogedLanding.read(spark, data_dir), warehouse, entities=[entity])
    return warehouse.table(entity.name).select(
        *LINEAGE_COLUMNS, *entity.columns, *extra_columns
    )


def load_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one incremental load, rejecting invalid files, and return each object's outcome."""
    report = load(
        CatalogedLanding.read(spark, data_dir), _create_warehouse(spark, data_dir)
    )
    return report.files.select("object_key", "table_name", "outcome", "rows_loaded")


def load_until_first_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one fail-fast load, blocking all files after the first invalid one in key order."""
    report = load(
        CatalogedLanding.read(spark, data_dir),
        _create_warehouse(spark, data_dir),
        OnFault.STOP,
    )
    error = when(col("state") == FAILED, col("outcome"))
    return report.files.filter(col("state") != IGNORED).select(
        "object_key", "state", error.alias("error"), "rows_loaded"
    )


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the new customer files, and return the typed rows that were appended."""
    return _load_table(spark, data_dir, CUSTOMERS)


def load_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the new account files, and return the typed rows that were appended."""
    return _load_table(spark, data_dir, ACCOUNTS)


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the new transaction files, and return the typed rows with their partition month."""
    return _load_table(spark, data_dir, TRANSACTIONS, "txn_month")


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine all invalid landed rows, and return one row per validation error."""
    landed_tables = CatalogedLanding.read(spark, data_dir).tables
    invalid_df = union_all(
        quarantine_rows(cast_and_validate(landed_tables[e.name], e), e)
        for e in ENTITIES
    )
    saved_df = save_table(
        invalid_df, new_scratch_dir(spark, "quarantine"), QUARANTINED_ROWS, Layout()
    )
    return saved_df.select("table_name", *LINEAGE_COLUMNS, inline("faults"))


def repair_transaction_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save landed transactions with base64 amounts decoded, and report how each was parsed."""
    repaired_df = mending.repair_amounts(
        read_table(spark, data_dir, "landed_transactions")
    )
    saved_df = save_table(
        repaired_df, new_scratch_dir(spark, "repaired"), TRANSACTIONS.name
    )
    amount = parse_value("amount", FieldKind.MONEY)
    return saved_df.select(
        *LINEAGE_COLUMNS, amount.alias("amount"), "method", "ambiguous"
    )


def repair_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, decode base64 amounts and reload; report on files first rejected for invalid rows."""
    landing = CatalogedLanding.read(spark, data_dir)
    warehouse = _create_warehouse(spark, data_dir)
    rejected_files = load(landing, warehouse).files.filter(col("outcome") == "bad_rows")
    reload_outcomes = load(mending.with_repaired_money(landing), warehouse).files
    initial_counts = rejected_files.select(
        "object_key", col("bad_rows").alias("bad_rows_before")
    )
    return initial_counts.join(reload_outcomes, "object_key").select(
        "object_key",
        "table_name",
        "bad_rows_before",
        "bad_rows",
        "outcome",
        "rows_loaded",
    )


def fill_column_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed rows with declared defaults for columns missing from their source file."""
    landing = CatalogedLanding.read(spark, data_dir)
    filled_df = union_all(
        mending.fill_defaults(
            landing.tables[entity.name], entity, landing.listing
        ).withColumn("table_name", lit(entity.name))
        for entity in ENTITIES
    )
    return filled_df.select(
        "table_name", *LINEAGE_COLUMNS, *mending.column_defaults(), "defaults_used"
    )


def discover_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List data files whose ``(object_key, etag)`` is not in the ledger, without reading them."""
    return files.find_new_files(*_read_listing_and_ledger(spark, data_dir))


def landing_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each data file's columns against its table's schema, and report its row count."""
    landing = CatalogedLanding.read(spark, data_dir)
    return files.check_file_schemas(landing.listing, landing.tables)


def load_ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each recorded file's load count and whether it is current, rewritten or gone."""
    return files.audit_ledger(*_read_listing_and_ledger(spark, data_dir))


def load_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pending files, pending bytes and maximum load delay by table and date."""
    return files.summarize_backlog(*_read_listing_and_ledger(spark, data_dir))


def verify_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that rows from files recorded as loaded exist in the warehouse."""
    landed_tables = CatalogedLanding.read(spark, data_dir).tables
    ledger = read_table(spark, data_dir, LEDGER)
    return audits.verify_loaded(landed_tables, ledger, Bank.read(spark, data_dir))


def profile_landed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, blank and distinct counts and the maximum length of each landed column."""
    return audits.profile_columns(CatalogedLanding.read(spark, data_dir).tables)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's rows in the stream, landing and warehouse layers."""
    messages = read_table(spark, data_dir, "change_messages")
    landed_tables = CatalogedLanding.read(spark, data_dir).tables
    return audits.layer_counts(messages, landed_tables, Bank.read(spark, data_dir))


def compact_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small landing files by table and date, and return statistics for each group."""
    target = new_scratch_dir(spark, "compacted-landing")
    return compaction.compact_landing(
        CatalogedLanding.read(spark, data_dir).tables, target
    )


def compact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate replayed transactions into sorted monthly partitions, and report on each."""
    target = new_scratch_dir(spark, "compacted-warehouse")
    return compaction.compact_transactions(
        read_table(spark, data_dir, "bank_transactions"), target
    )
