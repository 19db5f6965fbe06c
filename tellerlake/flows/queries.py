"""Named queries that run end-to-end pipelines on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerlake.flows.runs import load_and_publish, load_and_roll_forward, run_pipeline
from tellerlake.plans.loading.warehouse import Warehouse
from tellerlake.runtime import new_scratch_dir
from tellerlake.sources.landing import CatalogedLanding
from tellerlake.sources.store import Store
from tellerlake.sources.tables import table_path


def _create_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse initialized from the data directory's tables and ledger."""
    warehouse = Warehouse(spark, new_scratch_dir(spark, "warehouse"))
    warehouse.adopt_data_folder(data_dir)
    return warehouse


def load_and_refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending files on top of the existing warehouse data and rebuild the marts."""
    marts = Store(spark, new_scratch_dir(spark, "marts"))
    load_and_publish(
        CatalogedLanding.read(spark, data_dir),
        _create_warehouse(spark, data_dir),
        marts,
    )
    return marts.read("total_txn_value")


def load_and_roll_forward_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files without LSNs and reconcile each balance change against their postings."""
    return load_and_roll_forward(
        CatalogedLanding.read(spark, data_dir), _create_warehouse(spark, data_dir)
    )


def changes_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the CDC stream, load it into a new warehouse, and publish the marts."""
    marts = run_pipeline(
        spark, table_path(data_dir, "change_messages"), new_scratch_dir(spark, "lake")
    )
    return marts.read("total_txn_value")
