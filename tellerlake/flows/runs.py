"""Multi-stage pipelines. Each tracks its own progress, so an interrupted run is safe to retry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerlake.plans.ledger.postings import balance_roll_forward
from tellerlake.plans.loading.loader import LoadReport, OnFault, load
from tellerlake.plans.loading.warehouse import Warehouse
from tellerlake.plans.marts.publish import publish_tables
from tellerlake.schemas import ACCOUNTS, TRANSACTIONS
from tellerlake.sources.landing import LandingZone, StreamLanding
from tellerlake.sources.store import Store
from tellerlake.streaming.landing import await_all, start_landing


def load_and_publish(
    landing: LandingZone,
    warehouse: Warehouse,
    marts: Store,
    error_policy: OnFault = OnFault.SET_FILE_ASIDE,
) -> LoadReport:
    """Load pending files, then rebuild the marts unless a strict load failed."""
    report = load(landing, warehouse, error_policy)
    if report.failure is None:
        publish_tables(warehouse.bank(), marts)
    return report


def load_and_roll_forward(landing: LandingZone, warehouse: Warehouse) -> DataFrame:
    """Load pending account and transaction files and return the balance roll-forward report.

    If no files are pending, such as on a rerun, return the report for the most recent load.
    """
    load(landing, warehouse, entities=[ACCOUNTS, TRANSACTIONS])
    return balance_roll_forward(warehouse.bank(), since_load=warehouse.last_load_no)


def run_pipeline(spark: SparkSession, source: str, root: str) -> Store:
    """Land and load new CDC messages, publish the marts, and return the mart store.

    All output is written under ``root``, in ``landing``, ``dead_letters``, ``progress``,
    ``warehouse`` and ``marts``. Invalid rows are quarantined individually rather than by file,
    because which rows share a landing file depends on batch boundaries.
    """
    landing_path = f"{root}/landing"
    await_all(
        start_landing(
            spark, source, landing_path, f"{root}/progress", f"{root}/dead_letters"
        )
    )
    warehouse = Warehouse(spark, f"{root}/warehouse")
    marts = Store(spark, f"{root}/marts")
    load_and_publish(
        StreamLanding(spark, landing_path), warehouse, marts, OnFault.SET_ROWS_ASIDE
    )
    return marts
