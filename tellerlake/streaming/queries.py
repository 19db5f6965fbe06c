"""Run the streaming jobs on the tables in a data directory and return their output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tellerlake.operators.frames import ensure_parallelism, union_all
from tellerlake.plans.bank import Bank
from tellerlake.plans.ledger.settlement import DECISION_SUMMARY
from tellerlake.runtime import new_scratch_dir
from tellerlake.schemas import ACCOUNTS, ENTITIES, MESSAGE_ID, MONEY, Entity
from tellerlake.sources.landing import StreamLanding
from tellerlake.sources.tables import read_table, table_path
from tellerlake.streaming.activity import FailureAlerts, HourlyVolume
from tellerlake.streaming.dashboard import LiveCustomerSummary
from tellerlake.streaming.landing import await_all, start_landing
from tellerlake.streaming.payments import LiveBooks


def land_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every after-image by table and arrival date, and return the landed rows."""
    scratch_dir = new_scratch_dir(spark, "landing")
    source = table_path(data_dir, "change_messages")
    await_all(
        start_landing(
            spark, source, f"{scratch_dir}/landing", f"{scratch_dir}/progress"
        )
    )
    landing = StreamLanding(spark, f"{scratch_dir}/landing")

    def read_landed_rows(entity: Entity) -> DataFrame:
        money_col = (
            col(entity.money_column) if entity.money_column else lit(None).cast(MONEY)
        )
        return landing.read(entity).select(
            *MESSAGE_ID,
            lit(entity.name).alias("table_name"),
            col("date").alias("landing_date"),
            "id",
            money_col.alias("money"),
        )

    return union_all(map(read_landed_rows, ENTITIES))
