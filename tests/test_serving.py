"""Tests for reading published catalog models from a separate Spark session."""

import uuid
from decimal import Decimal

import pytest

from tellerlake.cli import main
from tellerlake.plans.loading.loader import load
from tellerlake.plans.loading.warehouse import Warehouse, append_rows
from tellerlake.plans.marts import sql
from tellerlake.plans.marts.publish import MARTS, VIEWS
from tellerlake.plans.marts.serving import ServedModels
from tellerlake.plans.marts.staging import staged_tables
from tellerlake.plans.quality.removal import Removal
from tellerlake.schemas import CUSTOMERS, TRANSACTIONS
from tellerlake.sources.landing import CatalogedLanding
from tellerlake.sources.store import Store
from tellerlake.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    at,
    create_dataframe,
    shuffled,
    stopping_before_commit,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def served() -> ServedModels:
    return ServedModels(f"test_{uuid.uuid4().hex}_")


def test_all_models_are_readable_from_new_session(
    spark, served, awkward_dir, tmp_path, small_tasks
):
    assert (
        main(["serve", awkward_dir, str(tmp_path / "it's marts"), served.prefix]) == 0
    )
    reader_session = spark.newSession()
    for name in (*VIEWS, *MARTS):
        table_type = reader_session.catalog.getTable(served.name_of(name)).tableType
        assert table_type == ("VIEW" if name in VIEWS else "EXTERNAL")
        model_df = reader_session.table(served.name_of(name))
        assert_matches_sql(model_df, getattr(sql, name.upper()), awkward_dir)


def test_views_update_on_warehouse_commit_and_marts_on_publish(spark, served, tmp_path):
    def append_customer_and_deposit(id):
        deposit = id, id, "DEPOSIT", Decimal(1), None, "COMPLETED", at(), 1
        with warehouse.store.commit() as commit:
            append_rows(
                commit,
                CUSTOMERS,
                create_dataframe(spark, "bank_customers", [(id, *"ABC", at(), 1)]),
            )
            append_rows(
                commit,
                TRANSACTIONS,
                create_dataframe(spark, "bank_transactions", [deposit]),
            )

    def publish():
        served.publish(
            spark, warehouse.store.folder.location, Store(spark, tmp_path / "marts")
        )

    def query_models():
        view_df, mart_df = map(
            spark.newSession().table, map(served.name_of, model_names)
        )
        return view_df.count(), collect_sorted_rows(mart_df)

    model_names = "stg_transactions", "total_customers"
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    publish()
    assert query_models() == (0, [(0,)])
    append_customer_and_deposit(1)
    with stopping_before_commit():
        append_customer_and_deposit(2)
    with stopping_before_commit():
        publish()
    assert query_models() == (1, [(0,)])
    publish()
    assert query_models() == (1, [(1,)])


def test_views_reflect_loads_and_deletions_on_imported_tables(
    spark, served, awkward_dir, tmp_path
):
    def assert_views_are_current():
        for name, staged_df in staged_tables(warehouse.bank()).items():
            assert collect_sorted_rows(
                reader_session.table(served.name_of(f"stg_{name}"))
            ) == collect_sorted_rows(staged_df)

    warehouse = Warehouse(spark, tmp_path / "warehouse")
    reader_session = spark.newSession()
    warehouse.adopt_data_folder(awkward_dir)
    served.publish(
        spark, warehouse.store.folder.location, Store(spark, tmp_path / "marts")
    )
    load(CatalogedLanding.read(spark, awkward_dir), warehouse)
    assert_views_are_current()
    requests_df = read_table(spark, awkward_dir, "deletion_requests")
    Removal.decide(warehouse.bank(), requests_df).apply_to(warehouse)
    assert_views_are_current()


def test_wide_view_shuffles_transactions_once(spark, served, tmp_path):
    deposits = [
        (n, 1, "DEPOSIT", Decimal(1), None, "COMPLETED", at(), n) for n in range(5_000)
    ]
    data_dir = write_tables(
        tmp_path / "in",
        bank_customers=[(1, "A", "B", "c", at(), 1)],
        bank_accounts=[(1, 1, "SAVINGS", Decimal(1), "USD", at(), 1)],
        bank_transactions=deposits + deposits[:10],
    )
    served.publish(spark, data_dir, Store(spark, tmp_path / "marts"))
    reader_session = spark.newSession()
    reader_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with shuffled(spark) as shuffle_metrics:
        assert reader_session.table(served.name_of("int_layer")).count() == len(
            deposits
        )
    assert shuffle_metrics["rows"] < 1.5 * len(deposits)
