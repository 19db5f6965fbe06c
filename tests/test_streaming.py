"""Tests that streaming results are independent of arrival order, batch boundaries and restarts."""

import time

import pytest

from tellerlake.flows.runs import run_pipeline
from tellerlake.plans.loading.loader import QUARANTINED_ROWS
from tellerlake.plans.loading.warehouse import Warehouse
from tellerlake.schemas import ACCOUNTS
from tellerlake.sources.landing import StreamLanding
from tellerlake.sources.tables import read_table
from tellerlake.streaming import sql
from tellerlake.streaming.landing import await_all, start_landing
from tests.support import (
    make_account_row,
    add_stream_file,
    at,
    make_customer_row,
    envelope,
    make_cdc_message,
    stopping_before_commit,
    make_transaction_row,
    collect_sorted_rows,
)


def test_landing_resumes_from_checkpoint_and_skips_empty_batches(spark, tmp_path):
    def ingest_messages(*messages):
        source = add_stream_file(tmp_path / "in", "change_messages", messages)
        await_all(
            start_landing(spark, source, f"{tmp_path}/out", f"{tmp_path}/progress")
        )
        files = tmp_path.glob("out/*/*/*.parquet")
        return sorted(str(file.parent.relative_to(tmp_path)) for file in files)

    insert_message = make_cdc_message(
        "accounts", 0, envelope("c", 1, make_account_row(1)), at(hours=23.9)
    )
    update_message = make_cdc_message(
        "accounts", 2, envelope("u", 3, make_account_row(2)), at(hours=24)
    )
    assert ingest_messages(insert_message, insert_message) == [
        "out/accounts/date=2024-01-01"
    ]
    assert (
        len(
            ingest_messages(
                make_cdc_message("accounts", 1, envelope("d", 2, {"id": 1}))
            )
        )
        == 1
    )
    assert ingest_messages(update_message)[1:] == ["out/accounts/date=2024-01-02"]

    landed_df = StreamLanding(spark, f"{tmp_path}/out").read(ACCOUNTS)
    assert collect_sorted_rows(landed_df.select(*ACCOUNTS.columns)) == [
        (account_id, 1, "CHECKING", 10, "USD", at()) for account_id in (1, 1, 2)
    ]


def test_landing_skips_older_files_so_they_can_expire(spark, tmp_path, monkeypatch):
    def ingest_account(index):
        messages = [
            make_cdc_message(
                "accounts",
                index,
                envelope("c", index, make_account_row(index)),
                at(days=index),
            )
        ]
        source = add_stream_file(tmp_path / "in", "change_messages", messages)
        await_all(
            start_landing(spark, source, f"{tmp_path}/out", f"{tmp_path}/progress")
        )

    monkeypatch.setattr("tellerlake.sources.landing._SLOT_SECONDS", 1)
    ingest_account(0)
    time.sleep(1)
    ingest_account(1)
    next(tmp_path.glob("out/accounts/date=2024-01-01/*.parquet")).unlink()
    landing = StreamLanding(spark, f"{tmp_path}/out")
    assert collect_sorted_rows(
        landing.rows(ACCOUNTS, landing.objects()).select("id")
    ) == [(1,)]


def test_pipeline_resumes_after_failure_at_any_stage(spark, tmp_path):
    def publish_changes(*changes):
        messages = [
            make_cdc_message(table, lsn, envelope("c", lsn, row))
            for lsn, table, row in changes
        ]
        return add_stream_file(tmp_path / "in", "change_messages", messages)

    root = f"{tmp_path}/lake"
    source = publish_changes(
        (1, "customers", make_customer_row(1)),
        (2, "accounts", make_account_row(1)),
        (3, "transactions", make_transaction_row(1)),
        (4, "transactions", make_transaction_row(2, amount=0)),
    )
    for stage in ("warehouse", "marts"):
        with stopping_before_commit(f"{root}/{stage}"):
            run_pipeline(spark, source, root)
    (
        tmp_path / "lake/landing/accounts/date=2024-01-01/left-by-a-lost-task.parquet"
    ).write_text("x")
    publish_changes((5, "transactions", make_transaction_row(3, amount=2)))

    marts = run_pipeline(spark, source, root)
    assert collect_sorted_rows(marts.read("total_txn_value")) == [
        ("deposit", 2, 0, 7, 0)
    ]
    warehouse = Warehouse(spark, f"{root}/warehouse")
    assert collect_sorted_rows(warehouse.table("transactions").select("id", "lsn")) == [
        (1, 3),
        (3, 5),
    ]
    assert warehouse.table(QUARANTINED_ROWS).count() == 1
    assert warehouse.store.note("last_load")["refused"] == 0
