"""Tests for physical plan properties that affect performance at scale."""

import re
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from tellerlake.catalog import QUERIES
from tests.support import at, get_query_plan, write_tables


@pytest.mark.parametrize(
    "name",
    [
        "int_layer",
        "int_layer_current",
        "customer_summary",
        "total_txn_value",
        "dashboard_cube",
        "balance_history",
        "transactions_with_balance",
        "orphan_rows",
        "customer_transfer_flows",
        "account_after_images",
        "fill_column_defaults",
        "verify_loaded_files",
    ],
)
def test_report_plans_avoid_forced_broadcasts_and_python_udfs(
    spark, sample_dir, nothing_is_small, name
):
    plan = get_query_plan(QUERIES[name](spark, sample_dir))
    assert not re.search("Broadcast|Cartesian|Python|InArrow|SinglePartition", plan)


@pytest.mark.parametrize("name", ["rebuild_current_customers", "offset_progress"])
def test_each_message_is_parsed_once(spark, sample_dir, name):
    assert get_query_plan(QUERIES[name](spark, sample_dir)).count("parseJson") == 1


def test_partial_deduplication_runs_before_shuffle(spark, sample_dir):
    plan = get_query_plan(QUERIES["total_txn_value_current"](spark, sample_dir))
    assert plan.count("row_number(), 1, Partial") == 2


def test_scans_prune_unused_columns(spark, sample_dir):
    plan = get_query_plan(QUERIES["dashboard_totals_current"](spark, sample_dir))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "id:bigint",
        "id:bigint,customer_id:bigint,lsn:bigint",
        "id:bigint,account_id:bigint,lsn:bigint",
    }


def test_month_filter_prunes_partitions(spark, sample_dir):
    plan = get_query_plan(
        QUERIES["load_transactions"](spark, sample_dir).filter("txn_month = 202411")
    )
    assert re.search(r"PartitionFilters: .*txn_month#\d+ = 202411", plan)


def test_skewed_account_join_is_distributed_across_tasks(
    spark, tmp_path, nothing_is_small
):
    lsns = range(4_000)
    data_dir = write_tables(
        tmp_path,
        bank_customers=[(1, "A", "B", "c", at(), 1)],
        bank_accounts=[(1, 1, "SAVINGS", Decimal(n), "USD", at(), n) for n in lsns],
        bank_transactions=[
            (n, 1, "FEE", Decimal(1), None, "FAILED", at(), n) for n in lsns
        ],
    )
    wide_df = QUERIES["int_layer"](spark, data_dir)
    partition_sizes = [
        size for _, size in wide_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 16_000_000 and max(partition_sizes) < 4_000_000

    plan = get_query_plan(wide_df.filter("account_id = 7"))
    assert re.search(
        r"bank_transactions.*\nPushedFilters: .*EqualTo\(account_id,7\)", plan
    )
