"""Mart filters and a precomputed transaction cube for the dashboard."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, explode, lit

from tellerlake.functions.basics import true_condition_names, total
from tellerlake.functions.times import utc_month
from tellerlake.plans.bank import Bank, is_completed, is_failed

_DIMENSIONS = ["account_type", "txn_type", "txn_month"]


@dataclass(frozen=True)
class ReportFilter:
    """Case-sensitive equality filters on mart columns. An unset filter matches every row."""

    account_type: str | None = None
    customer_name: str | None = None

    def matches(self) -> Column:
        condition = lit(True)
        for column, value in asdict(self).items():
            if value is not None:
                condition &= col(column) == value
        return condition


def filter_report(report: DataFrame, filters: Mapping[str, ReportFilter]) -> DataFrame:
    """Return each filter's matching rows in a single pass, with its name in ``selection``."""
    conditions = {
        name: report_filter.matches() for name, report_filter in filters.items()
    }
    any_match = lit(False)
    for condition in conditions.values():
        any_match |= condition
    return report.filter(any_match).select(
        explode(true_condition_names(conditions)).alias("selection"), *report.columns
    )


def transaction_cube(bank: Bank) -> DataFrame:
    """Aggregate transactions for every combination of account type, transaction type and month.

    A null dimension marks a subtotal over all its values. Rows are pre-aggregated by customer
    and dimensions because the cube expands each row into eight grouping sets.
    """
    per_account = bank.current_transactions.groupBy(
        "account_id", "txn_type", utc_month("created_at").alias("txn_month")
    ).agg(
        count("*").alias("transactions"),
        count_if(is_failed()).alias("failed_txn"),
        total("amount", is_completed()).alias("completed_value"),
    )
    aggs = [
        F.sum("transactions").alias("transactions"),
        F.sum("failed_txn").alias("failed_txn"),
        total("completed_value").alias("completed_value"),
    ]
    return (
        per_account.join(bank.current_accounts, "account_id")
        .groupBy("customer_id", *_DIMENSIONS)
        .agg(*aggs)
        .cube(*_DIMENSIONS)
        .agg(*aggs, count_distinct("customer_id").alias("customers"))
    )
