"""Approximate dashboard metrics. Each task shuffles fixed-size sketches instead of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_sketch_estimate, hll_union_agg, inline

from tellerlake.functions import sketches
from tellerlake.functions.basics import from_cents, to_cents
from tellerlake.functions.times import utc_month
from tellerlake.plans.bank import Bank
from tellerlake.schemas import MONEY

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_ACCOUNT_ROLES = {"account_id": "origin", "related_account_id": "receiver"}


def active_accounts(transactions: DataFrame) -> DataFrame:
    """Estimate distinct accounts and transactions per month, and cumulative distinct accounts."""
    monthly_sketches = (
        transactions.groupBy(
            utc_month("created_at").alias("txn_month"), sketches.merge_salt()
        )
        .agg(
            count("*").alias("row_count"),
            sketches.distinct_sketch("account_id").alias("accounts"),
            sketches.distinct_sketch("id").alias("ids"),
        )
        .groupBy("txn_month")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_union_agg("accounts").alias("accounts"),
            hll_union_agg("ids").alias("ids"),
        )
    )
    # The unpartitioned window is safe: it holds one sketch per month, regardless of table size.
    cumulative_sketch = hll_union_agg("accounts").over(Window.orderBy("txn_month"))
    return monthly_sketches.select(
        "txn_month",
        "row_count",
        hll_sketch_estimate("accounts").alias("active_accounts"),
        hll_sketch_estimate("ids").alias("transactions"),
        hll_sketch_estimate(cumulative_sketch).alias("accounts_to_date"),
    )


def amount_quantiles(bank: Bank) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of current amounts, per type and status."""
    estimates = (
        from_cents(sketches.merged_quantile("cents", quantile)).cast(MONEY).alias(name)
        for name, quantile in _QUANTILES.items()
    )
    return (
        bank.current_transactions.groupBy("txn_type", "status", sketches.merge_salt())
        .agg(
            count("*").alias("n"),
            sketches.quantile_sketch(to_cents("amount")).alias("cents"),
        )
        .groupBy("txn_type", "status")
        .agg(F.sum("n").alias("transactions"), *estimates)
    )


def find_frequent_accounts(
    transactions: DataFrame, min_support: float = 0.01
) -> DataFrame:
    """Find accounts with at least a ``min_support`` fraction of stored rows, as origin or receiver.

    The threshold is 75% of ``min_support``, so that sketch error cannot cause false negatives.
    """
    threshold = 0.75 * min_support
    top_accounts = sketches.top_k_items("accounts", int(2 / threshold))
    return (
        transactions.withColumnsRenamed(_ACCOUNT_ROLES)
        .unpivot([], list(_ACCOUNT_ROLES.values()), "side", "account_id")
        .dropna()
        .groupBy("side", sketches.merge_salt())
        .agg(
            count("*").alias("n"),
            sketches.frequency_sketch("account_id").alias("accounts"),
        )
        .groupBy("side")
        .agg(top_accounts.alias("busiest"), F.sum("n").alias("side_rows"))
        .select(
            "side", inline("busiest").alias("account_id", "estimated_rows"), "side_rows"
        )
        .filter(col("estimated_rows") >= threshold * col("side_rows"))
    )
