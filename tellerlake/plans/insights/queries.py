"""Graph analytics, approximate aggregates and models over a data directory's ``bank_*`` tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tellerlake.functions.times import utc_date
from tellerlake.plans.bank import Bank
from tellerlake.plans.insights import anomalies, estimates, forecast, network, segments
from tellerlake.plans.insights.failures import FailureModel, labeled_debits
from tellerlake.runtime import materialize, new_scratch_dir
from tellerlake.sources.store import Store
from tellerlake.sources.tables import read_table


def customer_transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the amounts each customer sent, received and moved between their own accounts."""
    return network.customer_flows(Bank.read(spark, data_dir))


def transfer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the transfer graph, which can be settled independently."""
    return network.find_account_components(Bank.read(spark, data_dir))


def transfer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts by direct and indirect transfer inflows using weighted PageRank."""
    return network.compute_account_pagerank(Bank.read(spark, data_dir))


def trace_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts that funds from large deposits could have reached within four transfers."""
    return network.trace_large_deposits(Bank.read(spark, data_dir))


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly active accounts and distinct transactions, and cumulative accounts."""
    return estimates.active_accounts(read_table(spark, data_dir, "bank_transactions"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts per transaction type and status."""
    return estimates.amount_quantiles(Bank.read(spark, data_dir))


def approx_busy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent originating and receiving accounts (heavy hitters)."""
    return estimates.find_frequent_accounts(
        read_table(spark, data_dir, "bank_transactions")
    )


def predict_failed_transactions(
    spark: SparkSession, data_dir: str, score_from: date = date(2024, 9, 1)
) -> DataFrame:
    """Fit and save a failure model on debits before ``score_from``, then score the rest."""
    debits = materialize(labeled_debits(Bank.read(spark, data_dir)), "debits")
    is_training = utc_date("created_at") < score_from
    store = Store(spark, new_scratch_dir(spark, "failure-model"))
    FailureModel.fit(debits.filter(is_training)).save(store)
    scored = FailureModel.load(store).score(debits.filter(~is_training))
    return scored.select("transaction_id", "failed", "failure_probability")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by balance, transaction count and completed value."""
    return segments.segment(segments.customer_measures(Bank.read(spark, data_dir)))


def forecast_daily_volume(
    spark: SparkSession, data_dir: str, start: date = date(2024, 10, 4)
) -> DataFrame:
    """Forecast four weeks of daily counts per transaction type, alongside the actual counts."""
    return forecast.forecast(forecast.daily_counts(Bank.read(spark, data_dir)), start)


def unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score transactions for anomalies in amount, hour and counterparty, relative to the account."""
    return anomalies.score_transactions(Bank.read(spark, data_dir))
