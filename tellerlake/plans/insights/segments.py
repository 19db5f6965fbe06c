"""Cluster customers by balance and activity with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, greatest, lit, log1p, stddev_pop, struct

from tellerlake.functions.basics import count_or_zero, money_or_zero
from tellerlake.plans.bank import Bank
from tellerlake.plans.marts.measures import account_activity
from tellerlake.runtime import materialize

MEASURES = ["balance", "transactions", "completed_value"]
_K_MEANS_SETTINGS = {"seed": 11, "initSteps": 4, "maxIter": 50, "tol": 0.01}


def customer_measures(bank: Bank) -> DataFrame:
    """Return each customer's total balance, transaction count and completed value."""
    customer_totals = (
        bank.current_accounts.join(
            account_activity(bank.current_transactions), "account_id", "left"
        )
        .groupBy("customer_id")
        .agg(
            F.sum("balance").alias("balance"),
            F.sum("transactions").alias("transactions"),
            F.sum("total_txn_value").alias("completed_value"),
        )
    )
    return bank.customer_ids.join(customer_totals, "customer_id", "left").select(
        "customer_id",
        money_or_zero("balance").alias("balance"),
        count_or_zero("transactions").alias("transactions"),
        money_or_zero("completed_value").alias("completed_value"),
    )


def segment(measures: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add each customer's ``segment``, numbered from 0.

    The measures are heavy-tailed, so they are log-transformed and standardized before clustering.
    """
    measures = materialize(measures, "customer-measures")
    log_cols = [
        log1p(greatest(F.col(name).cast("double"), lit(0.0))) for name in MEASURES
    ]
    moments = measures.agg(
        *(struct(avg(col), stddev_pop(col)) for col in log_cols)
    ).first()
    scaled_cols = [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(log_cols, moments)
        if stddev
    ]
    if not scaled_cols:
        return measures.withColumn("segment", lit(0))
    features_df = measures.withColumn("features", array_to_vector(array(*scaled_cols)))
    k_means = KMeans(k=num_segments, predictionCol="segment", **_K_MEANS_SETTINGS)
    return k_means.fit(features_df).transform(features_df).drop("features")
