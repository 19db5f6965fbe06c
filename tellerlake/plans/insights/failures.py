"""Predict the probability that a withdrawal or transfer fails due to insufficient funds.

A logistic regression models the effect of amount and type. A per-account offset then corrects for
the account's residual failure rate, and is shrunk toward 0 for accounts with little history.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    percentile,
)

from tellerlake.operators.skew import salted_join
from tellerlake.plans.bank import Bank, is_failed
from tellerlake.runtime import materialize
from tellerlake.schemas import COMPLETED, FAILED, TRANSFER, WITHDRAWAL
from tellerlake.sources.store import Store

# Log-odds are piecewise linear in log amount, with knots at these quantiles of the training data.
_KNOT_QUANTILES = [0.25, 0.5, 0.75, 0.95]
_AMOUNT_DECIMALS = 2
_REGULARIZATION = 0.001
_OFFSET_PRECISION = 2.0
# Lower bound on the probability of either outcome, even for extreme amounts.
_MIN_PROBABILITY = 0.001


def is_debit() -> Column:
    return col("txn_type").isin(WITHDRAWAL, TRANSFER)


def labeled_debits(bank: Bank) -> DataFrame:
    """Return current completed or failed withdrawals and transfers, with a ``failed`` label."""
    return (
        bank.current_transactions.filter(is_debit())
        .filter(col("status").isin(COMPLETED, FAILED))
        .withColumn("failed", is_failed())
        .select(
            "transaction_id", "account_id", "txn_type", "amount", "created_at", "failed"
        )
    )


@dataclass(frozen=True)
class PiecewiseRegression:
    """A logistic regression that is piecewise linear in log amount.

    ``weights`` holds the slopes below, between and above the ``knots``, followed by the
    coefficient of the transfer indicator.
    """

    intercept: float
    knots: list[float]
    weights: list[float]

    @classmethod
    def fit(cls, training_df: DataFrame) -> PiecewiseRegression:
        """Fit on bins weighted by row count. Finely binning the amounts bounds the input size."""
        bins = training_df.groupBy(
            F.round(_log_amount(), _AMOUNT_DECIMALS).alias("size"),
            "txn_type",
            col("failed").cast("double").alias("label"),
        ).count()
        bins = materialize(bins, "debit-cells")
        num_failed, num_debits, quantiles = bins.agg(
            F.sum(col("label") * col("count")),
            F.sum("count"),
            percentile("size", _KNOT_QUANTILES, col("count")),
        ).first()
        if not num_failed or num_failed == num_debits:
            num_failed = num_failed or 0
            num_debits = num_debits or 0
            return cls(
                math.log((num_failed + 1) / (num_debits - num_failed + 1)), [], []
            )
        knots = sorted(set(quantiles))
        features = array_to_vector(array(*_features(col("size"), knots)))
        regression = LogisticRegression(
            weightCol="count", regParam=_REGULARIZATION, tol=1e-5
        )
        model = regression.fit(bins.withColumn("features", features))
        return cls(float(model.intercept), knots, model.coefficients.toArray().tolist())

    def log_odds(self) -> Column:
        terms = zip(self.weights, _features(_log_amount(), self.knots))
        return sum((weight * feature for weight, feature in terms), lit(self.intercept))


@dataclass(frozen=True)
class FailureModel:
    """A fitted regression and a DataFrame of log-odds offsets as ``(account_id, offset)``."""

    regression: PiecewiseRegression
    offsets: DataFrame

    @classmethod
    def fit(cls, training_df: DataFrame) -> FailureModel:
        """Fit the model in two passes over the output of ``labeled_debits``."""
        regression = PiecewiseRegression.fit(training_df)
        predicted = _probability(regression.log_odds())
        residual_sum = F.sum(col("failed").cast("int") - predicted)
        precision = F.sum(predicted * (1 - predicted)) + _OFFSET_PRECISION
        offsets = training_df.groupBy("account_id").agg(
            (residual_sum / precision).alias("offset")
        )
        return cls(regression, offsets)

    @classmethod
    def load(cls, store: Store) -> FailureModel:
        offsets = store.read("account_offsets")
        return cls(PiecewiseRegression(**store.note("regression")), offsets)

    def save(self, store: Store) -> None:
        with store.commit() as commit:
            commit.set_note("regression", asdict(self.regression))
            commit.replace("account_offsets", self.offsets)

    def score(self, debits: DataFrame) -> DataFrame:
        """Add ``failure_probability`` using only each row's account, normalized type and amount."""
        log_odds = self.regression.log_odds() + coalesce("offset", lit(0.0))
        return (
            salted_join(debits, self.offsets, "account_id", "left")
            .withColumn("failure_probability", _probability(log_odds))
            .drop("offset")
        )


def _log_amount() -> Column:
    """Log-scale the amount in cents with asinh, which also handles zero and negative amounts."""
    return asinh(col("amount").cast("double") * 100)


def _features(log_amount: Column, knots: list[float]) -> list[Column]:
    """Return the log amount clipped to each knot interval, plus a transfer indicator.

    The first and last intervals are unbounded, so extreme amounts are not truncated.
    """
    spline_terms = (
        least(greatest(log_amount, lit(low)), lit(high))
        for low, high in pairwise([-math.inf, *knots, math.inf])
    )
    return [*spline_terms, (col("txn_type") == TRANSFER).cast("double")]


def _probability(log_odds: Column) -> Column:
    return _MIN_PROBABILITY + (1 - 2 * _MIN_PROBABILITY) / (1 + exp(-log_odds))
