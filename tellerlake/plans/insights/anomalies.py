"""Compute anomaly scores for transactions against each account's behavioral profile.

A profile covers an account's amounts, times of day and rate of one-off payments for a transaction
type. Baselines are leave-one-out, so an outlier cannot mask itself in its account's history. Short
histories are smoothed toward the peer group: accounts with the same account type and currency.
Each component score is a surprisal in nats, so the scores are additive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    expm1,
    floor,
    get,
    greatest,
    lit,
    log,
    log1p,
    when,
)

from tellerlake.functions.times import utc_hour_of_day
from tellerlake.operators.frames import named_struct
from tellerlake.operators.skew import salted_join
from tellerlake.plans.bank import Bank
from tellerlake.runtime import materialize

REVIEW_THRESHOLD = 7.0

_NUM_PERIODS = 6
_PEER_WEIGHT = 4.0
_MIN_VARIANCE = 0.05
_MIN_PROBABILITY = 1e-6
_PROFILE_KEY = ["account_id", "txn_type"]
_PEER_GROUP_KEY = ["account_type", "currency", "txn_type"]
_PERIOD_NAMES = [f"period_{period}" for period in range(_NUM_PERIODS)]


def score_transactions(
    bank: Bank, review_threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Return current transactions with three component scores, their sum and a ``review`` flag."""
    transactions = materialize(_flag_one_off_receivers(bank), "observations")
    with_profiles = salted_join(
        transactions, _build_profiles(bank, transactions), _PROFILE_KEY, distinct=True
    )

    def smoothed_mean(name: str, feature: Column) -> Column:
        leave_one_out_sum = col(f"own.{name}") - feature
        peer_prior = _PEER_WEIGHT * col(f"peer.{name}")
        return (leave_one_out_sum + peer_prior) / (col("own.seen") - 1 + _PEER_WEIGHT)

    baselines = {
        name: smoothed_mean(name, feature)
        for name, feature in _feature_columns().items()
    }
    return _with_scores(with_profiles.withColumns(baselines), review_threshold)


def _build_profiles(bank: Bank, transactions: DataFrame) -> DataFrame:
    """Compute feature sums (``own``) and peer means (``peer``) per account and transaction type."""
    features = _feature_columns()
    account_sums = named_struct(
        seen=count("*"), **{name: F.sum(feature) for name, feature in features.items()}
    )
    accounts = bank.current_accounts.select("account_id", "account_type", "currency")
    profiles = (
        transactions.groupBy(*_PROFILE_KEY)
        .agg(account_sums.alias("own"))
        .join(accounts, "account_id", "left")
        .fillna("", _PEER_GROUP_KEY)
    )
    profiles = materialize(profiles, "habits")
    peer_means = named_struct(
        **{name: F.sum(f"own.{name}") / F.sum("own.seen") for name in features}
    )
    return salted_join(
        profiles,
        profiles.groupBy(*_PEER_GROUP_KEY).agg(peer_means.alias("peer")),
        _PEER_GROUP_KEY,
    )


def _flag_one_off_receivers(bank: Bank) -> DataFrame:
    """Flag each transaction that is the only one from its account to its receiver."""
    transactions = bank.current_transactions
    one_offs = (
        transactions.filter(col("related_account_id").isNotNull())
        .groupBy("account_id", "related_account_id")
        .agg(
            F.min("transaction_id").alias("transaction_id"),
            count("*").alias("payments"),
        )
        .filter(col("payments") == 1)
        .select("transaction_id", "payments")
    )
    return transactions.join(one_offs, "transaction_id", "left").select(
        "transaction_id",
        "account_id",
        "txn_type",
        "amount",
        "related_account_id",
        "created_at",
        log1p(F.abs(col("amount").cast("double"))).alias("size"),
        floor(utc_hour_of_day("created_at") * _NUM_PERIODS / 24)
        .cast("int")
        .alias("period"),
        col("payments").isNotNull().alias("is_one_off"),
    )


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions that are summed to build an account's profile."""
    period_flags = {
        name: col("period") == period for period, name in enumerate(_PERIOD_NAMES)
    }
    flags = {"one_off": col("is_one_off"), **period_flags}
    return {
        "mean_size": col("size"),
        "mean_square": col("size") * col("size"),
        **{name: flag.cast("int") for name, flag in flags.items()},
    }


def _with_scores(transactions: DataFrame, review_threshold: float) -> DataFrame:
    """Score each row against its baselines, which are in columns named after the features."""

    def surprisal(probability: Column) -> Column:
        return log(1 / greatest(probability, lit(_MIN_PROBABILITY)))

    variance = greatest(col("mean_square") - col("mean_size") ** 2, lit(_MIN_VARIANCE))
    period_probs = array(*_PERIOD_NAMES)
    scores = {
        "amount": (col("size") - col("mean_size")) ** 2 / (2 * variance),
        "hour": surprisal(get(period_probs, "period") / array_max(period_probs)),
        "counterparty": when(col("is_one_off"), surprisal(col("one_off"))).otherwise(
            0.0
        ),
    }
    scored = transactions.select(
        "transaction_id",
        "account_id",
        "txn_type",
        "amount",
        "related_account_id",
        "created_at",
        F.round(expm1("mean_size"), 2).alias("usual_amount"),
        *(F.round(score, 4).alias(f"{name}_score") for name, score in scores.items()),
    )
    components = {name: col(f"{name}_score") for name in scores}
    total_score = F.round(sum(components.values()), 4)
    max_component = greatest(*components.values())
    reason = coalesce(
        *(
            when(component == max_component, name)
            for name, component in components.items()
        )
    )
    return scored.withColumns(
        {
            "score": total_score,
            "reason": reason,
            "review": total_score >= review_threshold,
        }
    )
