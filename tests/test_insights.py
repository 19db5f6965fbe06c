"""Validate approximate queries against exact results, and models against held-out data."""

import math
from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc

from tellerlake.catalog import QUERIES
from tellerlake.plans.bank import Bank
from tellerlake.plans.capture.queries import approx_capture_lag
from tellerlake.plans.capture.sql import PARSED_MESSAGES, json_integer
from tellerlake.plans.insights import forecast, queries
from tellerlake.plans.insights.segments import MEASURES, segment
from tellerlake.plans.sql import CURRENT_ROWS, utc_date, utc_month
from tests.support import at, connect, collect_sorted_rows, write_tables


@pytest.fixture(params=["larger_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_query(data_dir: str, sql: str) -> list[tuple]:
    return collect_sorted_rows(connect(data_dir).sql(sql).to_arrow_table())


def assert_near_quantile(estimate, values: list, quantile: float) -> None:
    values = sorted(values)
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    tolerance = 0.005 * len(values) + 1
    assert min_rank <= max_rank, "the estimate is not one of the values"
    assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance


def test_active_account_estimates_are_within_five_percent(spark, data_dir):
    sql = f"SELECT {utc_month('created_at')}, account_id, id FROM bank_transactions"
    rows = run_reference_query(data_dir, sql)
    result = collect_sorted_rows(queries.approx_active_accounts(spark, data_dir))
    assert [row[0] for row in result] == sorted({row[0] for row in rows})
    for month, row_count, *estimates in result:
        month_rows = [row for row in rows if row[0] == month]
        accounts_to_date = {
            account for row_month, account, _ in rows if row_month <= month
        }
        exact_counts = [
            len({row[1] for row in month_rows}),
            len({row[2] for row in month_rows}),
            len(accounts_to_date),
        ]
        assert row_count == len(month_rows)
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_amount_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = f"""WITH {CURRENT_ROWS}
        SELECT txn_type, status, list(amount) FROM transactions GROUP BY ALL"""
    result = collect_sorted_rows(queries.approx_amount_quantiles(spark, data_dir))
    for row, (*key, amounts) in zip(
        result, run_reference_query(data_dir, sql), strict=True
    ):
        assert row[:3] == (*key, len(amounts))
        for estimate, quantile in zip(row[3:], (0.5, 0.9, 0.99)):
            assert_near_quantile(estimate, amounts, quantile)


def test_capture_lag_quantiles(spark, data_dir):
    sql = f"""WITH {PARSED_MESSAGES}
        SELECT topic, {utc_date("received_at")}, list(epoch_us(received_at) // 1000 - committed)
        FROM (SELECT DISTINCT *, {json_integer("source.ts_ms")} AS committed FROM opened)
        WHERE committed IS NOT NULL GROUP BY ALL"""
    result = collect_sorted_rows(approx_capture_lag(spark, data_dir))
    for row, (*key, lags) in zip(
        result, run_reference_query(data_dir, sql), strict=True
    ):
        assert row[:4] == (*key, len(lags), max(lags))
        assert_near_quantile(row[4], lags, 0.5)
        assert_near_quantile(row[5], lags, 0.99)


def test_busy_accounts_have_no_false_negatives_or_false_positives(spark, data_dir):
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.approx_busy_accounts(spark, data_dir))
    }
    for side, column in [("origin", "account_id"), ("receiver", "related_account_id")]:
        sql = f"SELECT {column}, count(*) FROM bank_transactions WHERE {column} NOTNULL GROUP BY 1"
        exact_counts = dict(run_reference_query(data_dir, sql))
        total_rows = sum(exact_counts.values())
        for account, count in exact_counts.items():
            if (side, account) in heavy_hitters:
                assert count >= 0.005 * total_rows
                assert heavy_hitters.pop((side, account)) == (
                    pytest.approx(count, abs=total_rows / 200),
                    total_rows,
                )
            else:
                assert count < 0.01 * total_rows
    assert not heavy_hitters


def test_transfer_rank_covers_connected_accounts_and_sums_to_one(spark, sample_dir):
    scores = dict(collect_sorted_rows(queries.transfer_rank(spark, sample_dir)))
    assert set(scores) == {
        row[0]
        for row in collect_sorted_rows(queries.transfer_components(spark, sample_dir))
    }
    assert sum(scores.values()) == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize("unit", [1, 100, 1_000])
def test_failure_model_beats_base_rate_and_amount_baselines_at_any_currency_scale(
    spark, larger_dir, tmp_path, unit
):
    scaled_amount = (
        f"CAST(least(CAST(amount AS DECIMAL(30, 2)) * {unit}, 9e15) AS DECIMAL(18, 2))"
    )
    rescale_sql = f"SELECT * REPLACE ({scaled_amount} AS amount) FROM bank_transactions"
    data_dir = write_tables(tmp_path)
    connect(larger_dir).sql(rescale_sql).write_parquet(
        f"{data_dir}/bank_transactions.parquet"
    )
    sql = f"""WITH {CURRENT_ROWS}
        SELECT transaction_id, CAST(amount AS DOUBLE) AS amount, status = 'failed' AS truth,
            {utc_date("created_at")} >= '2024-09-01' AS later
        FROM transactions
        WHERE txn_type IN ('withdrawal', 'transfer') AND status IN ('completed', 'failed')"""
    debits = connect(data_dir).sql(sql).df()
    predictions = queries.predict_failed_transactions(spark, data_dir).toPandas()
    holdout = predictions.merge(debits[debits.later], how="outer", validate="1:1")
    assert holdout.failed.tolist() == holdout.truth.tolist()

    def log_loss(probability) -> float:
        return -np.log(np.where(holdout.failed, probability, 1 - probability)).mean()

    def roc_auc(score: pd.Series) -> float:
        positives = holdout.failed.sum()
        negatives = (~holdout.failed).sum()
        return (score.rank()[holdout.failed].mean() - (positives + 1) / 2) / negatives

    assert log_loss(holdout.failure_probability) < 0.85 * log_loss(
        debits[~debits.later].truth.mean()
    )
    assert roc_auc(holdout.failure_probability) > roc_auc(holdout.amount)


@pytest.mark.parametrize("history", [0, 1, 40])
def test_failure_model_does_not_leak_holdout_labels(spark, tmp_path, history):
    def make_debit(id, day, status):
        return id, id % 3, "WITHDRAWAL", Decimal(10 * id), None, status, at(days=day), 1

    def predict_probabilities(holdout_status):
        rows = [
            make_debit(id, 0, "FAILED" if id > 20 else "COMPLETED")
            for id in range(history)
        ]
        rows += [make_debit(id, 300, holdout_status) for id in range(50, 55)]
        data_dir = write_tables(tmp_path / holdout_status, bank_transactions=rows)
        return [
            row[2]
            for row in collect_sorted_rows(
                queries.predict_failed_transactions(spark, data_dir)
            )
        ]

    scores = predict_probabilities("FAILED")
    assert scores == pytest.approx(predict_probabilities("COMPLETED"))
    assert len(scores) == 5 and all(0 < score < 1 for score in scores)


def test_segments_are_compact_and_stable(spark, larger_dir):
    customers = queries.customer_segments(spark, larger_dir).toPandas()
    log_features = np.log1p(customers[MEASURES].astype(float).clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]

    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    squared_errors = squared_distances[
        np.arange(len(scaled_features)), customers.segment
    ]
    assert squared_errors.sum() <= (scaled_features.to_numpy() ** 2).sum() / 2


def test_segment_features_count_current_rows_once(spark, awkward_dir):
    sql = f"""WITH {CURRENT_ROWS}, owned AS (FROM transactions JOIN accounts USING (account_id))
        SELECT customer_id,
            (SELECT coalesce(sum(balance), 0) FROM accounts WHERE customer_id = c.customer_id),
            (SELECT count(*) FROM owned WHERE customer_id = c.customer_id),
            (SELECT coalesce(sum(amount), 0) FROM owned
                WHERE customer_id = c.customer_id AND status = 'completed')
        FROM customers c"""
    features_df = queries.customer_segments(spark, awkward_dir).drop("segment")
    assert collect_sorted_rows(features_df) == run_reference_query(awkward_dir, sql)


@pytest.mark.parametrize("kinds", [1, 2])
def test_customers_with_identical_features_share_a_segment(spark, kinds):
    features_df = spark.range(9).selectExpr(
        f"id % {kinds} AS balance", "3 AS transactions", "-1 AS completed_value"
    )
    assert len(set(collect_sorted_rows(segment(features_df)))) == kinds


def test_forecast_is_no_worse_than_weekday_mean_baseline(spark, larger_dir):
    start = date(2024, 10, 4)
    counts_df = forecast.daily_counts(Bank.read(spark, larger_dir))
    actual = {row[:2]: row[2] for row in collect_sorted_rows(counts_df)}
    result = collect_sorted_rows(queries.forecast_daily_volume(spark, larger_dir))
    assert len(result) == 84 and all(row[2] == actual.get(row[:2], 0) for row in result)

    def predict_baseline(txn_type, day):
        anchor_date = start + timedelta((day - start).days % 7)
        return (
            sum(
                actual.get((txn_type, anchor_date - timedelta(7 * n)), 0)
                for n in (1, 2, 3, 4)
            )
            / 4
        )

    total_abs_error = sum(abs(count - predicted) for *_, count, predicted in result)
    assert total_abs_error <= sum(
        abs(count - predict_baseline(*key)) for *key, count, _ in result
    )

    train_only_forecast = forecast.forecast(
        counts_df.where(col("txn_date") < start), start
    )
    assert [row[3] for row in collect_sorted_rows(train_only_forecast)] == [
        row[3] for row in result
    ]


def test_injected_anomalies_get_highest_scores(spark, tmp_path):
    rng = Random(8)

    def make_transfer(id, account, amount=None, hour=None, receiver=None):
        amount = amount or 10 ** (account % 3 + 1) * rng.uniform(0.8, 1.25)
        created_at = at(days=id % 200, hours=hour or 9 + 12 * (account % 2))
        decimal_amount = Decimal(f"{amount:.2f}")
        return (
            id,
            account,
            "TRANSFER",
            decimal_amount,
            receiver or account + 1,
            "COMPLETED",
            created_at,
            1,
        )

    normal_rows = [make_transfer(id, id % 10) for id in range(900)]
    # Each of these anomalies would be normal for some other account.
    anomalies = [
        make_transfer(-1, 0, amount=1_000),
        make_transfer(-2, 2, hour=21),
        make_transfer(-3, 4, receiver=9),
    ]
    accounts = [(id, 1, "CHECKING", Decimal(0), "USD", at(), 1) for id in range(9)]
    data_dir = write_tables(
        tmp_path, bank_transactions=normal_rows + anomalies, bank_accounts=accounts
    )

    scored_rows = (
        queries.unusual_transactions(spark, data_dir).orderBy(desc("score")).collect()
    )
    assert len(scored_rows) == 903
    top_reasons = {row.transaction_id: row.reason for row in scored_rows[:3]}
    assert top_reasons == {-1: "amount", -2: "hour", -3: "counterparty"}
    assert scored_rows[0].review and not any(row.review for row in scored_rows[3:])


def test_every_edge_case_transaction_gets_one_finite_score(
    spark, awkward_dir, small_tasks
):
    result_df = queries.unusual_transactions(spark, awkward_dir)
    scored_rows = collect_sorted_rows(result_df.select("transaction_id", "score"))
    expected_ids = run_reference_query(
        awkward_dir, "SELECT DISTINCT id FROM bank_transactions"
    )
    assert [row[:1] for row in scored_rows] == expected_ids
    assert all(0 <= score < math.inf for _, score in scored_rows)


@pytest.mark.parametrize(
    "name",
    [
        "approx_active_accounts",
        "approx_amount_quantiles",
        "approx_busy_accounts",
        "approx_capture_lag",
        "customer_segments",
        "predict_failed_transactions",
        "transfer_rank",
        "unusual_transactions",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_forecast_is_zero_without_history(spark, empty_dir):
    rows = collect_sorted_rows(queries.forecast_daily_volume(spark, empty_dir))
    assert [row[2:] for row in rows] == [(0, 0.0)] * 84
