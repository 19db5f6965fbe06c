"""Forecast daily transaction counts from the recent level, trend and weekly seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    lag,
    lit,
    median,
    try_divide,
    weekday,
    when,
)

from tellerlake.functions.times import utc_date
from tellerlake.operators.frames import union_all
from tellerlake.plans.bank import Bank
from tellerlake.schemas import TXN_TYPES

_LEVEL_WEEKS = 4
_GROWTH_WEEKS = 8


def daily_counts(bank: Bank) -> DataFrame:
    """Count current deposits, withdrawals and transfers per ``txn_date``, regardless of status."""
    return (
        bank.current_transactions.filter(col("txn_type").isin(*TXN_TYPES))
        .groupBy("txn_type", utc_date("created_at").alias("txn_date"))
        .agg(count("*").alias("actual"))
    )


def forecast(
    counts: DataFrame, start: date, horizon_days: int = 28, history_weeks: int = 26
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` count per type for each day from ``start``.

    The level is the daily mean of the last four weeks. The trend is based on the median eight-week
    difference, which is robust to outages and one-time level shifts. Day-of-week seasonality is
    estimated over the last ``history_weeks``, because four samples per weekday are too noisy.
    Counts before that window, or on or after ``start``, do not affect the forecast.
    """
    history_offset = -7 * history_weeks
    date_spine = counts.sparkSession.range(
        history_offset, horizon_days, numPartitions=1
    ).select(
        explode(lit(list(TXN_TYPES))).alias("txn_type"),
        date_add(lit(start), col("id").cast("int")).alias("txn_date"),
        lit(0).alias("actual"),
    )
    day_offset = datediff("txn_date", lit(start))
    actual = col("actual")
    type_window = Window.partitionBy("txn_type")
    lagged = lag(actual, 7 * _GROWTH_WEEKS).over(type_window.orderBy("txn_date"))
    filled_counts = (
        union_all(
            [
                counts.filter(day_offset.between(history_offset, horizon_days - 1)),
                date_spine,
            ]
        )
        .groupBy("txn_type", "txn_date")
        .agg(F.sum(actual).alias("actual"))
        .withColumn("change", when(day_offset < 0, actual - lagged))
    )

    def historical_mean(weeks: int, window: WindowSpec = type_window) -> Column:
        return avg(when(day_offset.between(-7 * weeks, -1), actual)).over(window)

    trend = median("change").over(type_window) / (7 * _GROWTH_WEEKS)
    days_since_level = day_offset + (7 * _LEVEL_WEEKS + 1) / 2
    level = historical_mean(_LEVEL_WEEKS) + trend * days_since_level
    weekday_window = Window.partitionBy("txn_type", weekday("txn_date"))
    seasonality = try_divide(
        historical_mean(history_weeks, weekday_window), historical_mean(history_weeks)
    )
    return filled_counts.select(
        "txn_type",
        "txn_date",
        "actual",
        greatest(level * seasonality, lit(0.0)).alias("forecast"),
    ).filter(day_offset >= 0)
