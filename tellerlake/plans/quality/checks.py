"""Declarative not-null and uniqueness checks."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    grouping,
    inline,
    lit,
    when,
)

from tellerlake.functions.basics import count_or_zero
from tellerlake.operators.frames import literal_frame, named_struct, union_all
from tellerlake.plans.bank import Bank
from tellerlake.plans.marts.staging import staged_tables

NOT_NULL, UNIQUE = "not_null", "unique"
PASS, FAIL, ERROR = "pass", "fail", "error"


@dataclass(frozen=True)
class Check:
    """A data quality check on a single column."""

    table_name: str
    column_name: str
    test: str

    def __post_init__(self) -> None:
        if self.test not in (NOT_NULL, UNIQUE):
            raise ValueError(
                f"Unknown test {self.test!r}; use {NOT_NULL!r} or {UNIQUE!r}"
            )


# The key columns that are declared to be both not null and unique.
SOURCE_CHECKS = [
    Check(table, column, test)
    for table, column in [
        ("customers", "customer_id"),
        ("accounts", "account_id"),
        ("accounts", "customer_id"),
        ("transactions", "transaction_id"),
        ("transactions", "account_id"),
    ]
    for test in (NOT_NULL, UNIQUE)
]


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return one row per check, with its ``status`` and number of ``failures``.

    ``failures`` counts null rows for ``not_null`` and distinct duplicated values for ``unique``.
    A check on a missing table or column gets status ``error``; the other checks still run.
    """
    if not checks:
        raise ValueError("No checks are declared")
    runnable = _runnable_checks(tables, checks)
    error_rows = [
        named_struct(**asdict(check), failures=lit(None).cast("bigint"))
        for check in checks
        if check not in runnable.get(check.table_name, [])
    ]
    results = [
        _count_failures(tables[name], table_checks)
        for name, table_checks in runnable.items()
    ]
    if error_rows:
        results.append(
            literal_frame(next(iter(tables.values())).sparkSession, error_rows)
        )
    status = (
        when(col("failures") == 0, PASS)
        .when(col("failures") > 0, FAIL)
        .otherwise(ERROR)
    )
    return union_all(results).select(
        "table_name", "column_name", "test", status.alias("status"), "failures"
    )


def check_layers(
    bank: Bank, checks: Sequence[Check] = tuple(SOURCE_CHECKS)
) -> DataFrame:
    """Run checks on the raw tables and staging views, tagging each result with its ``layer``."""
    layers = {"raw": bank.tables, "staged": staged_tables(bank)}
    return union_all(
        run_checks(tables, checks).select(lit(layer).alias("layer"), "*")
        for layer, tables in layers.items()
    )


def failing_values(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return each failing null or duplicate ``value``, cast to string, with its ``row_count``."""

    def find_failures(name: str, table_checks: list[Check]) -> DataFrame:
        failed = (
            when(_violates_check(check), named_struct(**asdict(check)))
            for check in table_checks
        )
        value = coalesce(
            *(col(check.column_name).cast("string") for check in table_checks)
        )
        return (
            _count_values(tables[name], table_checks)
            .withColumn("_check", coalesce(*failed))
            .dropna(subset=["_check"])
            .select("_check.*", value.alias("value"), col("_rows").alias("row_count"))
        )

    runnable = _runnable_checks(tables, checks)
    if not runnable:
        raise ValueError("No check names a column that exists")
    return union_all(find_failures(*item) for item in runnable.items())


def all_passed(results: Iterable[Mapping]) -> bool:
    """Return whether the collected results contain no failures or errors."""
    return all(result["status"] == PASS for result in results)


def _runnable_checks(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> dict[str, list[Check]]:
    """Return the checks whose table and column exist, grouped by table name."""
    by_table: dict[str, list[Check]] = {}
    for check in checks:
        if (
            check.table_name in tables
            and check.column_name in tables[check.table_name].columns
        ):
            by_table.setdefault(check.table_name, []).append(check)
    return by_table


def _count_values(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Compute value counts (``_rows``) for each checked column (``_column``) in a single scan."""
    columns = list(dict.fromkeys(check.column_name for check in checks))
    grouping_column = coalesce(*(when(grouping(name) == 0, name) for name in columns))
    return df.groupingSets([[name] for name in columns], *columns).agg(
        grouping_column.alias("_column"), count("*").alias("_rows")
    )


def _violates_check(check: Check) -> Column:
    """Return a predicate matching the ``_count_values`` rows that violate the check."""
    is_null = col(check.column_name).isNull()
    is_violation = is_null if check.test == NOT_NULL else ~is_null & (col("_rows") > 1)
    return (col("_column") == check.column_name) & is_violation


def _count_failures(df: DataFrame, checks: list[Check]) -> DataFrame:
    def sum_failures(check: Check) -> Column:
        weight = col("_rows") if check.test == NOT_NULL else lit(1)
        return count_or_zero(F.sum(when(_violates_check(check), weight)))

    results = array(
        *(
            named_struct(**asdict(check), failures=sum_failures(check))
            for check in checks
        )
    )
    return (
        _count_values(df, checks)
        .agg(results.alias("results"))
        .select(inline("results"))
    )
