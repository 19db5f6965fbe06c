"""Publish the models: register the views and replace all marts in a single commit."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tellerlake.functions.basics import total
from tellerlake.operators.frames import union_all
from tellerlake.plans.bank import Bank
from tellerlake.plans.marts import current, dashboard
from tellerlake.plans.marts.all_versions import AllVersionMarts
from tellerlake.plans.marts.staging import staged_tables
from tellerlake.runtime import cached
from tellerlake.schemas import MONEY_TOTAL
from tellerlake.sources.store import Store

# Maps each published model to the column summed for its control total.
VIEWS = {
    "stg_customers": None,
    "stg_accounts": "balance",
    "stg_transactions": "amount",
    "int_layer": "amount",
}
MARTS = {
    "customer_summary": "total_txn_value",
    "largest_deposit": "total_deposits",
    "largest_withdrawal": "total_withdrawal",
    "largest_transfer": "total_transfers",
    "total_accounts": "total_accounts",
    "total_customers": "total_customer",
    "total_acct_balance": "total_balance_usd",
    "total_txn_value": "completed_txn_value",
    "txn_status": "completed_txn",
}
CURRENT_MARTS = {
    "customer_summary_current": current.customer_summary,
    "largest_totals_current": current.largest_totals,
    "largest_single_transactions": current.largest_single_transactions,
    "total_acct_balance_current": current.balance_totals,
    "total_txn_value_current": current.transaction_totals,
    "dashboard_totals_current": current.headline_counts,
    "dashboard_cube": dashboard.transaction_cube,
}


def publish(bank: Bank, store: Store) -> dict[str, DataFrame]:
    """Register the four temporary views and write the nine standard marts to the store.

    Returns all thirteen published models, keyed by name.
    """
    views = {f"stg_{name}": view for name, view in staged_tables(bank).items()}
    views["int_layer"] = AllVersionMarts(bank).int_layer()
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return {**views, **publish_tables(bank, store)}


def publish_tables(bank: Bank, store: Store) -> dict[str, DataFrame]:
    """Write only the nine standard marts. See ``serving`` for persistent views."""
    marts = AllVersionMarts(bank)
    tables = {name: getattr(marts, name)() for name in MARTS}
    shared_dfs = [
        marts.type_totals,
        marts.holdings,
        marts.activity,
        marts.holder_totals,
    ]
    return _replace_tables_atomically(
        store, tables, [*shared_dfs, tables["total_txn_value"]]
    )


def publish_current(bank: Bank, store: Store) -> dict[str, DataFrame]:
    """Write the current-state marts. They can share a store with the standard marts."""
    tables = {name: build(bank) for name, build in CURRENT_MARTS.items()}
    return _replace_tables_atomically(
        store, tables, [bank.current_customers, bank.current_accounts]
    )


def control_totals(models: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count and control total of each model returned by ``publish``."""
    views = (
        _summarize_model(models[name], name, "view", column)
        for name, column in VIEWS.items()
    )
    tables = (
        _summarize_model(models[name], name, "table", column)
        for name, column in MARTS.items()
    )
    return union_all([*views, *tables])


def _replace_tables_atomically(
    store: Store, tables: Mapping[str, DataFrame], shared_dfs: Sequence[DataFrame]
) -> dict[str, DataFrame]:
    """Replace all tables in one atomic commit, caching ``shared_dfs`` to avoid recomputation."""
    with cached(*shared_dfs), store.commit() as commit:
        return commit.replace_all(tables)


def _summarize_model(
    model: DataFrame, name: str, kind: str, column: str | None
) -> DataFrame:
    control_total = lit(None).cast(MONEY_TOTAL) if column is None else total(column)
    return model.agg(
        lit(name).alias("model"),
        lit(kind).alias("kind"),
        count("*").alias("row_count"),
        control_total.alias("control_total"),
    )
