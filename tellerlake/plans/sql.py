"""DuckDB SQL fragments shared by each package's ``sql`` module.

Those modules contain reference queries written for clarity rather than scale. Tests compare
the Spark jobs' output against them; the jobs themselves never run them.
"""

from __future__ import annotations

from collections.abc import Iterable


def union(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(queries)


def label(text: str) -> str:
    return f"lower(trim({text}, ' '))"


def total(amount: str, condition: str = "true") -> str:
    return (
        f"CAST(coalesce(sum({amount}) FILTER (WHERE {condition}), 0) AS DECIMAL(38, 2))"
    )


def count(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def utc_date(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def utc_month(timestamp: str) -> str:
    return f"CAST(strftime({utc_date(timestamp)}, '%Y%m') AS INTEGER)"


def is_number(text: str) -> str:
    return rf"regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"


def number(text: str) -> str:
    return f"CASE WHEN {is_number(text)} THEN TRY_CAST(trim({text}, ' ') AS DECIMAL(35, 15)) END"


def truncate_to_bigint(value: str) -> str:
    return f"TRY_CAST(trunc({value}) AS BIGINT)"


def cents(value: str) -> str:
    """Return SQL that rounds a decimal to two places using half-even rounding."""
    is_tie_with_even_cent = f"abs({value}) % 0.02 = 0.005"
    rounded = f"CASE WHEN {is_tie_with_even_cent} THEN trunc({value}, 2) ELSE round({value}, 2) END"
    return f"TRY_CAST({rounded} AS DECIMAL(18, 2))"


def iso_instant(text: str) -> str:
    date_pattern = r"\d{4}-\d\d-\d\d"
    time_pattern = r"[T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?"
    return rf"""CASE
        WHEN regexp_full_match({text}, ' *{date_pattern}{time_pattern}(Z|[+-]\d\d(:?\d\d)?) *')
            THEN TRY_CAST(trim({text}) AS TIMESTAMPTZ)
        WHEN regexp_full_match({text}, ' *{date_pattern}({time_pattern})? *')
            THEN timezone('UTC', TRY_CAST(trim({text}) AS TIMESTAMP))
    END"""


def deduplicate_by_id(table: str, order_by: str = "lsn DESC") -> str:
    return f"(FROM {table} QUALIFY row_number() OVER (PARTITION BY id ORDER BY {order_by}) = 1)"


CLEAN_CUSTOMER = f"""id AS customer_id, trim(first_name, ' ') AS first_name,
    trim(last_name, ' ') AS last_name, {label("email")} AS email"""
CLEAN_ACCOUNT = f"""id AS account_id, customer_id, {label("account_type")} AS account_type,
    balance, trim(currency, ' ') AS currency"""
CLEAN_TRANSACTION = f"""id AS transaction_id, account_id, {label("txn_type")} AS txn_type, amount,
    related_account_id, {label("status")} AS status"""

CURRENT_ROWS = f"""
customers AS (SELECT {CLEAN_CUSTOMER}, created_at FROM {deduplicate_by_id("bank_customers")}),
accounts AS (SELECT {CLEAN_ACCOUNT} FROM {deduplicate_by_id("bank_accounts")}),
transactions AS (
    SELECT {CLEAN_TRANSACTION}, created_at, lsn FROM {deduplicate_by_id("bank_transactions")}
)"""

STATUS_TOTALS = f"""
    {count("status = 'completed'")} AS completed_txn_count,
    {count("status = 'failed'")} AS failed_txn_count,
    {total("amount", "status = 'completed'")} AS completed_txn_value,
    {total("amount", "status = 'failed'")} AS failed_txn_value"""
