"""DuckDB SQL for the staging views and marts. These queries compute the full wide view."""

from __future__ import annotations

from tellerlake.plans.marts.publish import MARTS, VIEWS
from tellerlake.plans.sql import (
    CLEAN_ACCOUNT,
    CLEAN_CUSTOMER,
    CLEAN_TRANSACTION,
    CURRENT_ROWS,
    STATUS_TOTALS,
    count,
    total,
    union,
    utc_date,
    utc_month,
)

_WHOLE_SECONDS = "date_trunc('second', created_at) AS created_at"
_NAME = "first_name || ' ' || last_name"
_HOLDER = "first_name, last_name, email, account_type"


def _completed_total(txn_type: str) -> str:
    return total("amount", f"status = 'completed' AND txn_type = {txn_type}")


_COMPLETED_TOTALS = f"""
    {_completed_total("'withdrawal'")} AS total_withdrawal,
    {_completed_total("'transfer'")} AS total_transfer,
    {_completed_total("'deposit'")} AS total_deposit,
    {total("amount", "status = 'completed'")} AS total_txn_value"""

_WIDE = f"""
held AS (
    SELECT c.*, coalesce(a.account_id, 0) AS account_id,
        coalesce(a.customer_id, 0) AS account_customer_id,
        coalesce(a.account_type, '') AS account_type,
        coalesce(a.balance, 0) AS account_balance, coalesce(a.currency, '') AS account_currency
    FROM (SELECT DISTINCT {CLEAN_CUSTOMER} FROM bank_customers) c
    LEFT JOIN (SELECT DISTINCT {CLEAN_ACCOUNT} FROM bank_accounts) a
        ON a.customer_id = c.customer_id
),
wide AS (
    SELECT held.*, coalesce(t.transaction_id, 0) AS transaction_id,
        coalesce(t.account_id, 0) AS transaction_account_id, coalesce(t.txn_type, '') AS txn_type,
        coalesce(t.amount, 0) AS amount, t.related_account_id, coalesce(t.status, '') AS status
    FROM held
    LEFT JOIN (SELECT DISTINCT {CLEAN_TRANSACTION} FROM bank_transactions) t
        ON t.account_id = held.account_id
)"""

_WIDE_NOW = f"""{CURRENT_ROWS},
wide_now AS (
    SELECT c.customer_id, first_name, last_name, email, a.account_id,
        a.customer_id AS account_customer_id, account_type, balance AS account_balance,
        currency AS account_currency, transaction_id, t.account_id AS transaction_account_id,
        txn_type, amount, related_account_id, status
    FROM customers c
    LEFT JOIN accounts a ON a.customer_id = c.customer_id
    LEFT JOIN transactions t ON t.account_id = a.account_id
)"""


def _largest(txn_type: str, column: str) -> str:
    return f"""WITH {_WIDE}
SELECT {_NAME} AS account_name, email, account_type, {_completed_total(f"'{txn_type}'")} AS {column}
FROM wide GROUP BY {_HOLDER} ORDER BY {column} DESC, {_HOLDER} LIMIT 10"""


STG_CUSTOMERS = (
    f"SELECT DISTINCT {CLEAN_CUSTOMER}, {_WHOLE_SECONDS} FROM bank_customers"
)
STG_ACCOUNTS = f"SELECT DISTINCT {CLEAN_ACCOUNT}, {_WHOLE_SECONDS} FROM bank_accounts"
STG_TRANSACTIONS = (
    f"SELECT DISTINCT {CLEAN_TRANSACTION}, {_WHOLE_SECONDS} FROM bank_transactions"
)

INT_LAYER = f"WITH {_WIDE} SELECT * FROM wide"

CUSTOMER_SUMMARY = f"""WITH {_WIDE}
SELECT customer_id, {_NAME} AS customer_name, email, account_type, account_balance,
    count(*) AS num_of_account, {_COMPLETED_TOTALS}
FROM wide GROUP BY customer_id, {_HOLDER}, account_balance"""

LARGEST_DEPOSIT = _largest("deposit", "total_deposits")
LARGEST_WITHDRAWAL = _largest("withdrawal", "total_withdrawal")
LARGEST_TRANSFER = _largest("transfer", "total_transfers")

TOTAL_ACCOUNTS = (
    f"WITH {_WIDE} SELECT count(DISTINCT account_id) AS total_accounts FROM wide"
)
TOTAL_CUSTOMERS = (
    f"WITH {_WIDE} SELECT count(DISTINCT customer_id) AS total_customer FROM wide"
)

TOTAL_ACCT_BALANCE = f"""WITH {_WIDE}
SELECT account_type, account_currency,
    {total("account_balance", "status = 'completed'")} AS total_balance_usd
FROM wide GROUP BY ALL"""

TOTAL_TXN_VALUE = (
    f"WITH {_WIDE} SELECT txn_type, {STATUS_TOTALS} FROM wide GROUP BY ALL"
)

TXN_STATUS = f"""WITH {_WIDE}
SELECT txn_type, {count("status = 'completed'")} AS completed_txn,
    {count("status = 'failed'")} AS failed_txn
FROM wide GROUP BY ALL"""

_MODELS = {
    "stg_customers": STG_CUSTOMERS,
    "stg_accounts": STG_ACCOUNTS,
    "stg_transactions": STG_TRANSACTIONS,
    "int_layer": INT_LAYER,
    "customer_summary": CUSTOMER_SUMMARY,
    "largest_deposit": LARGEST_DEPOSIT,
    "largest_withdrawal": LARGEST_WITHDRAWAL,
    "largest_transfer": LARGEST_TRANSFER,
    "total_accounts": TOTAL_ACCOUNTS,
    "total_customers": TOTAL_CUSTOMERS,
    "total_acct_balance": TOTAL_ACCT_BALANCE,
    "total_txn_value": TOTAL_TXN_VALUE,
    "txn_status": TXN_STATUS,
}

PUBLISH_MARTS = union(
    f"""SELECT '{name}' AS model, '{kind}' AS kind, count(*) AS row_count,
        {total(column) if column else "CAST(NULL AS DECIMAL(38, 2))"} AS control_total
    FROM ({_MODELS[name]})"""
    for kind, models in (("view", VIEWS), ("table", MARTS))
    for name, column in models.items()
)

FILTER_CUSTOMER_SUMMARY = f"""WITH summary AS ({CUSTOMER_SUMMARY})
SELECT 'type' AS selection, * FROM summary WHERE account_type = 'savings'
UNION ALL
SELECT 'name', * FROM summary WHERE customer_name = 'Mirel Strovawick'
UNION ALL
SELECT 'both', * FROM summary WHERE account_type = 'savings' AND customer_name = 'Mirel Strovawick'
"""

INT_LAYER_CURRENT = f"WITH {_WIDE_NOW} SELECT * FROM wide_now"

CUSTOMER_SUMMARY_CURRENT = f"""WITH {_WIDE_NOW},
per_account AS (
    SELECT customer_id, {_HOLDER}, account_id, account_balance, {_COMPLETED_TOTALS}
    FROM wide_now GROUP BY ALL
)
SELECT customer_id, {_NAME} AS customer_name, email, account_type,
    {total("account_balance")} AS account_balance, count(account_id) AS num_of_account,
    {total("total_withdrawal")} AS total_withdrawal, {total("total_transfer")} AS total_transfer,
    {total("total_deposit")} AS total_deposit, {total("total_txn_value")} AS total_txn_value
FROM per_account GROUP BY ALL"""

LARGEST_TOTALS_CURRENT = f"""WITH {_WIDE_NOW},
totals AS (
    SELECT kind, {_HOLDER}, {_completed_total("kind")} AS total
    FROM (SELECT *, unnest(['deposit', 'withdrawal', 'transfer']) AS kind FROM wide_now)
    WHERE account_id IS NOT NULL GROUP BY ALL
)
SELECT kind AS txn_type,
    CAST(row_number() OVER (PARTITION BY kind ORDER BY total DESC, {_HOLDER}) AS INTEGER) AS place,
    {_NAME} AS account_name, email, account_type, total
FROM totals QUALIFY place <= 10"""

LARGEST_SINGLE_TRANSACTIONS = f"""WITH {CURRENT_ROWS}
SELECT txn_type,
    CAST(row_number() OVER (PARTITION BY txn_type ORDER BY amount DESC, transaction_id)
        AS INTEGER) AS place,
    transaction_id, amount, t.created_at, account_id, account_type, {_NAME} AS account_name
FROM transactions t JOIN accounts USING (account_id) JOIN customers USING (customer_id)
WHERE status = 'completed' AND txn_type IN ('deposit', 'withdrawal', 'transfer')
QUALIFY place <= 10"""

TOTAL_ACCT_BALANCE_CURRENT = f"""WITH {CURRENT_ROWS}
SELECT account_type, currency AS account_currency, count(*) AS accounts,
    {total("balance")} AS total_balance
FROM accounts JOIN customers USING (customer_id) GROUP BY ALL"""

TOTAL_TXN_VALUE_CURRENT = f"""WITH {_WIDE_NOW}
SELECT txn_type, {STATUS_TOTALS} FROM wide_now WHERE transaction_id IS NOT NULL GROUP BY ALL"""

DASHBOARD_TOTALS_CURRENT = f"""WITH {_WIDE_NOW}
SELECT count(DISTINCT customer_id) AS total_customer, count(DISTINCT account_id) AS total_accounts,
    {count("account_id IS NULL")} AS customers_without_account,
    {count("account_id IS NOT NULL AND transaction_id IS NULL")} AS idle_accounts
FROM wide_now"""

VERSION_INFLATION = f"""WITH {_WIDE}, {_WIDE_NOW}
SELECT account_id, {count("NOT is_current")} AS wide_rows,
    {total("amount", "status = 'completed' AND NOT is_current")} AS reported_value,
    {total("amount", "status = 'completed' AND is_current")} AS current_value,
    reported_value - current_value AS excess
FROM (SELECT *, false AS is_current FROM wide UNION ALL SELECT *, true FROM wide_now)
WHERE account_id <> 0 GROUP BY account_id HAVING excess <> 0"""

DASHBOARD_CUBE = f"""WITH {CURRENT_ROWS}
SELECT account_type, txn_type, txn_month, count(*) AS transactions,
    {count("status = 'failed'")} AS failed_txn,
    {total("amount", "status = 'completed'")} AS completed_value,
    count(DISTINCT customer_id) AS customers
FROM (SELECT *, {utc_month("created_at")} AS txn_month FROM transactions)
JOIN accounts USING (account_id)
GROUP BY CUBE (account_type, txn_type, txn_month) HAVING count(*) > 0"""

REFRESH_DAILY_TOTALS = f"""WITH {CURRENT_ROWS}
SELECT {utc_date("created_at")} AS txn_date, txn_type, {STATUS_TOTALS}
FROM transactions GROUP BY ALL"""
