"""DuckDB SQL for the data quality reports."""

from __future__ import annotations

from tellerlake.plans.marts.sql import STG_ACCOUNTS, STG_CUSTOMERS, STG_TRANSACTIONS
from tellerlake.plans.quality.checks import SOURCE_CHECKS, Check
from tellerlake.plans.sql import CURRENT_ROWS, deduplicate_by_id, union
from tellerlake.schemas import ENTITIES, ENTITY_NAMES

_STAGED = {
    "customers": STG_CUSTOMERS,
    "accounts": STG_ACCOUNTS,
    "transactions": STG_TRANSACTIONS,
}
_RAW_COLUMNS = {entity.name: entity.columns for entity in ENTITIES}


def _failure_count(layer: str, check: Check) -> str:
    table = check.table_name
    column = check.column_name
    if layer == "raw" and column not in _RAW_COLUMNS[table]:
        return "CAST(NULL AS BIGINT)"
    relation = f"bank_{table}" if layer == "raw" else f"({_STAGED[table]})"
    if check.test == "not_null":
        return f"(SELECT count(*) FROM {relation} WHERE {column} IS NULL)"
    return f"""(SELECT count({column})
        FROM (SELECT {column} FROM {relation} GROUP BY ALL HAVING count(*) > 1))"""


_TEST_FAILURES = union(
    f"""SELECT '{layer}' AS layer, '{check.table_name}' AS table_name,
        '{check.column_name}' AS column_name, '{check.test}' AS test,
        {_failure_count(layer, check)} AS failures"""
    for layer in ("raw", "staged")
    for check in SOURCE_CHECKS
)

RUN_SOURCE_TESTS = f"""
SELECT layer, table_name, column_name, test,
    CASE WHEN failures IS NULL THEN 'error' WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status,
    failures
FROM ({_TEST_FAILURES})"""

SOURCE_TEST_FAILURES = union(
    f"""SELECT '{check.table_name}' AS table_name, '{check.column_name}' AS column_name,
        '{check.test}' AS test, CAST({check.column_name} AS VARCHAR) AS value, count(*) AS row_count
    FROM ({_STAGED[check.table_name]}) GROUP BY ALL
    HAVING {"value IS NULL" if check.test == "not_null" else "value NOTNULL AND row_count > 1"}"""
    for check in SOURCE_CHECKS
)

DUPLICATE_KEYS = union(
    f"""SELECT '{name}' AS table_name, id, count(*) AS row_count, count(DISTINCT lsn) AS versions,
        row_count - versions AS replays, min(lsn) AS first_lsn, max(lsn) AS last_lsn
    FROM bank_{name} GROUP BY id HAVING row_count > 1"""
    for name in ENTITY_NAMES
)

AUDIT_CONSTRAINTS = union(
    f"""SELECT '{name}' AS table_name, id, '{rule}' AS rule
    FROM {deduplicate_by_id(f"bank_{name}")} {violation_filter}"""
    for name, rule, violation_filter in [
        ("customers", "first_name_length", "WHERE length(first_name) > 100"),
        ("customers", "last_name_length", "WHERE length(last_name) > 100"),
        ("customers", "email_length", "WHERE length(email) > 255"),
        ("customers", "email_unique", "QUALIFY count(*) OVER (PARTITION BY email) > 1"),
        ("accounts", "account_type_length", "WHERE length(account_type) > 50"),
        ("accounts", "currency_length", "WHERE length(currency) <> 3"),
        ("accounts", "balance_negative", "WHERE balance < 0"),
        ("transactions", "txn_type_length", "WHERE length(txn_type) > 50"),
        ("transactions", "status_length", "WHERE length(status) > 20"),
        ("transactions", "amount_not_positive", "WHERE amount <= 0"),
    ]
)

ORPHAN_ROWS = union(
    f"""SELECT '{child}.{column}' AS foreign_key, id AS child_id, {column} AS missing_id
    FROM {deduplicate_by_id(f"bank_{child}")}
    WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT p.id FROM bank_{parent} p)"""
    for child, column, parent in [
        ("accounts", "customer_id", "customers"),
        ("transactions", "account_id", "accounts"),
        ("transactions", "related_account_id", "accounts"),
    ]
)

DUPLICATE_CUSTOMERS = f"""WITH {CURRENT_ROWS}
SELECT customer_id, email,
    first(customer_id) OVER (PARTITION BY email ORDER BY created_at, customer_id) AS survivor_id,
    count(*) OVER (PARTITION BY email) AS group_size
FROM customers WHERE email <> '' QUALIFY group_size > 1"""

DELETE_CUSTOMERS = f"""WITH {CURRENT_ROWS},
owned AS (SELECT * FROM transactions LEFT JOIN accounts USING (account_id)),
judged AS (
    SELECT DISTINCT customer_id,
        CASE WHEN customer_id NOT IN (SELECT id FROM bank_customers) THEN 'unknown'
            WHEN customer_id IN (
                SELECT a.customer_id FROM accounts a JOIN owned t
                    ON t.related_account_id = a.account_id
                WHERE t.customer_id IS DISTINCT FROM a.customer_id
            ) THEN 'blocked'
            ELSE 'deleted' END AS outcome
    FROM deletion_requests
)
SELECT customer_id, outcome,
    (SELECT count(*) FROM bank_customers s
        WHERE outcome = 'deleted' AND s.id = j.customer_id) AS customer_rows,
    (SELECT count(*) FROM bank_accounts s JOIN accounts a ON a.account_id = s.id
        WHERE outcome = 'deleted' AND a.customer_id = j.customer_id) AS account_rows,
    (SELECT count(*) FROM bank_transactions s JOIN owned t ON t.transaction_id = s.id
        WHERE outcome = 'deleted' AND t.customer_id = j.customer_id) AS transaction_rows
FROM judged j"""
