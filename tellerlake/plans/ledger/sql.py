"""Settlement, balance and history queries in DuckDB SQL."""

from __future__ import annotations

from tellerlake.plans.sql import (
    CLEAN_ACCOUNT,
    CLEAN_CUSTOMER,
    CURRENT_ROWS,
    label,
    deduplicate_by_id,
    total,
    union,
    utc_month,
)

_CREDITS_AND_DEBITS = f"""
    {total("amount", "side = 'credit'")} AS credits,
    {total("amount", "side = 'debit'")} AS debits"""

_POSTINGS = f"""{CURRENT_ROWS},
openings AS (
    SELECT id AS account_id, lsn AS opening_lsn, balance AS opening
    FROM {deduplicate_by_id("bank_accounts", "lsn")}
),
legs AS (
    SELECT *, if(txn_type = 'deposit', 'credit', 'debit') AS side FROM transactions
    WHERE status = 'completed' AND txn_type IN ('deposit', 'withdrawal', 'transfer')
    UNION ALL
    SELECT * REPLACE (related_account_id AS account_id), 'credit' FROM transactions
    WHERE status = 'completed' AND txn_type = 'transfer'
),
postings AS (
    SELECT *, if(side = 'credit', amount, -amount) AS signed_amount
    FROM legs JOIN openings USING (account_id) WHERE lsn > opening_lsn
)"""

BALANCE_HISTORY = f"""WITH {_POSTINGS}
SELECT account_id, transaction_id, side, signed_amount,
    opening + sum(signed_amount) OVER (PARTITION BY account_id ORDER BY transaction_id, side DESC)
        AS balance_after
FROM postings"""

RECONCILE_BALANCES = f"""WITH {_POSTINGS}
SELECT account_id, o.opening AS opening_balance, count(signed_amount) AS postings,
    o.opening + {total("signed_amount")} AS expected_balance, balance AS current_balance,
    balance - expected_balance AS difference, difference = 0 AS reconciled
FROM openings o JOIN accounts USING (account_id) LEFT JOIN postings USING (account_id)
GROUP BY account_id, o.opening, balance"""

MONTHLY_STATEMENTS = f"""WITH {_POSTINGS},
months AS (
    SELECT account_id, {utc_month("created_at")} AS txn_month, opening, count(*) AS postings,
        {_CREDITS_AND_DEBITS}
    FROM postings GROUP BY ALL
)
SELECT account_id, txn_month, postings,
    opening + coalesce(sum(credits - debits) OVER (
        PARTITION BY account_id ORDER BY txn_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0) AS opening_balance,
    credits, debits, opening_balance + credits - debits AS closing_balance
FROM months"""

ACCOUNT_HISTORY = f"""
WITH starts AS (
    FROM (SELECT DISTINCT {CLEAN_ACCOUNT}, lsn FROM bank_accounts)
    QUALIFY lag((customer_id, account_type, balance, currency))
        OVER (PARTITION BY account_id ORDER BY lsn)
        IS DISTINCT FROM (customer_id, account_type, balance, currency)
)
SELECT account_id, row_number() OVER in_order AS version_no, customer_id, account_type, balance,
    currency, lsn AS valid_from_lsn, lead(lsn) OVER in_order AS valid_to_lsn,
    valid_to_lsn IS NULL AS is_current
FROM starts WINDOW in_order AS (PARTITION BY account_id ORDER BY lsn)"""

CUSTOMER_FIELD_CHANGES = union(f"""SELECT customer_id, lsn, '{name}' AS field_name,
        lag({name}) OVER (PARTITION BY customer_id ORDER BY lsn) AS old_value, {name} AS new_value
    FROM (SELECT DISTINCT {CLEAN_CUSTOMER}, lsn FROM bank_customers)
    QUALIFY old_value <> new_value""" for name in ("first_name", "last_name", "email"))

TRANSACTIONS_WITH_BALANCE = f"""WITH {CURRENT_ROWS}
SELECT transaction_id, t.account_id, amount, a.lsn AS account_lsn, customer_id, account_type,
    balance AS account_balance
FROM transactions t ASOF LEFT JOIN (SELECT DISTINCT {CLEAN_ACCOUNT}, lsn FROM bank_accounts) a
    ON a.account_id = t.account_id AND a.lsn <= t.lsn"""

# Each iteration of the recursive CTE settles the next request of every group. A group's balances
# are stored in a list, and `seat` is each account's index into that list.
_SETTLEMENT = f"""RECURSIVE
seats AS (
    SELECT id, group_id, CAST(balance AS DECIMAL(38, 2)) AS balance,
        row_number() OVER (PARTITION BY group_id ORDER BY id) AS seat
    FROM source_accounts
),
requests AS MATERIALIZED (
    SELECT r.*, {label("txn_type")} AS kind, a.group_id, a.seat,
        CASE WHEN kind = 'transfer' THEN b.seat END AS receiver_seat,
        a.id IS NULL OR amount <= 0 OR kind = 'transfer' AND b.id IS NULL AS rejected,
        row_number() OVER (PARTITION BY a.group_id ORDER BY r.id) AS step
    FROM (SELECT DISTINCT * FROM payment_requests) r
    LEFT JOIN seats a ON a.id = r.account_id
    LEFT JOIN seats b ON b.id = r.related_account_id AND b.group_id = a.group_id
),
walk AS (
    SELECT group_id, CAST(0 AS BIGINT) AS step, false AS completed,
        list(balance ORDER BY seat) AS balances
    FROM seats GROUP BY group_id
    UNION ALL
    SELECT group_id, step, completed,
        list_transform(balances, lambda balance, i: balance + if(completed, amount, 0) * (
            if(i = seat, if(kind = 'deposit', 1, -1), 0) + if(i = receiver_seat, 1, 0)
        ))
    FROM (
        SELECT r.*, balances, NOT rejected AND (
            kind = 'deposit' OR kind IN ('withdrawal', 'transfer') AND balances[seat] >= amount
        ) AS completed
        FROM walk w JOIN requests r ON r.group_id = w.group_id AND r.step = w.step + 1
    )
),
decisions AS (FROM requests LEFT JOIN walk USING (group_id, step))"""

SETTLE_REQUESTS = f"""WITH {_SETTLEMENT}
SELECT id, account_id, amount,
    CASE WHEN rejected THEN 'REJECTED' WHEN completed THEN 'COMPLETED' ELSE 'FAILED' END AS status,
    balances[seat] AS balance_after
FROM decisions"""

SETTLE_CLOSING_BALANCES = f"""WITH {_SETTLEMENT},
legs AS (
    SELECT account_id, amount, if(kind = 'deposit', 'credit', 'debit') AS side
    FROM decisions WHERE completed
    UNION ALL
    SELECT related_account_id, amount, 'credit' FROM decisions WHERE completed AND kind = 'transfer'
)
SELECT id AS account_id, balance AS opening_balance, {_CREDITS_AND_DEBITS},
    balance + credits - debits AS closing_balance
FROM source_accounts LEFT JOIN legs ON legs.account_id = id GROUP BY id, balance"""
