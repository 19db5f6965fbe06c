"""DuckDB batch queries that define the expected final output of the streaming jobs."""

from __future__ import annotations

from tellerlake.plans.capture.sql import (
    PARSED_MESSAGES,
    decoded_messages,
    json_integer,
    merged_rows,
    rebuilt_rows,
)
from tellerlake.plans.ledger.sql import SETTLE_REQUESTS
from tellerlake.plans.marts.sql import CUSTOMER_SUMMARY_CURRENT
from tellerlake.plans.sql import (
    CLEAN_TRANSACTION,
    CURRENT_ROWS,
    STATUS_TOTALS,
    label,
    deduplicate_by_id,
    total,
    union,
    utc_date,
)
from tellerlake.schemas import ACCOUNTS, ENTITIES, TRANSACTIONS

_LANDED = union(f"""SELECT topic, partition_no, msg_offset, table_name,
        {utc_date("received_at")} AS landing_date, id,
        CAST({entity.money_column or "NULL"} AS DECIMAL(18, 2)) AS money
    FROM {decoded_messages(entity)} WHERE lands""" for entity in ENTITIES)

LAND_CHANGE_STREAM = f"WITH {PARSED_MESSAGES} {_LANDED}"

STREAM_CURRENT_ACCOUNTS = rebuilt_rows(ACCOUNTS)

STREAM_SETTLE_REQUESTS = SETTLE_REQUESTS

_REPLICA_CTES = ", ".join(
    f"bank_{e.name} AS MATERIALIZED ({merged_rows(e)})" for e in ENTITIES
)

STREAM_TO_DASHBOARD = f"WITH {_REPLICA_CTES} FROM ({CUSTOMER_SUMMARY_CURRENT})"

STREAM_TXN_TOTALS = f"""
SELECT txn_type, {STATUS_TOTALS}
FROM (SELECT {CLEAN_TRANSACTION} FROM ({rebuilt_rows(TRANSACTIONS)}))
WHERE txn_type IS NOT NULL GROUP BY ALL"""

STREAM_ENRICH_TRANSACTIONS = f"""WITH {PARSED_MESSAGES}, {CURRENT_ROWS}
SELECT partition_no, msg_offset, id AS transaction_id, t.account_id, amount, account_type,
    a.customer_id, first_name || ' ' || last_name AS customer_name
FROM {decoded_messages(TRANSACTIONS)} t
LEFT JOIN accounts a ON a.account_id = t.account_id
LEFT JOIN customers c ON c.customer_id = a.customer_id
WHERE lands AND op = 'c'"""

STREAM_MATCH_POSTINGS = f"""WITH {PARSED_MESSAGES},
expected AS (
    SELECT {json_integer("source.txId")} AS tx_id, id AS transaction_id,
        unnest([account_id, if({label("txn_type")} = 'transfer', related_account_id, NULL)])
            AS account_id
    FROM {decoded_messages(TRANSACTIONS)}
    WHERE op IN ('c', 'u') AND {label("status")} = 'completed'
        AND {label("txn_type")} IN ('deposit', 'withdrawal', 'transfer')
),
updates AS (
    SELECT {json_integer("source.txId")} AS tx_id, id FROM {decoded_messages(ACCOUNTS)} WHERE op = 'u'
)
SELECT DISTINCT *,
    EXISTS (FROM updates u WHERE u.tx_id = e.tx_id AND u.id = e.account_id) AS matched
FROM expected e WHERE tx_id IS NOT NULL AND transaction_id IS NOT NULL AND account_id IS NOT NULL"""

STREAM_HOURLY_VOLUME = f"""
SELECT timezone('UTC', date_trunc('hour', make_timestamp(epoch_us(created_at)))) AS hour_start,
    {label("txn_type")} AS txn_type, count(*) AS transactions, {total("amount")} AS total_amount,
    max(amount) AS max_amount
FROM {deduplicate_by_id("bank_transactions", "lsn")} GROUP BY 1, 2"""

_FAILURES = deduplicate_by_id(
    f"bank_transactions WHERE {label('status')} = 'failed'", "lsn"
)

STREAM_FAILURE_BURSTS = f"""
WITH paused AS (
    SELECT *, epoch_us(created_at)
        - lag(epoch_us(created_at)) OVER (PARTITION BY account_id ORDER BY created_at) AS pause
    FROM {_FAILURES}
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE pause > 600000000)
        OVER (PARTITION BY account_id ORDER BY created_at) AS burst
    FROM paused
)
SELECT account_id, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS failures,
    {total("amount")} AS failed_value
FROM numbered GROUP BY account_id, burst HAVING failures >= 3"""
