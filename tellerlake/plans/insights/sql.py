"""DuckDB SQL for the exact graph queries. Estimates and models are tested for accuracy instead."""

from __future__ import annotations

from tellerlake.plans.sql import CURRENT_ROWS, total

_TRANSFERS = f"""{CURRENT_ROWS},
transfers AS MATERIALIZED (
    FROM transactions
    WHERE txn_type = 'transfer' AND status = 'completed' AND related_account_id IS NOT NULL
)"""

CUSTOMER_TRANSFER_FLOWS = f"""WITH {_TRANSFERS},
flows AS (
    SELECT a.customer_id AS sender, b.customer_id AS receiver, amount
    FROM transfers t JOIN accounts a USING (account_id)
    JOIN accounts b ON b.account_id = t.related_account_id
),
sides AS (
    SELECT sender AS customer_id, nullif(receiver, sender) AS other, amount,
        if(sender = receiver, 'internal', 'sent') AS side
    FROM flows
    UNION ALL
    SELECT receiver, sender, amount, 'received' FROM flows WHERE sender <> receiver
)
SELECT customer_id, {total("amount", "side = 'sent'")} AS sent_value,
    {total("amount", "side = 'received'")} AS received_value,
    received_value - sent_value AS net_value,
    {total("amount", "side = 'internal'")} AS internal_value,
    count(DISTINCT other) AS counterparties
FROM sides GROUP BY customer_id"""

TRANSFER_COMPONENTS = f"""WITH RECURSIVE {_TRANSFERS},
links AS MATERIALIZED (
    SELECT account_id AS a, related_account_id AS b FROM transfers WHERE a <> b
    UNION
    SELECT related_account_id AS a, account_id AS b FROM transfers WHERE a <> b
),
lowest(account_id, component_id) USING KEY (account_id) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT b, min(sender.component_id)
    FROM lowest sender JOIN links ON a = sender.account_id
    JOIN recurring.lowest known ON known.account_id = b
    WHERE sender.component_id < known.component_id GROUP BY b
)
SELECT account_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size
FROM lowest"""

TRACE_FUNDS = f"""WITH RECURSIVE {_TRANSFERS},
trails AS (
    SELECT account_id, 0 AS hops, lsn FROM transactions
    WHERE txn_type = 'deposit' AND status = 'completed' AND amount >= 2000
    UNION
    SELECT t.related_account_id, hops + 1, t.lsn
    FROM trails JOIN transfers t ON t.account_id = trails.account_id AND t.lsn > trails.lsn
    WHERE hops < 4
)
SELECT account_id, min(hops) AS hops, min(lsn) AS first_lsn FROM trails GROUP BY ALL"""
