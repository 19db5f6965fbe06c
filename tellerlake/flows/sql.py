"""DuckDB SQL equivalents of the end-to-end pipelines, reporting on the final warehouse state."""

from __future__ import annotations

from tellerlake.plans.capture.sql import PARSED_MESSAGES, decoded_messages
from tellerlake.plans.loading.sql import in_range, loaded_rows
from tellerlake.plans.marts.sql import TOTAL_TXN_VALUE
from tellerlake.plans.sql import CLEAN_TRANSACTION, deduplicate_by_id, total
from tellerlake.schemas import ACCOUNTS, ENTITIES, TRANSACTIONS, Entity


def _appended_table_cte(entity: Entity) -> str:
    return f"""bank_{entity.name} AS MATERIALIZED (
    FROM bank_{entity.name} UNION ALL BY NAME ({loaded_rows(entity)})
)"""


def _streamed_table_cte(entity: Entity) -> str:
    is_valid = " AND ".join(
        f"({in_range(f, f.name)} OR {f.nullable} AND {f.name} IS NULL)"
        for f in entity.fields
    )
    return f"bank_{entity.name} AS MATERIALIZED (FROM {decoded_messages(entity)} WHERE lands AND {is_valid})"


def _ranked_versions_cte(entity: Entity) -> str:
    """Build a CTE of existing and appended rows, numbered in version order as ``place``."""
    return f"""{entity.name} AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY appended, lsn, modified_at, object_key, row_no) AS place
    FROM (
        SELECT *, false AS appended FROM bank_{entity.name}
        UNION ALL BY NAME
        SELECT loaded.*, modified_at, true AS appended
        FROM ({loaded_rows(entity)}) loaded JOIN landing_objects USING (object_key)
    )
)"""


def _postings_sql(versions: str, sign: int) -> str:
    return f"""SELECT
        unnest([account_id, if(txn_type = 'transfer', related_account_id, NULL)]) AS id,
        {sign} * unnest([if(txn_type = 'deposit', amount, -amount), amount]) AS change
    FROM (SELECT {CLEAN_TRANSACTION} FROM {deduplicate_by_id(versions, "place DESC")})
    WHERE status = 'completed' AND txn_type IN ('deposit', 'withdrawal', 'transfer')"""


LOAD_AND_ROLL_FORWARD_BALANCES = f"""WITH {_ranked_versions_cte(ACCOUNTS)}, {_ranked_versions_cte(TRANSACTIONS)},
postings AS (
    {_postings_sql("transactions", 1)} UNION ALL {_postings_sql("transactions WHERE NOT appended", -1)}
)
SELECT id AS account_id, earlier.place IS NULL AS is_new,
    coalesce(earlier.balance, oldest.balance) AS opening_balance, newest.balance AS closing_balance,
    coalesce(net, 0) AS net_posted,
    CAST(closing_balance AS DECIMAL(38, 2)) - opening_balance - net_posted AS unexplained
FROM {deduplicate_by_id("accounts", "place DESC")} newest
JOIN {deduplicate_by_id("accounts", "place")} oldest USING (id)
LEFT JOIN {deduplicate_by_id("accounts WHERE NOT appended", "place DESC")} earlier USING (id)
LEFT JOIN (SELECT id, {total("change")} AS net FROM postings GROUP BY id) USING (id)"""

LOAD_AND_REFRESH_MARTS = (
    f"WITH {', '.join(map(_appended_table_cte, ENTITIES))} FROM ({TOTAL_TXN_VALUE})"
)
CHANGES_TO_MARTS = f"WITH {PARSED_MESSAGES}, {', '.join(map(_streamed_table_cte, ENTITIES))} FROM ({TOTAL_TXN_VALUE})"
