"""Register the models in the session catalog under stable names for downstream tools.

The views are plain SQL over the warehouse's files, so they reflect its state at query time.
Each mart is an external Parquet table whose location is swapped atomically on publish. Neither
requires this package to query. As with any Spark table, a session that has already read a mart
must run ``REFRESH TABLE`` to see newly published data.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tellerlake.functions.basics import Sql
from tellerlake.operators.skew import MAX_PIECES
from tellerlake.plans.loading.warehouse import LEDGER, open_bank
from tellerlake.plans.marts.publish import MARTS, VIEWS, publish_tables
from tellerlake.runtime import rows_per_task
from tellerlake.schemas import ENTITIES, Entity
from tellerlake.sources.folders import Folder
from tellerlake.sources.store import Store
from tellerlake.sources.tables import table_path

STAGING = "staging"
INTERMEDIATE = "intermediate"
MART_TABLES = "marts"
SCHEMA_OF_MODEL = {
    **dict.fromkeys(VIEWS, STAGING),
    "int_layer": INTERMEDIATE,
    **dict.fromkeys(MARTS, MART_TABLES),
}

_STAGING_PROJECTIONS = {
    "customers": """id AS customer_id, trim(first_name) AS first_name,
        trim(last_name) AS last_name, lower(trim(email)) AS email""",
    "accounts": """id AS account_id, customer_id, lower(trim(account_type)) AS account_type,
        balance, trim(currency) AS currency""",
    "transactions": """id AS transaction_id, account_id, lower(trim(txn_type)) AS txn_type, amount,
        related_account_id, lower(trim(status)) AS status""",
}

# Salt the join for accounts whose fan-out is too large for one task. The estimate uses raw row
# counts, including duplicates, which are cheap to compute. Duplicate transactions get the same
# salt, so the join and the deduplication share one shuffle.
_WIDE_VIEW = """
WITH customer_rows AS ({customers}), account_rows AS ({accounts}),
transaction_rows AS ({transactions}),
customers AS (SELECT DISTINCT * FROM customer_rows),
accounts AS (SELECT DISTINCT * FROM account_rows),
held AS (
    SELECT c.*, coalesce(a.account_id, 0) AS account_id,
        coalesce(a.customer_id, 0) AS account_customer_id,
        coalesce(a.account_type, '') AS account_type,
        coalesce(a.balance, 0) AS account_balance, coalesce(a.currency, '') AS account_currency
    FROM customers c LEFT JOIN accounts a ON a.customer_id = c.customer_id
),
sizes AS (
    SELECT coalesce(a.account_id, 0) AS account_id, coalesce(a.n, 1) * c.n AS versions, 0 AS uses
    FROM (SELECT customer_id, count(*) AS n FROM customer_rows GROUP BY ALL) c
    LEFT JOIN (SELECT customer_id, account_id, count(*) AS n FROM account_rows GROUP BY ALL) a
    USING (customer_id)
    UNION ALL SELECT account_id, 0, 1 FROM transaction_rows
),
large AS (
    SELECT account_id,
        least(ceil(sum(uses) / {task_rows} * sum(versions)), sum(uses), {max_pieces}) AS pieces
    FROM sizes GROUP BY account_id
    HAVING sum(uses) > 1 AND sum(uses) / {task_rows} * sum(versions) > 1
),
copied AS (
    SELECT /*+ BROADCAST(large) */ held.*, pieces,
        explode(sequence(0, coalesce(pieces, 1) - 1)) AS piece
    FROM held LEFT JOIN large ON large.account_id = held.account_id
),
placed AS (
    SELECT /*+ BROADCAST(large) */ t.*,
        pmod(hash(transaction_id, amount, status), coalesce(pieces, 1)) AS piece
    FROM transaction_rows t LEFT JOIN large ON large.account_id = t.account_id
),
dealt AS (SELECT DISTINCT * FROM (SELECT * FROM placed DISTRIBUTE BY account_id, piece))
SELECT h.* EXCEPT (pieces, piece), coalesce(t.transaction_id, 0) AS transaction_id,
    coalesce(t.account_id, 0) AS transaction_account_id, coalesce(t.txn_type, '') AS txn_type,
    coalesce(t.amount, 0) AS amount, t.related_account_id, coalesce(t.status, '') AS status
FROM copied h LEFT JOIN dealt t ON t.account_id = h.account_id AND t.piece = h.piece
WHERE t.account_id IS NOT NULL OR h.pieces IS NULL
"""


@dataclass(frozen=True)
class ServedModels:
    """The thirteen models, registered in three schemas whose names begin with ``prefix``."""

    prefix: str = ""

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w*", self.prefix, re.ASCII):
            raise ValueError(
                f"A schema prefix has only letters, digits and _, not {self.prefix!r}"
            )

    def name_of(self, model: str) -> str:
        return f"{self.prefix}{SCHEMA_OF_MODEL[model]}.{model}"

    def publish(self, spark: SparkSession, warehouse_path: str, marts: Store) -> None:
        """Rebuild the marts in their store and register all models. This is idempotent."""
        publish_tables(open_bank(spark, warehouse_path), marts)
        for schema in (STAGING, INTERMEDIATE, MART_TABLES):
            schema_path = _quote_literal(f"{marts.folder.absolute()}/_schemas/{schema}")
            spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.prefix}{schema} LOCATION {schema_path}"
            )
        for name, query in self._views(Store(spark, warehouse_path)).items():
            spark.sql(f"CREATE OR REPLACE VIEW {self.name_of(name)} AS {query}")
        for name in MARTS:
            (folder,) = marts.folders(name)
            table = self.name_of(name)
            columns = marts.schema(name).toDDL()
            location = f"LOCATION {_quote_literal(f'{marts.folder.absolute()}/{name}/{folder}')}"
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet {location}"
            )
            spark.sql(f"ALTER TABLE {table} SET {location}")

    def _views(self, warehouse: Store) -> dict[str, Sql]:
        created_at_expr = "timestamp_seconds(unix_seconds(created_at)) AS created_at"
        sources = {entity.name: _stored_rows(warehouse, entity) for entity in ENTITIES}
        staging_views = {
            f"stg_{name}": f"SELECT DISTINCT {_STAGING_PROJECTIONS[name]}, {created_at_expr} FROM ({sql})"
            for name, sql in sources.items()
        }
        cleaned = {
            name: f"SELECT {_STAGING_PROJECTIONS[name]} FROM ({sql})"
            for name, sql in sources.items()
        }
        salt_limits = {
            "task_rows": rows_per_task(warehouse.spark),
            "max_pieces": MAX_PIECES,
        }
        return staging_views | {
            "int_layer": _WIDE_VIEW.format(**cleaned, **salt_limits)
        }


def _stored_rows(warehouse: Store, entity: Entity) -> Sql:
    """Return SQL that reads a table from a data directory or the warehouse's latest commit."""

    def build_select(location: str) -> Sql:
        path = Folder(warehouse.spark, location).absolute()
        return f"SELECT {', '.join(entity.columns)} FROM parquet.`{path}`"

    name = entity.name
    if LEDGER not in warehouse.tables:
        return build_select(table_path(warehouse.folder.location, f"bank_{name}"))
    warehouse.leave_schema_file(name)
    query = f"{build_select(warehouse.folder.path(name))} WHERE {warehouse.sql_is_committed(name)}"
    if adopted_path := warehouse.note("adopted", {}).get(name):
        is_adopted = (
            f"{warehouse.sql_of_newest_commit(f'$.notes.adopted.{name}')} IS NOT NULL"
        )
        return f"{query} UNION ALL {build_select(adopted_path)} WHERE {is_adopted}"
    return query


def _quote_literal(text: str) -> Sql:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
