"""DuckDB SQL for the CDC tables and reports."""

from __future__ import annotations

from tellerlake.plans.capture.envelopes import BINARY_DECIMAL
from tellerlake.plans.sql import (
    cents,
    iso_instant,
    number,
    deduplicate_by_id,
    union,
    utc_month,
)
from tellerlake.schemas import (
    ACCOUNTS,
    CUSTOMERS,
    ENTITIES,
    TRANSACTIONS,
    Entity,
    Field,
    FieldKind,
)

PARSED_MESSAGES = """
texts AS (
    SELECT *, split_part(topic, '.', -1) AS table_name, TRY(decode(msg_value)) AS body
    FROM change_messages
),
documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS document FROM texts
),
envelopes AS (
    SELECT *, CASE WHEN json_type(document, '$.payload') = 'OBJECT' THEN document -> '$.payload'
        WHEN json_type(document) = 'OBJECT' THEN document END AS envelope
    FROM documents
),
opened AS (
    SELECT *, envelope ->> '$.op' AS op,
        table_name IN ('customers', 'accounts', 'transactions')
            AND coalesce(len(json_keys(envelope, '$.after')), 0) > 0 AS lands
    FROM envelopes
)"""


def json_integer(path: str) -> str:
    return f"""CASE WHEN json_type(envelope, '$.{path}') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(envelope ->> '$.{path}' AS BIGINT) END"""


def _json_string(path: str) -> str:
    return f"CASE WHEN json_type(envelope, '$.{path}') = 'VARCHAR' THEN envelope ->> '$.{path}' END"


def _schema_entry(entries: str, field_name: str) -> str:
    return f"list_filter({entries}, lambda e: (e ->> 'field') = '{field_name}')[1]"


def _exact_money(field_name: str) -> str:
    """Build a select list ending in ``exact_money``.

    JSON numbers are extracted from the raw text to preserve precision.
    """
    after_schema = _schema_entry(
        "json_extract(document, '$.schema.fields[*]')", "after"
    )
    number_text = rf"""regexp_extract(body, '"after" *: *{{.*?"{field_name}" *: *([-+.\deE]+)', 1)"""
    return f"""
        {_schema_entry(f"json_extract({after_schema}, '$.fields[*]')", field_name)} AS declared,
        hex(TRY(from_base64({_json_string(f"after.{field_name}")}))) AS hex_digits,
        list_reduce(
            [CAST(strpos('0123456789ABCDEF', d) - 1 AS HUGEINT) FOR d IN split(hex_digits, '')],
            lambda so_far, digit: so_far * 16 + digit,
            CAST(CASE WHEN hex_digits >= '8' THEN -1 ELSE 0 END AS HUGEINT)
        ) || 'e-' || coalesce(declared ->> '$.parameters.scale', '0') AS scaled,
        CASE WHEN (declared ->> 'type') = 'bytes' AND (declared ->> 'name') = '{BINARY_DECIMAL}'
            THEN scaled ELSE {number_text} END AS money_text,
        {number("money_text")} AS exact_money"""


def _typed_value(field: Field) -> str:
    path = f"after.{field.name}"
    return {
        FieldKind.ID: json_integer(path),
        FieldKind.TEXT: _json_string(path),
        FieldKind.TIME: iso_instant(_json_string(path)),
        FieldKind.MONEY: cents("exact_money"),
    }[field.kind]


def decoded_messages(entity: Entity) -> str:
    """Build a subquery of every delivery on the entity's topics, with a typed after-image.

    Requires the ``PARSED_MESSAGES`` CTEs.
    """
    money_columns = (
        f", {_exact_money(entity.money_column)}" if entity.money_column else ""
    )
    typed_columns = ", ".join(
        f"{_typed_value(field)} AS {field.name}" for field in entity.fields
    )
    return f"""(SELECT *, {json_integer("source.lsn")} AS lsn, {typed_columns}
    FROM (SELECT *{money_columns} FROM opened WHERE table_name = '{entity.name}'))"""


def latest_changes(entity: Entity) -> str:
    """Extend ``PARSED_MESSAGES`` with a ``winners`` CTE holding the latest change per id."""
    order_by = "lsn DESC, msg_offset DESC, partition_no DESC, topic DESC"
    return f"""{PARSED_MESSAGES},
keyed AS (
    SELECT * REPLACE (CASE WHEN op = 'd' THEN {json_integer("before.id")} ELSE id END AS id),
        op IS NOT DISTINCT FROM 'd' AS deleted
    FROM {decoded_messages(entity)}
),
winners AS {deduplicate_by_id("keyed WHERE id IS NOT NULL AND lsn IS NOT NULL", order_by)}"""


def rebuilt_rows(entity: Entity) -> str:
    columns = ", ".join(entity.columns)
    return f"WITH {latest_changes(entity)} SELECT {columns}, lsn FROM winners WHERE NOT deleted"


def _after_images(entity: Entity) -> str:
    return f"""WITH {PARSED_MESSAGES}
SELECT DISTINCT topic, partition_no, msg_offset, op, lsn, {", ".join(entity.columns)}
FROM {decoded_messages(entity)} WHERE lands"""


def merged_rows(entity: Entity) -> str:
    return f"""WITH {latest_changes(entity)},
target AS {deduplicate_by_id(f"bank_{entity.name}")},
applied AS (
    FROM winners w WHERE NOT EXISTS (FROM target t WHERE t.id = w.id AND t.lsn >= w.lsn)
)
SELECT * FROM target WHERE id NOT IN (SELECT id FROM applied)
UNION ALL
SELECT {", ".join(entity.columns)}, lsn FROM applied WHERE NOT deleted"""


CUSTOMER_AFTER_IMAGES = _after_images(CUSTOMERS)
ACCOUNT_AFTER_IMAGES = _after_images(ACCOUNTS)
TRANSACTION_AFTER_IMAGES = _after_images(TRANSACTIONS)

REBUILD_CURRENT_CUSTOMERS = rebuilt_rows(CUSTOMERS)
MERGE_ACCOUNT_CHANGES = merged_rows(ACCOUNTS)
MERGE_TRANSACTION_CHANGES = f"SELECT *, {utc_month('created_at')} AS txn_month FROM ({merged_rows(TRANSACTIONS)})"

DROPPED_MESSAGES = f"""WITH {PARSED_MESSAGES}
SELECT topic, partition_no, msg_offset,
    CASE WHEN table_name NOT IN ('customers', 'accounts', 'transactions') THEN 'unknown_topic'
        WHEN msg_value IS NULL THEN 'null_value'
        WHEN envelope IS NULL THEN 'malformed'
        WHEN op = 'd' THEN 'delete'
        ELSE 'empty_after' END AS reason,
    count(*) AS deliveries
FROM opened WHERE NOT lands GROUP BY ALL"""

OFFSET_PROGRESS = f"""WITH {PARSED_MESSAGES}
SELECT topic, partition_no, max(msg_offset) FILTER (WHERE lands) + 1 AS next_offset,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(DISTINCT msg_offset) AS messages, count(*) - messages AS replays,
    last_offset - first_offset + 1 - messages AS missing_offsets
FROM opened GROUP BY topic, partition_no"""

_EXPECTED_FIELDS = union(
    f"SELECT '{entity.name}' AS table_name, {entity.columns} AS names"
    for entity in ENTITIES
)

CHANGE_SCHEMA_DRIFT = f"""WITH {PARSED_MESSAGES},
fields AS (
    SELECT *, unnest(list_distinct(json_keys(envelope, '$.after') || names)) AS field_name
    FROM (SELECT DISTINCT * FROM opened WHERE lands) JOIN ({_EXPECTED_FIELDS}) USING (table_name)
)
SELECT table_name, field_name,
    CASE coalesce(json_type(envelope, '$.after."' || field_name || '"'), 'ABSENT')
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'ABSENT' THEN 'absent'
        ELSE 'number' END AS json_kind,
    list_contains(names, field_name) AS expected, count(*) AS messages,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM fields GROUP BY ALL"""
