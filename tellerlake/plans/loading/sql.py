"""DuckDB SQL equivalents of the load and audit queries."""

from __future__ import annotations

from tellerlake.plans.sql import (
    cents,
    count,
    is_number,
    iso_instant,
    number,
    total,
    union,
    utc_date,
    utc_month,
    truncate_to_bigint,
)
from tellerlake.schemas import (
    ACCOUNTS,
    CUSTOMERS,
    ENTITIES,
    ENTITY_NAMES,
    TRANSACTIONS,
    Entity,
    Field,
    FieldKind,
)


def _typed_value(field: Field) -> str:
    name = field.name
    timestamp = rf"""CASE WHEN regexp_full_match({name}, ' *\d+ *')
        THEN timezone('UTC', make_timestamp(TRY_CAST({name} AS BIGINT) // 1000))
        ELSE {iso_instant(name)} END"""
    casts = {
        FieldKind.ID: truncate_to_bigint(number(name)),
        FieldKind.MONEY: cents(number(name)),
        FieldKind.TIME: timestamp,
    }
    return casts.get(field.kind, name)


def in_range(field: Field, value: str) -> str:
    constraints = {"amount": f"{value} > 0", "currency": f"length({value}) = 3"}
    default_constraint = (
        f"{value} >= 0" if field.kind is FieldKind.ID else f"{value} IS NOT NULL"
    )
    return f"coalesce({constraints.get(field.name, default_constraint)}, false)"


def _rejection_reason(field: Field) -> str:
    name = field.name
    is_numeric = field.kind in (FieldKind.ID, FieldKind.MONEY)
    is_missing = f"{name} IS NULL" + (
        f" OR trim({name}, ' ') = 'NaN'" if is_numeric else ""
    )
    is_parseable = (
        is_number(name) if is_numeric else f"{_typed_value(field)} IS NOT NULL"
    )
    return f"""CASE WHEN {is_missing} THEN {"NULL" if field.nullable else "'null'"}
        WHEN NOT ({is_parseable}) THEN 'unreadable'
        WHEN NOT {in_range(field, _typed_value(field))} THEN 'range' END"""


REJECTED_ROWS = union(
    f"""SELECT '{entity.name}' AS table_name, object_key, row_no, '{field.name}' AS column_name,
        {_rejection_reason(field)} AS reason
    FROM landed_{entity.name} WHERE reason IS NOT NULL"""
    for entity in ENTITIES
    for field in entity.fields
)

_REQUIRED_COLUMNS = union(
    f"SELECT '{e.name}' AS table_name, {e.columns} AS required" for e in ENTITIES
)
_ROW_COUNTS = union(
    f"SELECT '{name}' AS table_name, object_key, count(*) AS n FROM landed_{name} GROUP BY ALL"
    for name in ENTITY_NAMES
)

_FILES = f"""
named AS (
    SELECT o.* REPLACE (trim(etag, '"') AS etag), table_name, required,
        list_distinct(coalesce([c.column_name FOR c IN file_columns], [])) AS present
    FROM landing_objects o LEFT JOIN ({_REQUIRED_COLUMNS})
        ON table_name = lower(split_part(object_key, '/', 1))
        AND suffix(lower(object_key), '.parquet')
),
files AS (
    SELECT named.*, coalesce(n, 0) AS row_count,
        list_sort([c FOR c IN required IF NOT list_contains(present, c)]) AS missing,
        (SELECT min(loaded_at) FROM loaded_objects l
            WHERE l.object_key = named.object_key AND l.etag = named.etag) AS loaded_at
    FROM named LEFT JOIN ({_ROW_COUNTS}) USING (table_name, object_key)
)"""

LOAD_LANDING_FILES = f"""WITH {_FILES}, rejected AS ({REJECTED_ROWS}),
judged AS (
    SELECT *, CASE WHEN table_name IS NULL THEN 'ignored'
        WHEN coalesce(etag, '') = '' THEN 'no_etag'
        WHEN loaded_at IS NOT NULL THEN 'skipped'
        WHEN size_bytes = 0 OR row_count = 0 THEN 'empty'
        WHEN len(missing) > 0 THEN 'missing_columns'
        WHEN EXISTS (FROM rejected r
            WHERE r.object_key = files.object_key AND r.table_name = files.table_name)
            THEN 'bad_rows'
        ELSE 'loaded' END AS outcome
    FROM files
)
SELECT object_key, table_name, outcome, if(outcome = 'loaded', row_count, 0) AS rows_loaded
FROM judged"""

LOAD_UNTIL_FIRST_FAILURE = f"""
WITH outcomes AS (
    SELECT *, min(object_key) FILTER (WHERE outcome NOT IN ('loaded', 'skipped')) OVER () AS stop
    FROM ({LOAD_LANDING_FILES}) WHERE outcome <> 'ignored'
)
SELECT object_key,
    CASE WHEN object_key = stop THEN 'failed' WHEN object_key > stop THEN 'blocked'
        ELSE outcome END AS state,
    CASE WHEN object_key = stop THEN outcome END AS error,
    if(state = 'loaded', rows_loaded, 0) AS rows_loaded
FROM outcomes"""


def loaded_rows(entity: Entity) -> str:
    typed_columns = ", ".join(
        f"{_typed_value(field)} AS {field.name}" for field in entity.fields
    )
    return f"""SELECT object_key, row_no, {typed_columns} FROM landed_{entity.name}
WHERE object_key IN (
    SELECT object_key FROM ({LOAD_LANDING_FILES})
    WHERE outcome = 'loaded' AND table_name = '{entity.name}'
)"""


LOAD_CUSTOMERS = loaded_rows(CUSTOMERS)
LOAD_ACCOUNTS = loaded_rows(ACCOUNTS)
LOAD_TRANSACTIONS = f"SELECT *, {utc_month('created_at')} AS txn_month FROM ({loaded_rows(TRANSACTIONS)})"

REPAIR_TRANSACTION_AMOUNTS = f"""
WITH forms AS (
    SELECT object_key, row_no, coalesce({is_number("amount")}, false) AS numeric,
        {number("amount")} AS as_number,
        CASE WHEN regexp_full_match(amount, '[A-Za-z0-9+/]+={{0,2}}')
            THEN hex(TRY(from_base64(amount))) END AS hex_digits,
        coalesce(len(hex_digits) <= 16, false) AS encoded
    FROM landed_transactions
),
exact AS (
    SELECT *, CASE WHEN numeric THEN as_number WHEN encoded THEN 0.01 * CAST(
        CAST('0x' || hex_digits AS UBIGINT)
            - if(hex_digits >= '8', CAST(1 AS HUGEINT) << (4 * len(hex_digits)), 0)
        AS DECIMAL(20, 0)) END AS exact_amount
    FROM forms
)
SELECT object_key, row_no, {cents("exact_amount")} AS amount,
    CASE WHEN amount IS NULL THEN 'unreadable' WHEN numeric THEN 'number' ELSE 'base64'
        END AS method,
    numeric AND encoded AS ambiguous
FROM exact"""

_DEFAULTS = {
    "balance": "'0'",
    "currency": "'USD'",
    "status": "'COMPLETED'",
    "created_at": "strftime(make_timestamp(epoch_us(modified_at)), '%Y-%m-%dT%H:%M:%S.%fZ')",
}


def _rows_with_defaults(entity: Entity) -> str:
    missing_checks = {
        n: f"NOT list_contains(present, '{n}')"
        for n in _DEFAULTS
        if n in entity.columns
    }
    values = (
        (
            f"if({missing_checks[name]}, {default}, {name})"
            if name in missing_checks
            else "CAST(NULL AS VARCHAR)"
        )
        for name, default in _DEFAULTS.items()
    )
    return f"""SELECT '{entity.name}' AS table_name, object_key, row_no,
        {", ".join(f"{value} AS {name}" for value, name in zip(values, _DEFAULTS))},
        {" + ".join(f"CAST({check} AS INTEGER)" for check in missing_checks.values())} AS defaults_used
    FROM landed_{entity.name} JOIN named USING (object_key) WHERE file_columns IS NOT NULL"""


FILL_COLUMN_DEFAULTS = f"WITH {_FILES} {union(map(_rows_with_defaults, ENTITIES))}"

DISCOVER_NEW_FILES = f"""WITH {_FILES}
SELECT object_key, table_name, nullif(etag, '') AS etag,
    CASE WHEN coalesce(files.etag, '') = '' THEN 'no_etag'
        WHEN object_key IN (SELECT object_key FROM loaded_objects) THEN 'changed'
        ELSE 'new' END AS reason,
    size_bytes
FROM files WHERE table_name IS NOT NULL AND (loaded_at IS NULL OR files.etag = '')"""

LANDING_SCHEMA_CHECK = f"""WITH {_FILES}
SELECT object_key, table_name, coalesce(array_to_string(missing, ','), '') AS missing_columns,
    coalesce(array_to_string(
        list_sort([c FOR c IN present IF NOT list_contains(required, c)]), ','
    ), '') AS extra_columns,
    row_count, len(missing) = 0 AND size_bytes <> 0 AND row_count > 0 AS usable
FROM files WHERE table_name IS NOT NULL"""

LOAD_LEDGER_AUDIT = """
SELECT l.object_key, count(*) AS records, count(DISTINCT l.etag) AS etags,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
    CASE WHEN count(o.object_key) = 0 THEN 'gone'
        WHEN bool_or(trim(o.etag, '"') = l.etag) THEN 'current' ELSE 'rewritten' END AS state
FROM loaded_objects l LEFT JOIN landing_objects o ON o.object_key = l.object_key
GROUP BY l.object_key"""

LOAD_BACKLOG = f"""WITH {_FILES}
SELECT table_name, {utc_date("modified_at")} AS modified_date, count(*) AS files,
    {count("loaded_at IS NULL")} AS waiting_files,
    CAST(sum(if(loaded_at IS NULL, size_bytes, 0)) AS BIGINT) AS waiting_bytes,
    min(modified_at) FILTER (WHERE loaded_at IS NULL) AS oldest_waiting,
    max(epoch_us(loaded_at) - epoch_us(modified_at)) AS max_delay_us
FROM files WHERE table_name IS NOT NULL GROUP BY ALL"""

VERIFY_LOADED_FILES = union(
    f"""SELECT '{name}' AS table_name, object_key, count(*) AS row_count,
        {count("row_id IS NULL")} AS unreadable_rows,
        {count("row_id IS NOT NULL AND NOT stored")} AS missing_rows
    FROM (
        SELECT *, row_id IN (SELECT b.id FROM bank_{name} b) AS stored
        FROM (SELECT object_key, {truncate_to_bigint(number("id"))} AS row_id FROM landed_{name})
    )
    WHERE object_key IN (SELECT object_key FROM loaded_objects) GROUP BY ALL"""
    for name in ENTITY_NAMES
)

PROFILE_LANDED_COLUMNS = union(
    f"""SELECT '{entity.name}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
        {count(f"{name} IS NULL")} AS null_count, {count(f"trim({name}, ' ') = ''")} AS blank_count,
        count(DISTINCT {name}) AS distinct_count,
        CAST(max(length({name})) AS INTEGER) AS max_length
    FROM landed_{entity.name}"""
    for entity in ENTITIES
    for name in entity.columns
)

LAYER_ROW_COUNTS = union(
    f"""SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS row_count,
        count(DISTINCT {distinct_key}) AS distinct_count FROM {source}"""
    for name in ENTITY_NAMES
    for layer, distinct_key, source in [
        (
            "stream",
            "(topic, partition_no, msg_offset)",
            f"change_messages WHERE split_part(topic, '.', -1) = '{name}'",
        ),
        ("landing", "object_key", f"landed_{name}"),
        ("warehouse", "id", f"bank_{name}"),
    ]
)

COMPACT_TRANSACTIONS = f"""
SELECT {utc_month("created_at")} AS txn_month, CAST(sum(copies) AS BIGINT) AS rows_before,
    count(*) AS rows_after, count(DISTINCT id) AS transactions, {total("amount")} AS total_amount
FROM (SELECT id, lsn, created_at, amount, count(*) AS copies FROM bank_transactions GROUP BY ALL)
GROUP BY ALL"""
