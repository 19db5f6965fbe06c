"""Decode CDC messages into typed rows, in both batch and streaming queries.

A message's value is JSON. Its envelope is the ``payload`` field if that is an object, and
otherwise the whole value. The envelope has ``op``, the row ``before`` and ``after`` the change,
and ``source`` with the database's log sequence number (LSN).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, substring_index

from tellerlake.functions.basics import Sql, let
from tellerlake.functions.json_values import (
    allow_duplicate_keys,
    json_integer,
    json_string,
    parse_document,
    quote_number,
)
from tellerlake.functions.parsing import (
    base64_bytes,
    binary_decimal_text,
    parse_iso,
    parse_money,
)
from tellerlake.schemas import ENTITY_NAMES, Entity, FieldKind

# Operation codes of the change feed.
INSERT = "c"
UPDATE = "u"
DELETE = "d"
SNAPSHOT = "r"

# The logical type that a message's schema declares for binary-encoded monetary values.
BINARY_DECIMAL = "org.apache.kafka.connect.data.Decimal"

_ENVELOPE_SCHEMA = (
    "struct<op: variant, before: struct<id: variant>, after: map<string, variant>, "
    "source: struct<lsn: variant, txId: variant, ts_ms: variant>>"
)
_FIELD_DECLARATION_SCHEMA = "struct<field: string, type: string, name: string, parameters: struct<scale: string>>"


def topic_table() -> Column:
    """Extract the table name from the last dot-separated segment of the topic."""
    return substring_index("topic", ".", -1)


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """Add each message's ``table_name`` and envelope fields. No row is dropped.

    ``well_formed`` indicates whether the value is one JSON object. ``after`` maps field names to
    variants. ``op``, ``before_id``, ``lsn``, ``tx_id`` and ``committed_ms`` are typed.
    """
    allow_duplicate_keys(messages.sparkSession)
    parse_expr = let(
        document=parse_document("string(msg_value)"),
        result=f"""named_struct('document', document, 'envelope', coalesce(
            try_variant_get(document, '$[0].payload', '{_ENVELOPE_SCHEMA}'),
            try_variant_get(document, '$[0]', '{_ENVELOPE_SCHEMA}')
        ))""",
    )
    # Filters are not pushed through a generator, so each message is parsed exactly once.
    parsed = messages.selectExpr("*", f"inline(array({parse_expr}))")
    return parsed.withColumn("table_name", topic_table()).selectExpr(
        "* EXCEPT (envelope)",
        "envelope IS NOT NULL AS well_formed",
        "envelope.after",
        f"{json_string('envelope.op')} AS op",
        f"{json_integer('envelope.before.id')} AS before_id",
        f"{json_integer('envelope.source.lsn')} AS lsn",
        f"{json_integer('envelope.source.txId')} AS tx_id",
        f"{json_integer('envelope.source.ts_ms')} AS committed_ms",
    )


def is_landable() -> Column:
    """Check whether a parsed message belongs to a captured table and has an after-image to land."""
    return col("table_name").isin(ENTITY_NAMES) & expr("(size(after) > 0) IS TRUE")


def decode(messages: DataFrame, entity: Entity) -> DataFrame:
    """Parse the entity's messages and extract its typed columns from the after-image.

    Values that are missing, of the wrong type or too large become null.
    """
    raw, parsed = {}, {}
    for field in entity.fields:
        name, value = field.name, f"after['{field.name}']"
        raw[name] = (
            json_integer(value) if field.kind is FieldKind.ID else json_string(value)
        )
        if field.kind is FieldKind.TIME:
            parsed[name] = parse_iso(name)
        elif field.kind is FieldKind.MONEY:
            raw[name], parsed[name] = _decode_money_text(entity, name), parse_money(
                name
            )
    # The first predicate is redundant, but it can be pushed down to Parquet to skip other topics.
    is_entity_topic = col("topic").endswith(entity.name) & (
        topic_table() == entity.name
    )
    return (
        parse_envelopes(messages.filter(is_entity_topic))
        .withColumns({name: expr(sql) for name, sql in raw.items()})
        .withColumns({name: expr(sql) for name, sql in parsed.items()})
    )


def extract_after_images(messages: DataFrame, entity: Entity) -> DataFrame:
    """Return the entity's deliveries that have an after-image, with ``op``, ``lsn`` and fields."""
    images = decode(messages, entity).filter(is_landable())
    return images.select(*messages.columns, "op", "lsn", *entity.columns)


def extract_row_changes(messages: DataFrame, entity: Entity) -> DataFrame:
    """Return the entity's changes that have a row ID and an LSN, including deletes.

    The result has the entity's columns, ``lsn``, ``deleted``, and ``position``, which orders a
    row's changes even when one was redelivered at a new offset.
    """
    return (
        decode(messages, entity)
        .selectExpr(
            f"IF(op = '{DELETE}', before_id, id) AS id",
            *(name for name in entity.columns if name != "id"),
            "lsn",
            f"op <=> '{DELETE}' AS deleted",
            "struct(lsn, msg_offset, partition_no, topic) AS position",
        )
        .filter("id IS NOT NULL AND lsn IS NOT NULL")
    )


def _decode_money_text(entity: Entity, name: str) -> Sql:
    """Decode a monetary field to a decimal string, using the encoding in the message's schema."""
    scale = "try_cast(coalesce(declared.parameters.scale, '0') AS int)"
    from_bytes = binary_decimal_text(base64_bytes("string(money)"), scale)
    return let(
        money=f"after['{name}']",
        kind="schema_of_variant(money)",
        declared=_field_schema(name, usual_place=entity.columns.index(name)),
        result=f"""CASE
            WHEN declared.type = 'bytes' AND declared.name = '{BINARY_DECIMAL}' THEN
                IF(kind = 'STRING', {from_bytes}, NULL)
            WHEN kind = 'BIGINT' OR kind LIKE 'DECIMAL%' THEN string(money)
            WHEN kind = 'DOUBLE' THEN {_raw_number_text(name)}
        END""",
    )


def _field_schema(name: str, usual_place: int) -> Sql:
    """Look up the declaration of an ``after`` field in the message's schema.

    A full search costs as much as parsing the message, so index ``usual_place`` is tried first.
    """
    sections_schema = (
        f"array<struct<field: string, fields: array<{_FIELD_DECLARATION_SCHEMA}>>>"
    )
    full_search = let(
        sections=f"try_variant_get(document, '$[0].schema.fields', '{sections_schema}')",
        entries="get(filter(sections, section -> section.field = 'after'), 0).fields",
        result=f"get(filter(entries, entry -> entry.field = '{name}'), 0)",
    )
    path = "$[0].schema.fields[1]"
    path_is_after = f"try_variant_get(document, '{path}.field', 'string') = 'after'"
    return let(
        usual=f"try_variant_get(document, '{path}.fields[{usual_place}]', '{_FIELD_DECLARATION_SCHEMA}')",
        result=f"IF(usual.field = '{name}' AND {path_is_after}, usual, {full_search})",
    )


def _raw_number_text(name: str) -> Sql:
    """Extract the original text of a number in the after-image.

    A variant stores plain numbers exactly, but converts scientific notation to a double. The few
    affected messages are parsed again with the number quoted.
    """
    return let(
        quoted=f"try_parse_json({quote_number('string(msg_value)', name)})",
        result=f"""coalesce(
            try_variant_get(quoted, '$.payload.after.{name}', 'string'),
            try_variant_get(quoted, '$.after.{name}', 'string')
        )""",
    )
