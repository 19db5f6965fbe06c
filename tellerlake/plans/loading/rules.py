"""Validation rules that landed values must pass before they are loaded into the warehouse.

Each validation error has one of three reasons: ``null``, ``unreadable`` or ``range``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from tellerlake.functions.basics import Sql
from tellerlake.functions.parsing import is_number, parse_id, parse_instant, parse_money
from tellerlake.schemas import (
    CURRENCY_LENGTH,
    LINEAGE_COLUMNS,
    Entity,
    Field,
    FieldKind,
)

_PARSERS = {
    FieldKind.ID: parse_id,
    FieldKind.MONEY: parse_money,
    FieldKind.TIME: parse_instant,
    FieldKind.TEXT: str,
}

# Column constraints, checked after parsing and rounding. IDs must also be non-negative.
_CONSTRAINTS = {
    "amount": "amount > 0",
    "currency": f"length(currency) = {CURRENCY_LENGTH}",
}


def parse_value(column: str, kind: FieldKind) -> Column:
    """Parse a raw string column into its warehouse type, returning null where parsing fails."""
    return expr(_PARSERS[kind](column))


def cast_and_validate(df: DataFrame, entity: Entity) -> DataFrame:
    """Cast the entity's columns and attach validation errors without dropping any rows.

    Input columns may be strings or already typed. ``faults`` lists a ``(column_name, reason)`` for
    each invalid value, and ``landed`` preserves the raw values.
    """
    string_columns = {name for name, dtype in df.dtypes if dtype == "string"}
    parsed_columns = {
        f.name: parse_value(f.name, f.kind)
        for f in entity.fields
        if f.name in string_columns
    }
    all_valid = " AND ".join(map(_is_valid, entity.fields))
    errors = ", ".join(
        _validation_error(field, field.name in string_columns)
        for field in entity.fields
    )
    return (
        df.withColumn("landed", struct(*entity.columns))
        .withColumns(parsed_columns)
        .withColumn(
            "faults", expr(f"IF({all_valid}, array(), array_compact(array({errors})))")
        )
    )


def is_invalid() -> Column:
    return expr("size(faults) > 0")


def quarantine_rows(validated_df: DataFrame, entity: Entity) -> DataFrame:
    """Return invalid rows and their raw values in the quarantine schema shared by all tables."""
    map_entries = ", ".join(
        f"'{name}', string(landed.{name})" for name in entity.columns
    )
    return validated_df.filter(is_invalid()).selectExpr(
        f"'{entity.name}' AS table_name",
        *LINEAGE_COLUMNS,
        f"map({map_entries}) AS landed_values",
        "faults",
    )


def _is_valid(field: Field) -> Sql:
    name = field.name
    constraint = (
        f"{name} >= 0"
        if field.kind is FieldKind.ID
        else _CONSTRAINTS.get(name, f"{name} IS NOT NULL")
    )
    return f"(landed.{name} IS NULL OR {constraint})" if field.nullable else constraint


def _validation_error(field: Field, is_string: bool) -> Sql:
    """Build SQL that yields ``(column_name, reason)`` for an invalid value, or null if valid."""
    name = field.name
    raw_value = f"landed.{field.name}"
    is_missing = f"{raw_value} IS NULL"
    is_parseable = f"{name} IS NOT NULL"
    if is_string and field.kind in (FieldKind.ID, FieldKind.MONEY):
        is_missing = f"{is_missing} OR trim({raw_value}) = 'NaN'"
        is_parseable = is_number(raw_value)

    def build_error(reason: str) -> Sql:
        return f"named_struct('column_name', '{name}', 'reason', '{reason}')"

    return f"""CASE
        WHEN {_is_valid(field)} THEN NULL
        WHEN {is_missing} THEN {"NULL" if field.nullable else build_error("null")}
        WHEN {is_parseable} THEN {build_error("range")}
        ELSE {build_error("unreadable")}
    END"""
