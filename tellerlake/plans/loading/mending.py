"""Repair landed rows for loading: fill missing columns, decode amounts and handle schema drift."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    assert_true,
    coalesce,
    col,
    concat,
    exists,
    expr,
    lit,
    lower,
    when,
)

from tellerlake.functions.parsing import base64_bytes, binary_decimal_text, is_number
from tellerlake.functions.times import format_iso_timestamp
from tellerlake.operators.frames import named_struct
from tellerlake.operators.skew import salted_join
from tellerlake.plans.loading.rules import parse_value
from tellerlake.schemas import ENTITIES, LINEAGE_COLUMNS, Entity, Field, FieldKind
from tellerlake.sources.landing import CatalogedLanding, FolderLanding

_AMOUNT_SCALE = 2
_AMOUNT_MAX_BYTES = 8

# Checksums and commit logs apply only to the original files, so they must not be copied.
_SPARK_METADATA_PATTERN = r"(^|/)(\.[^/]*\.crc$|_spark_metadata/)"


def column_defaults() -> Mapping[str, Column]:
    """Return declared defaults as strings. ``created_at`` uses its upper bound, the file mtime."""
    return {
        "balance": lit("0"),
        "currency": lit("USD"),
        "status": lit("COMPLETED"),
        "created_at": format_iso_timestamp("modified_at"),
    }


def fill_defaults(df: DataFrame, entity: Entity, objects: DataFrame) -> DataFrame:
    """Fill columns missing from the source file with defaults and add a ``defaults_used`` count.

    Columns present in the file keep their values, including nulls. Rows from files with an unknown
    schema are dropped.
    """
    defaults = {
        name: value
        for name, value in column_defaults().items()
        if name in entity.columns
    }
    file_columns = array_compact("file_columns.column_name")
    file_defaults = {
        name: when(~array_contains(file_columns, name), defaults[name])
        for name in defaults
    }
    files = objects.filter(col("file_columns").isNotNull()).select(
        "object_key", named_struct(**file_defaults).alias("fill")
    )
    fill_values = {name: col("fill")[name] for name in defaults}
    return (
        salted_join(df, files, "object_key")
        .withColumns(
            {name: coalesce(value, col(name)) for name, value in fill_values.items()}
        )
        .withColumn(
            "defaults_used",
            sum(value.isNotNull().cast("int") for value in fill_values.values()),
        )
        .drop("fill")
    )


def repair_amounts(df: DataFrame, column: str = "amount") -> DataFrame:
    """Decode base64 amounts to decimal strings and add ``method`` and ``ambiguous`` columns.

    Values such as 1234 that are both numeric and valid base64 are parsed as numbers and flagged as
    ambiguous. Unparseable values are left unchanged.
    """
    raw_bytes = base64_bytes(column)
    is_numeric = col("_numeric")
    is_encoded = col("_encoded")
    amount = col("_money")
    decoded = expr(binary_decimal_text(raw_bytes, str(_AMOUNT_SCALE)))
    method = (
        when(amount.isNull(), "unreadable")
        .when(is_numeric, "number")
        .otherwise("base64")
    )
    return (
        df.withColumn("_numeric", expr(f"{is_number(column)} IS TRUE"))
        .withColumn(
            "_encoded", expr(f"(length({raw_bytes}) <= {_AMOUNT_MAX_BYTES}) IS TRUE")
        )
        .withColumn("_money", when(is_numeric, col(column)).when(is_encoded, decoded))
        .withColumn("_money", parse_value("_money", FieldKind.MONEY))
        .withColumn(column, coalesce(amount.cast("string"), column))
        .select(
            *df.columns,
            method.alias("method"),
            (is_numeric & is_encoded).alias("ambiguous"),
        )
    )


def repair_files(
    folder: FolderLanding, target: str, column: str = "amount"
) -> DataFrame:
    """Copy a folder to ``target``, decoding base64 amounts, and return ``decoded_rows`` per file.

    Only Parquet files with base64 strings in ``column`` are rewritten, and only those values change.
    Other files are copied byte for byte. A rerun copies any files still missing from the target.
    """
    files = folder.listing().filter(~col("object_key").rlike(_SPARK_METADATA_PATTERN))
    has_string_column = exists(
        "file_columns",
        lambda c: (c.column_name == column) & c.column_type.contains("string"),
    )
    footers = folder.footers(_parquet_files(files)).filter(has_string_column)
    raw_df = folder.text_values(footers, [Field(column, FieldKind.MONEY)], strict=True)
    decoded_df = repair_amounts(raw_df.select(*LINEAGE_COLUMNS, "values.*"), column)
    edits = decoded_df.filter("method = 'base64'").withColumnRenamed(column, "value")
    copied_files = folder.copy_to(target, files, column, edits)
    return copied_files.withColumnRenamed("edited_rows", "decoded_rows")


def with_repaired_money(landing: CatalogedLanding) -> CatalogedLanding:
    """Return a landing zone with the same listing and with balances and amounts decoded."""
    tables = dict(landing.tables)
    for entity in ENTITIES:
        if entity.money_column:
            df = tables[entity.name]
            tables[entity.name] = repair_amounts(df, entity.money_column).select(
                *df.columns
            )
    return CatalogedLanding(landing.listing, tables)


def read_typed(folder: FolderLanding, fields: Sequence[Field]) -> DataFrame:
    """Read all Parquet files under a folder, casting their stored types to a common schema.

    Missing, unparseable and out-of-range values become null, as do negative IDs.
    """
    error_message = concat(lit("Not a Parquet file: "), "object_key")
    footers = folder.footers(_parquet_files(folder.listing())).filter(
        assert_true(~col("unreadable"), error_message).isNull()
    )
    raw_df = folder.text_values(footers, fields, strict=True).select("values.*")
    id_columns = [field.name for field in fields if field.kind is FieldKind.ID]
    typed_df = raw_df.withColumns(
        {field.name: parse_value(field.name, field.kind) for field in fields}
    )
    return typed_df.withColumns(
        {name: when(col(name) >= 0, col(name)) for name in id_columns}
    )


def _parquet_files(files: DataFrame) -> DataFrame:
    return files.filter(
        lower("object_key").endswith(".parquet") & (col("size_bytes") > 0)
    )
