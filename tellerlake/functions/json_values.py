"""Strict accessors for JSON stored as VARIANT. Type mismatches return null rather than coercing.

As in ``parsing``, these functions take and return Spark SQL expression strings.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tellerlake.functions.basics import Sql, let

# Strings and numbers over these limits can cause Spark's parser to reject the whole document.
MAX_STRING_CHARS = 9_999_999
MAX_NUMBER_CHARS = 990

_STRING_CHAR = r'(?:[^"\\]|\\.)'
_NUMBER_CHAR = r"[-+.\deE]"
_WITHIN_LIMIT_TOKENS = (
    rf'(?:"{_STRING_CHAR}{{0,{MAX_STRING_CHARS}}}+"|[^-"\d]'
    rf"|{_NUMBER_CHAR}{{1,{MAX_NUMBER_CHARS}}}+(?!{_NUMBER_CHAR}))*+"
)
_OVERSIZE_VALUE = rf'"{_STRING_CHAR}*+"|-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?'


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark only exposes this as a config."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_document(text: Sql) -> Sql:
    """Parse exactly one JSON value from valid UTF-8 text into element 0 of a variant array.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array ending with its own hash, a sentinel the input cannot forge. If parsing fails, it is
    retried once with oversized values replaced by null.
    """
    sanitized_json = rf"regexp_replace(body, r'\G({_WITHIN_LIMIT_TOKENS})(?:{_OVERSIZE_VALUE})', '$1null')"
    parse_expr = f"try_parse_json(concat('[', IF(again, {sanitized_json}, body), ',', mark, ']'))"
    return let(
        body=f"try_validate_utf8({text})",
        mark="string(xxhash64(body))",
        parsed=f"""aggregate(
            array(false, true), CAST(NULL AS variant), (found, again) -> coalesce(found, {parse_expr})
        )""",
        result="IF(try_variant_get(parsed, '$[1]', 'string') = mark, parsed, NULL)",
    )


def quote_number(text: Sql, key: str) -> Sql:
    """Quote the numeric value of ``key`` in JSON text, preserving its exact digits."""
    return rf"""regexp_replace({text}, r'("{key}"\s*:\s*)(-?\d[\d.eE+-]*)', '$1"$2"')"""


def json_integer(value: Sql) -> Sql:
    return (
        f"IF(schema_of_variant({value}) = 'BIGINT', try_cast({value} AS bigint), NULL)"
    )


def json_string(value: Sql) -> Sql:
    return f"IF(schema_of_variant({value}) = 'STRING', CAST({value} AS string), NULL)"


def json_kind(value: Sql) -> Sql:
    """Return the JSON type name: string, number, boolean, null, object or array."""
    return let(
        type_name=f"substring_index(schema_of_variant({value}), '<', 1)",
        result="""CASE
            WHEN type_name IN ('STRING', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN lower(type_name)
            WHEN type_name = 'VOID' THEN 'null'
            ELSE 'number'
        END""",
    )
