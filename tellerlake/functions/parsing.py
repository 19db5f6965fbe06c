"""Strict parsers for IDs, monetary amounts and timestamps, with no floating-point precision loss.

Each function takes and returns a Spark SQL expression string; pass the result to ``F.expr``. The
expressions are large and applied to many columns, so building them as strings takes one JVM call
instead of hundreds. Unparseable input returns null and never raises an error.
"""

from __future__ import annotations

from tellerlake.functions.basics import Sql, let
from tellerlake.schemas import MONEY

# Numbers keep three exact decimal places plus a sticky digit that is non-zero if any later digit
# is. That is enough to truncate or round to cents with the same result as at full precision.
_EXACT_DECIMAL_TYPE = "decimal(38,4)"

_SHORT_NUMBER = r"\A-?\d{1,19}(?:\.\d{1,4}|[eE]-?[0-4])?\z"
_NUMBER = r"\A *([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d+))? *\z"
_BASE64 = r"\A[A-Za-z0-9+/]+={0,2}\z"
_DIGITS = r"\A *\d+ *\z"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_OFFSET = r"Z|[+-]\d\d(?::?\d\d)?"
_FULL_TIMESTAMP = rf"\A{_DATE}T\d\d:\d\d:\d\d(?:\.\d+)?(?:{_OFFSET})\z"
# Within the date or the time, separators must be either all present or all omitted.
_ISO_8601 = (
    r"\A *(?!0000)(?<year>\d{4})(?<dash>-?)(?<month>\d\d)\k<dash>(?<day>\d\d)"
    r"(?:[T ](?<hour>\d\d)"
    r"(?:(?<colon>:?)(?<minute>\d\d)(?:\k<colon>(?<second>\d\d)(?:[.,](?<fraction>\d+))?)?)?"
    rf"(?<offset>{_OFFSET})?)? *\z"
)
_ISO_PARTS = "${year}-${month}-${day},${hour},${minute},${second},${fraction},${offset}"


def is_number(text: Sql) -> Sql:
    """Check if text is a finite decimal number, allowing a sign, exponent and outer spaces."""
    return _matches(text, _NUMBER)


def parse_id(text: Sql) -> Sql:
    """Parse a number as bigint, truncating toward zero. Return null on overflow."""
    truncated = f"try_cast({_parse_number(text)} AS bigint)"
    return f"IF({_matches(text, _DIGITS)}, try_cast({text} AS bigint), {truncated})"


def parse_money(text: Sql) -> Sql:
    """Parse an amount, rounding half-even to cents. Return null for magnitudes of 1e16 or more."""
    return f"try_cast(bround({_parse_number(text)}, 2) AS {MONEY})"


def base64_bytes(text: Sql) -> Sql:
    """Decode standard padded base64 to bytes. Whitespace is not allowed."""
    return f"IF(length({text}) % 4 = 0 AND {_matches(text, _BASE64)}, unbase64({text}), NULL)"


def binary_decimal_text(unscaled_bytes: Sql, scale: Sql) -> Sql:
    """Format a signed big-endian integer (up to 38 digits) and its scale as text, e.g. 12345e-2."""
    decimal_expr = """aggregate(
        regexp_extract_all(hex_digits, '(.)'),
        CAST(IF(hex_digits >= '8', -1, 0) AS decimal(38,0)),
        (so_far, digit) -> try_add(try_multiply(so_far, 16), int(conv(digit, 16, 10)))
    )"""
    int64_expr = "conv(lpad(hex_digits, 16, IF(hex_digits >= '8', 'F', '0')), 16, -10)"
    unscaled_value = let(
        hex_digits=f"hex({unscaled_bytes})",
        result=f"IF(length(hex_digits) <= 16, {int64_expr}, string({decimal_expr}))",
    )
    return f"concat({unscaled_value}, 'e', string(-bigint({scale})))"


def parse_iso(text: Sql) -> Sql:
    """Parse an ISO-8601 calendar date or datetime, truncated to microseconds. Defaults to UTC.

    Spark's built-in cast also accepts bare years, times of day and zone names, and assumes the
    session time zone. The format is therefore validated, and missing parts filled in, first.
    """
    normalized = let(
        part=_extract_groups(text, _ISO_8601, _ISO_PARTS),
        result="""concat(
            part[0], 'T', rpad(part[1], 2, '0'), ':', rpad(part[2], 2, '0'), ':',
            rpad(part[3], 2, '0'), '.', rpad(part[4], 6, '0'), IF(part[5] = '', 'Z', part[5])
        )""",
    )
    return f"""try_cast(CASE
        WHEN {_matches(text, _FULL_TIMESTAMP)} THEN {text}
        WHEN {_matches(text, _ISO_8601)} THEN {normalized}
    END AS timestamp_ltz)"""


def parse_instant(text: Sql) -> Sql:
    """Parse a timestamp like ``parse_iso``, but treat digit-only input as epoch nanoseconds."""
    from_nanoseconds = f"timestamp_micros(try_cast({text} AS bigint) DIV 1000)"
    return f"IF({_matches(text, _DIGITS)}, {from_nanoseconds}, {parse_iso(text)})"


def _parse_number(text: Sql) -> Sql:
    """Parse a number as a decimal, casting short numbers directly.

    A cast would round other numbers, so their decimal point is shifted with string operations. The
    shift is clamped to the range that can affect the result, so extreme exponents add no cost.
    """
    fallback_expr = let(
        part=_extract_groups(text, _NUMBER),
        digits="concat(part[1], part[2])",
        exponent="IF(part[3] = '', 0, double(part[3]))",
        point="int(least(greatest(length(part[1]) + exponent, -4), length(digits) + 40))",
        fraction="concat(repeat('0', -point), substr(digits, greatest(point, 0) + 1))",
        result=rf"""try_cast(concat(
            part[0], '0', rpad(digits, greatest(point, 0), '0'),
            '.', rpad(fraction, 3, '0'), IF(substr(fraction, 4) RLIKE '[1-9]', '1', '0')
        ) AS {_EXACT_DECIMAL_TYPE})""",
    )
    return f"""CASE
        WHEN {_matches(text, _SHORT_NUMBER)} THEN try_cast({text} AS {_EXACT_DECIMAL_TYPE})
        WHEN {is_number(text)} THEN {fallback_expr}
    END"""


def _matches(text: Sql, pattern: str) -> Sql:
    return f"({text} RLIKE r'{pattern}')"


def _extract_groups(text: Sql, pattern: str, groups: str = "$1,$2,$3,$4") -> Sql:
    """Extract capture groups from a full-string match as an array, with '' for unmatched groups."""
    return (
        f"split(regexp_replace({text}, r'{pattern}', {_escaped_literal(groups)}), ',')"
    )


def _escaped_literal(text: str) -> Sql:
    """Build a string literal that protects ``${name}`` from Spark's variable substitution."""
    return "'" + text.replace("${", "$' '{") + "'"
