"""Tests for text parsing against Python's exact decimal arithmetic and selected edge cases."""

from datetime import UTC, date, datetime
from decimal import ROUND_HALF_EVEN, Context, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from tellerlake.functions import parsing, times
from tests.support import encode_integer, collect_sorted_rows

HIGH_PRECISION_CONTEXT = Context(prec=500)


def evaluate_expression(spark, expression: str, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(collect_sorted_rows(df.select("text", expr(expression))))


def exact_money(number: Decimal) -> Decimal | None:
    rounded = number.quantize(Decimal("0.01"), ROUND_HALF_EVEN, HIGH_PRECISION_CONTEXT)
    return rounded if HIGH_PRECISION_CONTEXT.abs(rounded) < 10**16 else None


def to_bigint_or_none(number: Decimal) -> int | None:
    return int(number) if -(2**63) <= int(number) < 2**63 else None


numbers = st.from_regex(
    r" ?[+-]?([0-9]{1,22}|[059]{0,20}\.[0459]{1,45}|[0-9]{1,3}\.)([eE][+-]?[0-4]?[0-9])? ?",
    fullmatch=True,
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(numbers, min_size=40, max_size=80))
def test_numeric_parsing_matches_python_decimal(spark, texts):
    assert evaluate_expression(spark, parsing.parse_money("text"), texts) == {
        text: exact_money(Decimal(text)) for text in texts
    }
    assert evaluate_expression(spark, parsing.parse_id("text"), texts) == {
        text: to_bigint_or_none(Decimal(text)) for text in texts
    }


def test_parse_money_edge_cases(spark):
    expected = {
        "2.665": "2.66",
        "2.675": "2.68",
        "-2.665": "-2.66",
        "0.005": "0.00",
        "0.005" + "0" * 60 + "1": "0.01",
        "0.014" + "9" * 60: "0.01",
        "0" * 60 + "5": "5.00",
        "5" + "0" * 60 + "e-60": "5.00",
        "9999999999999999.994": "9999999999999999.99",
        "9999999999999999.995": None,
        "0e999999999999": "0.00",
        "1e-999999999999": "0.00",
        "1e" + "9" * 400: None,
    }
    assert evaluate_expression(spark, parsing.parse_money("text"), expected) == {
        text: value and Decimal(value) for text, value in expected.items()
    }


def test_ids_are_truncated_toward_zero(spark):
    expected = {
        "7.9": 7,
        "7." + "9" * 50: 7,
        "-0.9": 0,
        "9223372036854775807.9": 2**63 - 1,
        "9223372036854775808": None,
        "-9223372036854775808": -(2**63),
    }
    assert evaluate_expression(spark, parsing.parse_id("text"), expected) == expected


def test_non_numeric_text_is_rejected(spark):
    texts = ["", " ", ".", "-", "e5", "1e", "1d", "1,5", "1 2", "\t1", "1\n"]
    texts += ["NaN", "inf", "0x1", "٣"]
    assert not any(
        evaluate_expression(spark, parsing.is_number("text"), texts).values()
    )
    assert set(
        evaluate_expression(spark, parsing.parse_money("text"), texts).values()
    ) == {None}


def test_decodes_binary_decimals_of_varying_length_and_sign(spark):
    integers = [
        sign * 2**bits + offset
        for bits in range(0, 120, 7)
        for sign in (1, -1)
        for offset in (-1, 0)
    ]
    integers_by_text = {encode_integer(integer): integer for integer in integers}
    for scale in (-1, 0, 2, 4, 21):
        decimal_text_expr = parsing.binary_decimal_text(
            parsing.base64_bytes("text"), str(scale)
        )
        money_expr = parsing.let(
            number=decimal_text_expr, result=parsing.parse_money("number")
        )
        assert evaluate_expression(spark, money_expr, integers_by_text) == {
            text: exact_money(HIGH_PRECISION_CONTEXT.scaleb(integer, -scale))
            for text, integer in integers_by_text.items()
        }


def test_only_padded_standard_base64_is_decoded(spark):
    invalid_texts = [
        "",
        "MDk",
        "MDk==",
        " MDk=",
        "MD k",
        "MDk=\n",
        "_w==",
        "====",
        "A===",
        "MD=k",
        "?",
    ]
    decoded = evaluate_expression(
        spark, parsing.base64_bytes("text"), [*invalid_texts, "MDk="]
    )
    assert decoded == {**dict.fromkeys(invalid_texts), "MDk=": b"09"}


def test_parses_only_valid_timestamps(spark):
    noon = datetime(2024, 3, 10, 12, tzinfo=UTC)
    expected = {
        "2024-03-10T12:00:00Z": noon,
        "2024-03-10 12:00:00": noon,
        " 2024-03-10T12:00 ": noon,
        "2024-03-10T14:00+02": noon,
        "2024-03-10T06:30:00-0530": noon,
        "2024-03-10T12:00:00.1234569Z": noon.replace(microsecond=123456),
        "20240310T120000Z": noon,
        "20240310T1730+0530": noon,
        "2024-03-10T12Z": noon,
        "2024-03-10T13+01": noon,
        "2024-03-10T12:00:00,5Z": noon.replace(microsecond=500_000),
        "2024-03-10": noon.replace(hour=0),
        "2024-03-10 02:30:00": noon.replace(hour=2, minute=30),
        "1710072000000001999": noon.replace(microsecond=1),
    }
    invalid_texts = [
        "",
        "now",
        "2024-03",
        "12:00:00",
        "2024-3-1",
        "2023-02-29",
        "2024-03-10T24:00:00",
    ]
    invalid_texts += [
        "2024-03-10T12:00:00 UTC",
        "2024-03-10Z",
        "-1",
        "9" * 19,
        "0000-01-01",
    ]
    invalid_texts += ["2024-0310", "2024-03-10T1200:00", "2024-03-10T1", "20240230T12Z"]
    parsed = evaluate_expression(
        spark, parsing.parse_instant("text"), [*expected, *invalid_texts]
    )
    assert parsed == {**expected, **dict.fromkeys(invalid_texts)}


def test_time_functions_use_utc_for_pre_epoch_timestamps(spark):
    result_df = spark.sql("SELECT timestamp_micros(-1) AS t").select(
        times.utc_date("t"),
        times.utc_month("t"),
        times.floor_timestamp("t"),
        times.floor_timestamp("t", times.HOUR),
        times.format_iso_timestamp("t"),
    )
    assert collect_sorted_rows(result_df) == [
        (
            date(1969, 12, 31),
            196912,
            datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
            datetime(1969, 12, 31, 23, tzinfo=UTC),
            "1969-12-31T23:59:59.999999Z",
        )
    ]
