"""Health reports for the CDC feed: dropped messages, offsets, schema drift and lag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    expr,
    inline,
    lit,
    transform,
    try_subtract,
    unix_millis,
    when,
)

from tellerlake.functions.json_values import json_kind
from tellerlake.functions.sketches import merge_salt, merged_quantile, quantile_sketch
from tellerlake.functions.times import utc_date
from tellerlake.operators.frames import named_struct
from tellerlake.plans.capture.envelopes import DELETE, is_landable, parse_envelopes
from tellerlake.schemas import ENTITIES, ENTITY_NAMES, MESSAGE_ID


def find_dropped_messages(messages: DataFrame) -> DataFrame:
    """Return each delivery that produces no landing row, with its raw bytes and ``reason``."""
    reason = (
        when(~col("table_name").isin(ENTITY_NAMES), "unknown_topic")
        .when(col("msg_value").isNull(), "null_value")
        .when(~col("well_formed"), "malformed")
        .when(col("op") == DELETE, "delete")
        .otherwise("empty_after")
    )
    dropped = parse_envelopes(messages).filter(~is_landable())
    return dropped.select(*messages.columns, reason.alias("reason"))


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return each dropped message once, with its raw bytes, reason and delivery count."""
    dropped = find_dropped_messages(messages)
    return dropped.groupBy(*dropped.columns).agg(count("*").alias("deliveries"))


def offset_progress(messages: DataFrame) -> DataFrame:
    """Report the resume offset, replay count and offset gaps for each topic partition."""
    offsets = (
        parse_envelopes(messages)
        .groupBy(*MESSAGE_ID)
        .agg(count("*").alias("deliveries"), bool_or(is_landable()).alias("landed"))
    )
    first_offset = F.min("msg_offset")
    last_offset = F.max("msg_offset")
    return offsets.groupBy("topic", "partition_no").agg(
        (F.max(when(col("landed"), col("msg_offset"))) + 1).alias("next_offset"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        count("*").alias("messages"),
        (F.sum("deliveries") - count("*")).alias("replays"),
        (last_offset - first_offset - (count("*") - 1)).alias("missing_offsets"),
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report each table's present and missing after-image fields, with JSON types and time ranges.

    Messages are first counted per distinct schema. There are few, so the explode stays small.
    """
    field = f"named_struct('field_name', member.key, 'json_kind', {json_kind('member.value')})"
    present_fields = expr(f"transform(map_entries(after), member -> {field})")
    schema_counts = (
        parse_envelopes(messages)
        .filter(is_landable())
        .select(*MESSAGE_ID, "received_at", "table_name", present_fields.alias("shape"))
        .distinct()
        .groupBy("table_name", "shape")
        .agg(
            count("*").alias("messages"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    missing_fields = transform(
        array_except(_expected_fields(), col("shape.field_name")),
        lambda name: named_struct(field_name=name, json_kind="absent"),
    )
    is_expected = array_contains(_expected_fields(), col("field_name"))
    return (
        schema_counts.select("*", inline(concat("shape", missing_fields)))
        .groupBy("table_name", "field_name", "json_kind", is_expected.alias("expected"))
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def capture_lag(messages: DataFrame) -> DataFrame:
    """Report commit-to-broker lag in milliseconds per topic and day, with approximate quantiles."""
    committed_ms = col("committed_ms")
    lags = (
        parse_envelopes(messages)
        .filter(committed_ms.isNotNull())
        .select(
            *MESSAGE_ID,
            utc_date("received_at").alias("received_date"),
            try_subtract(unix_millis("received_at"), committed_ms).alias("lag"),
        )
        .distinct()
    )
    return (
        lags.groupBy("topic", "received_date", merge_salt())
        .agg(
            count("*").alias("n"),
            F.max("lag").alias("top"),
            quantile_sketch("lag").alias("lags"),
        )
        .groupBy("topic", "received_date")
        .agg(
            F.sum("n").alias("messages"),
            F.max("top").alias("max_lag_ms"),
            merged_quantile("lags", 0.5).alias("p50_lag_ms"),
            merged_quantile("lags", 0.99).alias("p99_lag_ms"),
        )
    )


def _expected_fields() -> Column:
    return coalesce(
        *(when(col("table_name") == e.name, lit(e.columns)) for e in ENTITIES)
    )
