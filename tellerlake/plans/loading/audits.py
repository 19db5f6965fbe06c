"""Pre-load and post-load data quality checks on landed rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, lit, trim, when

from tellerlake.functions.basics import count_or_zero
from tellerlake.operators.frames import literal_frame, named_struct, union_all
from tellerlake.operators.skew import salted_join
from tellerlake.plans.bank import Bank
from tellerlake.plans.capture.envelopes import topic_table
from tellerlake.plans.loading.rules import parse_value
from tellerlake.schemas import ENTITIES, ENTITY_NAMES, MESSAGE_ID, FieldKind


def profile_columns(landed: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null, blank and distinct counts and the maximum length of every landed column.

    Each table is scanned once, and value counts are partially aggregated before the shuffle.
    """
    unpivoted = union_all(
        landed[entity.name]
        .withColumn("table_name", lit(entity.name))
        .unpivot("table_name", entity.columns, "column_name", "value")
        for entity in ENTITIES
    )
    all_columns = literal_frame(
        unpivoted.sparkSession,
        (
            named_struct(table_name=e.name, column_name=name)
            for e in ENTITIES
            for name in e.columns
        ),
    )

    def count_rows_where(condition: Column) -> Column:
        return count_or_zero(F.sum(when(condition, col("count"))))

    return (
        union_all([unpivoted.groupBy(*unpivoted.columns).count(), all_columns])
        .groupBy("table_name", "column_name")
        .agg(
            count_rows_where(lit(True)).alias("row_count"),
            count_rows_where(col("value").isNull()).alias("null_count"),
            count_rows_where(trim("value") == "").alias("blank_count"),
            count("value").alias("distinct_count"),
            F.max(length("value")).alias("max_length"),
        )
    )


def verify_loaded(
    landed: Mapping[str, DataFrame], ledger: DataFrame, bank: Bank
) -> DataFrame:
    """For each file in the load ledger, count the rows whose id is missing from the warehouse."""
    recorded_files = ledger.select("object_key").distinct()

    def flag_loaded_rows(name: str) -> DataFrame:
        landed_ids = salted_join(
            landed[name], recorded_files, "object_key", "semi"
        ).select("object_key", "row_no", parse_value("id", FieldKind.ID).alias("id"))
        stored_ids = (
            bank.tables[name].select("id", lit(True).alias("stored")).distinct()
        )
        return salted_join(landed_ids, stored_ids, "id", "left").withColumn(
            "table_name", lit(name)
        )

    return (
        union_all(flag_loaded_rows(name) for name in ENTITY_NAMES)
        .groupBy("table_name", "object_key")
        .agg(
            count("*").alias("row_count"),
            count_if(col("id").isNull()).alias("unreadable_rows"),
            (count("id") - count("stored")).alias("missing_rows"),
        )
    )


def layer_counts(
    messages: DataFrame, landed: Mapping[str, DataFrame], bank: Bank
) -> DataFrame:
    """Count each table's rows in the stream, landing and warehouse layers.

    ``distinct_count`` is the number of distinct messages, files and ids, respectively.
    """

    def count_by_key(
        layer: str, table: Column, df: DataFrame, key_columns: list[str]
    ) -> DataFrame:
        counts = df.groupBy(*key_columns).count()
        return counts.select(
            lit(layer).alias("layer"), table.alias("table_name"), "count"
        )

    entity_messages = messages.filter(topic_table().isin(ENTITY_NAMES))
    layers = ("stream", "landing", "warehouse")
    count_dfs = [
        count_by_key("stream", topic_table(), entity_messages, MESSAGE_ID),
        *(
            count_by_key("landing", lit(name), landed[name], ["object_key"])
            for name in ENTITY_NAMES
        ),
        *(
            count_by_key("warehouse", lit(name), bank.tables[name], ["id"])
            for name in ENTITY_NAMES
        ),
        literal_frame(
            messages.sparkSession,
            (
                named_struct(layer=layer, table_name=name)
                for layer in layers
                for name in ENTITY_NAMES
            ),
        ),
    ]
    return (
        union_all(count_dfs)
        .groupBy("layer", "table_name")
        .agg(
            count_or_zero(F.sum("count")).alias("row_count"),
            count("count").alias("distinct_count"),
        )
    )
