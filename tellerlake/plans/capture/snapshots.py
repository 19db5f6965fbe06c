"""Bootstrap a CDC feed with an initial snapshot of an existing table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, pmod, struct, to_json

from tellerlake.functions.times import format_iso_timestamp
from tellerlake.operators.frames import named_struct
from tellerlake.plans.capture.envelopes import SNAPSHOT
from tellerlake.schemas import Entity, FieldKind

DEFAULT_TOPIC_PREFIX = "core.public"


def build_snapshot_messages(
    source_df: DataFrame,
    entity: Entity,
    topic_prefix: str = DEFAULT_TOPIC_PREFIX,
    num_partitions: int = 3,
    lsn: int = 0,
) -> DataFrame:
    """Build one snapshot message per row, in the landing job's input schema.

    ``source_df`` may come from any reader, such as a partitioned JDBC scan. All messages share the
    log position ``lsn`` at which the table was read. The row's id is used as the offset because it
    is unique and needs no shuffle to assign.
    """
    after_image = {
        field.name: (
            format_iso_timestamp(field.name)
            if field.kind is FieldKind.TIME
            else col(field.name)
        )
        for field in entity.fields
    }
    envelope = named_struct(
        before=lit(None).cast("string"),
        after=named_struct(**after_image),
        source=named_struct(table=entity.name, lsn=lsn),
        op=SNAPSHOT,
    )
    value = to_json(named_struct(payload=envelope), {"ignoreNullFields": "false"})
    return source_df.select(
        lit(f"{topic_prefix}.{entity.name}").alias("topic"),
        pmod(F.hash("id"), num_partitions).alias("partition_no"),
        col("id").cast("bigint").alias("msg_offset"),
        to_json(struct("id")).cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
        current_timestamp().alias("received_at"),
    )
