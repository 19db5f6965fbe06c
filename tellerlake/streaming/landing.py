"""Land the change stream as Parquet files under ``<table>/date=YYYY-MM-DD``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tellerlake.functions.times import utc_date
from tellerlake.plans.capture.envelopes import extract_after_images
from tellerlake.plans.capture.monitoring import find_dropped_messages
from tellerlake.schemas import ENTITIES, MESSAGE_ID, Entity
from tellerlake.sources.streams import message_stream
from tellerlake.streaming.sink import triggered

ROWS_PER_FILE = 5_000_000
_POLL_SECONDS = 1


def start_landing(
    spark: SparkSession,
    source: str,
    landing_root: str,
    checkpoint_root: str,
    dead_letter_path: str | None = None,
    trigger_interval: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
    source_options: Mapping[str, str] | None = None,
) -> list[StreamingQuery]:
    """Start one query per table to write its after-images, partitioned by UTC arrival date.

    Rows include their message id, operation and LSN. No shuffle is needed. Spark's file sink logs
    a batch's files before the checkpoint under ``checkpoint_root`` advances, so a restart neither
    loses nor duplicates rows, and an empty batch writes no file. If ``dead_letter_path`` is set,
    an additional query writes dropped messages there, along with the reason they were dropped.
    """
    arrival_date = utc_date("received_at").alias("date")

    def start_parquet_sink(
        name: str, df: DataFrame, output_path: str
    ) -> StreamingQuery:
        writer = (
            df.writeStream.format("parquet")
            .partitionBy("date")
            .option("maxRecordsPerFile", rows_per_file)
            .option("checkpointLocation", f"{checkpoint_root}/{name}")
        )
        return triggered(writer, trigger_interval).start(output_path)

    def start_entity_query(entity: Entity) -> StreamingQuery:
        after_images = extract_after_images(
            message_stream(spark, source, [entity.name], source_options), entity
        )
        landing_df = after_images.select(
            *entity.columns, *MESSAGE_ID, "op", "lsn", arrival_date
        )
        return start_parquet_sink(
            entity.name, landing_df, f"{landing_root}/{entity.name}"
        )

    queries = [start_entity_query(entity) for entity in ENTITIES]
    if dead_letter_path:
        dropped_df = find_dropped_messages(
            message_stream(spark, source, options=source_options)
        )
        queries.append(
            start_parquet_sink(
                "dead_letters", dropped_df.select("*", arrival_date), dead_letter_path
            )
        )
    return queries


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
