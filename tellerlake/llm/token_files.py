"""Read and write a corpus as binary files of Simple-8b encoded token ids.

A file is a sequence of self-contained segments; see ``tasks.segments`` for the format. Segments go
through Spark's text writer, which writes each row's bytes unchanged. Files can therefore be
written to any storage that Spark supports, and task retries do not produce duplicate output.

Rows are not deduplicated. Null text is treated as empty, and null document ids sort first.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from tellerlake.llm.rows import prefix_sums
from tellerlake.llm.tasks import segments
from tellerlake.llm.tokenizing import END_ID, broadcast_tokenizer
from tellerlake.runtime import materialize

# Each segment covers about 4 MB of text, and a reader loads a whole file into memory.
SEGMENTS_PER_FILE = 8


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenizer: str | None = None,
    end_id: int = END_ID,
    segments_per_file: int = SEGMENTS_PER_FILE,
) -> None:
    """Tokenize each ``text``, append ``end_id`` and write to a new directory in ``doc_id`` order."""
    tokenizer_broadcast = broadcast_tokenizer(docs_df.sparkSession, tokenizer)
    encode_segments = partial(
        segments.write, tokenizer=tokenizer_broadcast, end_id=end_id
    )
    sort_keys = ["doc_id", xxhash64("text"), "origin"]
    (
        docs_df.select(
            col("doc_id").cast("bigint"), "text", spark_partition_id().alias("origin")
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text", monotonically_increasing_id().alias("place"))
        .mapInArrow(encode_segments, "segment binary")
        .select(col("segment").cast("string"))
        .write.option("maxRecordsPerFile", segments_per_file)
        .text(path, compression="none", lineSep=segments.END_MARK.decode())
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``place``, ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. ``place`` increases in write order.
    """
    files_df = spark.read.format("binaryFile").load(path).select("content")
    schema = "doc_id bigint, place bigint, n_tokens bigint, ids binary"
    return files_df.mapInArrow(segments.read, schema)


def with_start_offsets(docs_df: DataFrame) -> DataFrame:
    """Add ``start``, each document's token offset. Drop ``ids`` first to avoid materializing it."""
    offsets_df = prefix_sums(
        materialize(docs_df, "stored-documents"), ["place"], col("n_tokens")
    )
    return offsets_df.select("row.*", col("size_before").alias("start"))
