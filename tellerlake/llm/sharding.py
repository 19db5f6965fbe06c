"""Cut a corpus, in the order of its ids, into contiguous shards of nearly equal size.

Each document's place in the whole is a prefix sum of sizes, from the totals of the partitions
before it. The whole is cut at equal targets, and a document goes to the shard that its middle byte
falls into. So a shard differs from the mean by no more than the largest document. Only built-in
functions are used.

Every row gets a slot of its own, also a repeated one. Null ids come first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, octet_length

from tellerlake.llm.rows import prefix_sums

SHARDS = 16


def text_size() -> Column:
    """The UTF-8 bytes of ``text``, none if it is null, and one more to end the document."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + 1


def assign_shards(
    docs: DataFrame, shards: int = SHARDS, size: Column | None = None
) -> DataFrame:
    """Add each row's ``shard`` and its gapless ``slot`` there, replacing columns of those names.

    ``size`` is positive, and ``text_size`` by default. All given columns are shuffled, so to plan
    shards without moving the texts, pass only ids and sizes.
    """
    middle = "2 * CAST(size_before AS decimal(20)) + size"
    shard = expr(f"({middle}) * {shards} DIV (2 * total_size)").cast("int")
    summed = prefix_sums(docs, ["doc_id"], text_size() if size is None else size)
    placed = summed.withColumn("shard", shard)
    firsts = placed.groupBy("shard").agg(F.min("rows_before").alias("first_row"))
    slot = col("rows_before") - col("first_row")
    row = col("row").withField("shard", col("shard")).withField("slot", slot)
    return (
        placed.join(broadcast(firsts), "shard").select(row.alias("row")).select("row.*")
    )


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS) -> None:
    """Write documents under ``shard=<n>`` in a new folder; each file is a range of slots."""
    order = ["shard", "slot"]
    ranges = (
        assign_shards(docs, shards)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )
    ranges.write.parquet(folder, partitionBy="shard")
