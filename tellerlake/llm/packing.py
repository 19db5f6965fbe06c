"""Pack documents into training sequences with best-fit bin packing, separating related documents.

Only documents longer than a sequence are split, into full-length pieces and a remainder. Pieces are
distributed by hash into fixed-size groups, so each group reflects the corpus's mix of sources and a
hot source or cluster is spread across all groups. Each group is packed independently. No sequence
contains two pieces from the same source or duplicate cluster.

A null source or cluster never conflicts. A null or negative length is treated as 0, and the
document is still packed. Every row is packed, including duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tellerlake.llm.rows import document_key, prefix_sums, with_component_groups
from tellerlake.llm.simhash import fingerprint, link_fingerprints
from tellerlake.llm.tasks.best_fit import pack_group
from tellerlake.llm.tokenizing import (
    END_ID,
    broadcast_tokenizer,
    token_count,
    token_ids,
)
from tellerlake.runtime import materialize

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 2048


def pack_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    cluster_col: str = "text",
    tokenizer: str | None = None,
) -> DataFrame:
    """Count tokens in rows with ``doc_id``, ``source`` and ``text``, then ``pack`` them.

    Rows with the same value in ``cluster_col`` are duplicates. To also separate near-duplicates,
    pass a column containing their ``component_id``, or use ``pack_separating_near_duplicates``.
    """
    n_tokens = token_count(
        "text", broadcast_tokenizer(docs.sparkSession, tokenizer)
    ).alias("n_tokens")
    return pack(
        docs.select("doc_id", "source", _cluster_id(cluster_col), n_tokens), capacity
    )


def pack_separating_near_duplicates(
    docs: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer: str | None = None
) -> DataFrame:
    """Pack like ``pack_documents``, using SimHash near-duplicate groups as the clusters.

    Groups are joined on the fingerprint, so ids may be duplicated or null and no text is joined.
    """
    n_tokens = token_count(
        "text", broadcast_tokenizer(docs.sparkSession, tokenizer)
    ).alias("n_tokens")
    simhash = fingerprint("text").alias("fingerprint")
    is_null = isnull("text").alias("is_null")
    items = materialize(
        docs.select("doc_id", "source", n_tokens, simhash, is_null), "fingerprints"
    )
    grouped = with_component_groups(items, "fingerprint", link_fingerprints(items))
    return pack(
        grouped.withColumn("cluster_id", expr("IF(is_null, NULL, group)")), capacity
    )


def build_training_sequences(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    cluster_col: str = "text",
    tokenizer: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Pack like ``pack_documents`` and return the unpadded token ``ids`` for each ``bin_id``.

    ``doc_ids`` and ``lengths`` describe each bin's pieces in order, for building an attention mask.
    """
    ids = token_ids(
        "text", broadcast_tokenizer(docs.sparkSession, tokenizer), end_id
    ).alias("ids")
    items = docs.select(
        document_key().alias("doc_id"), "source", _cluster_id(cluster_col), ids
    )
    items = materialize(items.withColumn("n_tokens", size("ids")), "token-ids")
    piece_token_ids = F.slice("ids", col("doc_offset") + 1, col("n_tokens")).alias(
        "ids"
    )
    piece = struct("bin_offset", "doc_id.doc_id", "n_tokens", piece_token_ids)
    return (
        pack(items, capacity)
        .join(items.select("doc_id", "ids").dropDuplicates(["doc_id"]), "doc_id")
        .groupBy("bin_id")
        .agg(sort_array(collect_list(piece)).alias("pieces"))
        .selectExpr(
            "bin_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.n_tokens AS lengths",
        )
    )


def pack(
    items: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Assign items with ``doc_id``, ``source``, ``cluster_id`` and ``n_tokens`` to bins.

    Return those columns for each piece, plus its starting token offset in the document
    (``doc_offset``) and in the bin (``bin_offset``). ``bin_id`` values are not consecutive.
    """
    n_tokens = greatest(col("n_tokens").cast("bigint"), lit(0))
    items = items.select("doc_id", "source", "cluster_id", n_tokens.alias("n_tokens"))
    offsets = sequence(lit(0), greatest(n_tokens - 1, lit(0)), lit(capacity))
    pieces = (
        materialize(items, "packing-items")
        .withColumn("doc_offset", explode(offsets))
        .withColumn("n_tokens", least(n_tokens - col("doc_offset"), lit(capacity)))
    )
    output_schema = pieces.selectExpr(
        "*", "0L AS bin_id", "0L AS bin_offset"
    ).schema.toNullable()
    return (
        prefix_sums(pieces, [xxhash64(*pieces.columns)], col("n_tokens"))
        .selectExpr(
            "row.*", "rows_before AS number", f"rows_before DIV {group_pieces} AS group"
        )
        .groupBy("group")
        .applyInArrow(lambda group: pack_group(group, capacity), output_schema)
    )


def _cluster_id(cluster_col: str) -> Column:
    return when(col(cluster_col).isNotNull(), xxhash64(cluster_col)).alias("cluster_id")
