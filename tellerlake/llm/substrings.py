"""Deduplicate substrings across documents using difference-cover anchors.

A word is removed if it lies in a window of ``window_size`` words that also occurs in a document
with a smaller id. A difference cover is a set of residues modulo a period such that any two
positions can be shifted into the set by a common offset smaller than the period. Two equal windows
therefore always share an *anchor*: ``window_size - period + 1`` words starting at a cover position
in both documents. With the defaults, 6 of every 31 positions are hashed.

Anchors found in multiple documents are then compared by their full *context* (the words of all
windows containing the anchor), and window by window where contexts differ. Windows are compared by
a 96-bit hash. No pairs are generated, as each hash only needs its smallest document id. Each task
resolves what it can locally and emits a hash once, so a passage shared by a third of the corpus
does not become a hot key on one reducer.

Windows are matched against the original input. Null text has no words. Rows with a null id never
match other rows, and rows with the same id are not deduplicated against each other.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    struct,
    when,
)

from tellerlake.llm.rows import remove_document_spans, keyed, compact_document_key
from tellerlake.llm.tasks import anchors
from tellerlake.llm.text import WHITE_SPACE, covered_spans, remove_spans, evaluate_once

WINDOW_WORDS = 50

# Perfect difference sets by period: each non-zero residue is the difference of exactly one pair.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

_OCCURRENCE_SCHEMA = "hash bigint, position int, doc_id bigint, text_hash bigint, settled boolean, again array<int>"


def find_duplicate_substrings(
    docs: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, duplicate word ``spans`` and remaining ``text``."""
    spans = coalesce("spans", array())
    return _with_duplicate_spans(docs.select("doc_id", "text"), window_size).select(
        "key.doc_id",
        spans.alias("spans"),
        remove_spans(col("doc.text"), spans).alias("text"),
    )


def remove_duplicate_substrings(
    docs: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Remove duplicate substrings from ``docs``, dropping rows whose words are all removed."""
    return remove_document_spans(_with_duplicate_spans(docs, window_size), WHITE_SPACE)


def _with_duplicate_spans(docs: DataFrame, window_size: int) -> DataFrame:
    """Return each row's ``key``, its columns in ``doc``, and duplicate ``spans`` (null if none)."""
    # Use the longest period with anchors of at least 1/3 window; shorter anchors match by chance.
    period = max(p for p in DIFFERENCE_COVERS if p <= max(2 * window_size // 3, 1))
    cover = anchors.DifferenceCover(period, DIFFERENCE_COVERS[period], window_size)
    keyed_docs = keyed(docs, compact_document_key(docs))
    shared_anchors = _find_shared_anchors(keyed_docs.select("key", "doc.text"), cover)

    # Reference the whole struct so both joins can reuse the same shuffle of the corpus.
    text = evaluate_once(col("doc"), lambda doc: doc["text"]).alias("text")
    window_hashes = _sort_deterministically(
        keyed_docs.join(shared_anchors, "key").select(*shared_anchors.columns, text)
    ).mapInArrow(
        partial(anchors.hash_windows, cover=cover), f"check int, {_OCCURRENCE_SCHEMA}"
    )
    duplicates = window_hashes.withColumn(
        "later", _has_earlier_document("hash", "check")
    ).filter("settled OR later")
    spans = covered_spans(_collect_positions(lit(True)), window_size).alias("spans")
    return keyed_docs.join(_group_by_document(duplicates).agg(spans), "key", "left")


def _find_shared_anchors(texts: DataFrame, cover: anchors.DifferenceCover) -> DataFrame:
    """Return the positions of each document's anchors that also occur in another document.

    An anchor is ``repeated`` if its full context occurs in an earlier document, else ``doubtful``.
    It is omitted if all other occurrences share its context, as they are already marked repeated.
    """
    anchor_hashes = _sort_deterministically(texts).mapInArrow(
        partial(anchors.hash_anchors, cover=cover),
        f"context bigint, {_OCCURRENCE_SCHEMA}",
    )
    by_hash = Window.partitionBy("hash")

    def may_differ(column: str) -> Column:
        return F.max("settled").over(by_hash) | (
            F.min(column).over(by_hash) < F.max(column).over(by_hash)
        )

    shared_anchors = (
        anchor_hashes.withColumns(
            {"shared": may_differ("doc_id"), "mixed": may_differ("context")}
        )
        .filter("shared")
        .withColumn("later", _has_earlier_document("hash", "context"))
        .filter("later OR mixed")
    )
    return _group_by_document(shared_anchors).agg(
        _collect_positions(col("later")).alias("repeated"),
        _collect_positions(~col("later")).alias("doubtful"),
    )


def _has_earlier_document(*partition_columns: str) -> Column:
    return col("doc_id") > F.min("doc_id").over(Window.partitionBy(*partition_columns))


def _sort_deterministically(texts: DataFrame) -> DataFrame:
    """Sort within partitions so a retried task resolves the same occurrences locally."""
    return texts.sortWithinPartitions("key")


def _group_by_document(occurrences: DataFrame) -> GroupedData:
    return occurrences.groupBy(struct("doc_id", "text_hash").alias("key"))


def _collect_positions(condition: Column) -> Column:
    positions = array_append(coalesce("again", array()), col("position"))
    return flatten(collect_list(when(condition, positions)))
