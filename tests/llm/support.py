"""Small synthetic corpora for the tests."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

# Column names that the jobs use internally.
CONFLICTING_COLUMNS = "key doc row spans size group part place words hash score repeat position a.b".split()

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named corpus schema. Omitted trailing columns are null."""
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_dataframe(
    spark: SparkSession, name: str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(table(name, rows)).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(
    result_df: DataFrame, input_df: DataFrame
) -> pa.Table:
    result_table = result_df.toArrow()
    assert result_df.dtypes == input_df.dtypes
    assert all(
        set(result_table[name].to_pylist()) <= {name} for name in CONFLICTING_COLUMNS
    )
    return result_table


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all corpus tables as Parquet and return the directory. Unspecified tables are empty."""
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), data_dir / f"{name}.parquet")
    return str(data_dir)


def stored_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def prose(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_edge_case_documents() -> list[tuple]:
    """Return null, empty, blank and very long texts; null, duplicate and extreme ids; duplicate rows."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\v\f "),
        (903, "One"),
        (904, "ÄÖ İ ß x y \x00 🙂 \x1c"),
        (905, prose(905, 40_000)),
        (906, prose(906, 60)),
        (906, prose(906, 60)),
        (907, prose(907, 70)),
        (907, prose(908, 70)),
        (None, prose(909, 60)),
        (None, None),
        (-(2**63), prose(910, 5)),
        (2**63 - 1, prose(911, 5)),
    ]


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching ``tests.support.collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def compute_component_ids(
    ids: Sequence[int | None], edges: Iterable[Sequence[int]]
) -> list:
    """Return the smallest non-null id in each node's connected component. Edges index into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    return [
        min((ids[m] for m in members if ids[m] is not None), default=None)
        for members in components
    ]
