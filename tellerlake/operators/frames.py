"""DataFrame helpers for unions, literal rows, deduplication by key and top-k per group."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc,
    inline,
    lit,
    row_number,
    struct,
)
from pyspark.sql.types import StructType

Columns = str | Sequence[str]

_MIN_SPLIT_BYTES = 4 * 2**20


def as_list(columns: Columns) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def named_struct(**fields: object) -> Column:
    """Build a struct from named columns or literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def literal_frame(spark: SparkSession, records: Iterable[Column]) -> DataFrame:
    """Build a small DataFrame of literal records without starting Python workers."""
    return spark.range(1, numPartitions=1).select(inline(array(*records)))


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Build an empty DataFrame that the optimizer can prune from the query plan."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = (lit(None).cast(field.dataType).alias(field.name) for field in fields)
    return spark.range(1).select(*columns).limit(0)


def distinct_values(df: DataFrame, column: str) -> list:
    """Collect the distinct values of a low-cardinality column, such as a month."""
    return [value for (value,) in df.select(column).distinct().collect()]


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For stored tables, this triggers no job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def ensure_parallelism(df: DataFrame, *by: str) -> DataFrame:
    """Repartition before expensive processing if the input files are too small to use all cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    has_enough_splits = estimated_bytes(df) >= num_cores * _MIN_SPLIT_BYTES // 2
    return df if has_enough_splits else df.repartition(num_cores, *by)


def top_per_group(
    df: DataFrame, group_by: Columns, order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top k rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit inside each map task before the shuffle, so each task shuffles at most
    k rows per group, regardless of group size.
    """
    window = Window.partitionBy(*as_list(group_by)).orderBy(*order_by)
    return df.withColumn("place", row_number().over(window)).filter(col("place") <= k)


def latest_per_key(
    df: DataFrame, key: Columns = "id", by: Column | str = "lsn"
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``by`` value."""
    return top_per_group(df, key, [desc(by)], 1).drop("place")


def earliest_per_key(
    df: DataFrame, key: Columns = "id", by: Column | str = "lsn"
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``by`` value."""
    return top_per_group(df, key, [asc_nulls_last(by)], 1).drop("place")
