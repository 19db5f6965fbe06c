"""Read plain Parquet input tables and write partitioned outputs for downstream tools."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tellerlake.schemas import TABLE_SCHEMAS
from tellerlake.sources.folders import Folder


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def replace_partitions(
    df: DataFrame, root: str, table: str, partition_by: str, sort_by: Sequence[str]
) -> DataFrame:
    """Overwrite the partitions of ``<root>/<table>`` present in ``df`` and return the written rows.

    All rows are written to a staging folder first. Each replaced partition is backed up under
    ``<root>/_earlier``, where it can be restored or deleted. If interrupted, rerun to recover.
    """
    spark, run_id = df.sparkSession, uuid.uuid4().hex
    folder = Folder(spark, root)
    staging = f"_drafts/{run_id}"
    backup = f"_earlier/{run_id}/{table}"
    sorted_df = df.sortWithinPartitions(partition_by, *sort_by)
    sorted_df.write.parquet(folder.path(staging), partitionBy=partition_by)
    partitions = [
        path.rpartition("/")[2]
        for path in folder.matching(f"{staging}/{partition_by}=*")
    ]
    folder.make(table)
    for partition in partitions:
        if folder.exists(f"{table}/{partition}"):
            folder.make(backup)
            folder.rename(f"{table}/{partition}", f"{backup}/{partition}")
        folder.rename(f"{staging}/{partition}", f"{table}/{partition}")
    reader = spark.read.schema(df.schema).option("basePath", folder.path(table))
    return reader.parquet(
        *(folder.path(f"{table}/{partition}") for partition in partitions)
    )
