"""Compact many small files into a few large, plain Parquet files that any tool can read."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    input_file_name,
    lit,
    nullif,
    regexp_extract,
)

from tellerlake.functions.basics import total
from tellerlake.operators.frames import union_all
from tellerlake.operators.skew import SALT, find_hot_keys, add_salt
from tellerlake.plans.loading.files import data_files
from tellerlake.plans.loading.warehouse import LAYOUTS, with_partition_column
from tellerlake.runtime import (
    run_in_parallel,
    materialize,
    rows_per_task,
    shuffle_partitions,
)
from tellerlake.schemas import ENTITIES, LINEAGE_COLUMNS, TRANSACTIONS
from tellerlake.sources.landing import LandingZone
from tellerlake.sources.tables import replace_partitions

ROWS_PER_FILE = 2_000_000

_DATE_PARTITION_PATTERN = r"(?s)\A(?>.*?/date=)(\d{4}-\d\d-\d\d)/"


def read_all_landed_rows(landing: LandingZone) -> dict[str, DataFrame]:
    """Read each table's rows from all data files in a landing zone, whether loaded or not."""
    files = materialize(
        landing.inspect(data_files(landing.objects()), lit(True)), "files"
    )
    return {
        e.name: landing.rows(e, files.filter(col("table_name") == e.name))
        for e in ENTITIES
    }


def compact_landing(
    landed: Mapping[str, DataFrame], target: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact landed rows, unchanged, into ``<table>/date=<date>`` and return partition stats.

    Each date is written by one task as one file, unless it has more than about ``rows_per_file``
    rows. A rerun overwrites only the date partitions present in its input.
    """

    def compact_table(name: str, df: DataFrame) -> DataFrame:
        date = regexp_extract("object_key", _DATE_PARTITION_PATTERN, 1)
        with_date = df.withColumn(
            "date", coalesce(nullif(date, lit("")), lit("unknown"))
        )
        salted = add_salt(
            with_date,
            "date",
            find_hot_keys(with_date, "date", piece_rows=rows_per_file),
        )
        salted = salted.repartition(shuffle_partitions(spark), "date", SALT).drop(SALT)
        return replace_partitions(salted, target, name, "date", LINEAGE_COLUMNS)

    spark = next(iter(landed.values())).sparkSession
    written = run_in_parallel(
        spark, (partial(compact_table, *table) for table in landed.items())
    )
    lineage = union_all(
        df.select(
            lit(name).alias("table_name"),
            col("date").alias("landing_date"),
            "object_key",
            input_file_name().alias("file"),
        )
        for name, df in zip(landed, written)
    )
    return (
        lineage.groupBy(*lineage.columns)
        .count()
        .groupBy("table_name", "landing_date")
        .agg(
            count_distinct("object_key").alias("source_files"),
            F.sum("count").alias("row_count"),
            count_distinct("file").alias("files_written"),
        )
    )


def compact_transactions(transactions: DataFrame, target: str) -> DataFrame:
    """Compact transactions by month, dropping exact duplicates, and return per-month stats.

    Rows are range-partitioned on the full sort key, so a large month or a hot account is spread
    over many files, and a month's files have non-overlapping key ranges. The partition count
    scales with the row count, so memory per task stays bounded as the table grows.
    """
    name = TRANSACTIONS.name
    sort_columns = LAYOUTS[TRANSACTIONS.name].sort_by
    with_month = with_partition_column(transactions, name)
    # Count before writing, since the target may also be the source.
    counts_before = with_month.groupBy("txn_month").agg(count("*").alias("rows_before"))
    counts_before = materialize(counts_before, "month-sizes")
    spark = transactions.sparkSession
    row_count = counts_before.agg(F.sum("rows_before")).first()[0] or 0
    num_partitions = max(
        math.ceil(row_count / rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )
    deduplicated = with_month.repartitionByRange(
        num_partitions, "txn_month", *sort_columns, "lsn"
    ).distinct()
    written = replace_partitions(deduplicated, target, name, "txn_month", sort_columns)
    by_id = written.repartition(num_partitions, "txn_month", "id")
    stats_after = by_id.groupBy("txn_month").agg(
        count("*").alias("rows_after"),
        count_distinct("id").alias("transactions"),
        total("amount").alias("total_amount"),
    )
    return counts_before.join(stats_after, "txn_month")
