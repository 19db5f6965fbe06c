"""Landing file classification and audits based on the bucket listing and the load ledger."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    bool_or,
    btrim,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    nullif,
    size,
    sort_array,
    struct,
    substring_index,
    unix_micros,
    when,
)

from tellerlake.functions.basics import count_or_zero
from tellerlake.functions.times import utc_date
from tellerlake.operators.frames import union_all
from tellerlake.operators.skew import find_hot_keys, salted_join
from tellerlake.schemas import ENTITIES, Entity

FILE_VERSION = ["object_key", "etag"]


def classify_objects(
    objects: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Strip quotes from ``etag`` and add ``table_name``, which is null for non-data files."""
    folder = lower(substring_index("object_key", "/", 1))
    is_data_file = lower("object_key").endswith(".parquet") & folder.isin(
        [e.name for e in entities]
    )
    return objects.withColumns(
        {"etag": btrim("etag", lit('"')), "table_name": when(is_data_file, folder)}
    )


def data_files(objects: DataFrame) -> DataFrame:
    return classify_objects(objects).filter(col("table_name").isNotNull())


def with_load_time(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``loaded_at``, the first load time of each file version (null if never loaded)."""
    first_loads = ledger.groupBy(*FILE_VERSION).agg(
        F.min("loaded_at").alias("loaded_at")
    )
    return files.join(first_loads, FILE_VERSION, "left")


def lacks_etag() -> Column:
    return col("etag").isNull() | (col("etag") == "")


def missing_columns() -> Column:
    """Return a sorted array of the target table's columns that are missing from the file."""
    return sort_array(array_except(table_columns(), _present_columns()))


def table_columns() -> Column:
    """Return the data columns of the table named in ``table_name``."""
    return coalesce(
        *(when(col("table_name") == e.name, lit(e.columns)) for e in ENTITIES)
    )


def find_new_files(objects: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the candidate files for the next load, with the reason each was selected."""
    known_keys = ledger.select("object_key", lit(True).alias("known")).distinct()
    reason = (
        when(lacks_etag(), "no_etag").when(col("known"), "changed").otherwise("new")
    )
    return (
        with_load_time(data_files(objects), ledger)
        .filter(lacks_etag() | col("loaded_at").isNull())
        .join(known_keys, "object_key", "left")
        .select(
            "object_key",
            "table_name",
            nullif("etag", lit("")).alias("etag"),
            reason.alias("reason"),
            "size_bytes",
        )
    )


def check_file_schemas(
    objects: DataFrame, landed_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Report each data file's missing and extra columns, row count, and whether it is loadable."""
    row_counts = union_all(
        df.groupBy("object_key", lit(name).alias("table_name")).count()
        for name, df in landed_tables.items()
    )
    extra_columns = sort_array(array_except(_present_columns(), table_columns()))
    row_count = count_or_zero("count")
    is_usable = (
        (size(missing_columns()) == 0) & (col("size_bytes") != 0) & (row_count > 0)
    )
    return (
        data_files(objects)
        .join(row_counts, ["object_key", "table_name"], "left")
        .select(
            "object_key",
            "table_name",
            array_join(missing_columns(), ",").alias("missing_columns"),
            array_join(extra_columns, ",").alias("extra_columns"),
            row_count.alias("row_count"),
            is_usable.alias("usable"),
        )
    )


def audit_ledger(objects: DataFrame, ledger: DataFrame) -> DataFrame:
    """Report each ledger key's load count and whether its object is current, rewritten or gone."""
    listing = classify_objects(objects).select(
        "object_key", struct("etag").alias("listed")
    )
    version_stats = ledger.groupBy(*FILE_VERSION).agg(
        count("*").alias("records"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    state = (
        when(count("listed") == 0, "gone")
        .when(bool_or(col("listed.etag") == col("etag")), "current")
        .otherwise("rewritten")
    )
    hot_keys = find_hot_keys(ledger, "object_key")
    return (
        salted_join(version_stats, listing, "object_key", "left", hot_keys)
        .groupBy("object_key")
        .agg(
            F.sum("records").alias("records"),
            count("*").alias("etags"),
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.max("last_loaded_at").alias("last_loaded_at"),
            state.alias("state"),
        )
    )


def summarize_backlog(objects: DataFrame, ledger: DataFrame) -> DataFrame:
    """Summarize pending files, pending bytes and maximum load delay by table and arrival date."""
    is_pending = col("loaded_at").isNull()
    return (
        with_load_time(data_files(objects), ledger)
        .groupBy("table_name", utc_date("modified_at").alias("modified_date"))
        .agg(
            count("*").alias("files"),
            count_if(is_pending).alias("waiting_files"),
            count_or_zero(F.sum(when(is_pending, col("size_bytes")))).alias(
                "waiting_bytes"
            ),
            F.min(when(is_pending, col("modified_at"))).alias("oldest_waiting"),
            F.max(unix_micros("loaded_at") - unix_micros("modified_at")).alias(
                "max_delay_us"
            ),
        )
    )


def _present_columns() -> Column:
    return coalesce(array_compact("file_columns.column_name"), array())
