"""Landing zones: CDC after-image files awaiting ingestion, in one folder per table."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    expr,
    floor,
    lit,
    posexplode,
    substring_index,
    timestamp_millis,
    unix_seconds,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tellerlake.functions.parsing import parse_id
from tellerlake.operators.frames import (
    literal_frame,
    distinct_values,
    named_struct,
    union_all,
)
from tellerlake.runtime import materialize, register_pickle_by_value, shuffle_partitions
from tellerlake.schemas import (
    ENTITIES,
    ENTITY_NAMES,
    LINEAGE_COLUMNS,
    LINEAGE_SCHEMA,
    Entity,
    Field,
    FieldKind,
)
from tellerlake.sources import file_tasks
from tellerlake.sources.folders import Folder
from tellerlake.sources.tables import read_table

register_pickle_by_value(file_tasks)

_SLOT_SECONDS = 600
_TAGGED_SCHEMA = "object_key string, size_bytes bigint, modified_ms bigint, etag string"


class LandingZone(ABC):
    """Interface the loader uses to list, inspect and read landed files."""

    @abstractmethod
    def objects(self) -> DataFrame:
        """List every object's ``object_key``, ``etag``, ``size_bytes`` and ``modified_at``."""

    def inspect(self, objects_df: DataFrame, predicate: Column) -> DataFrame:
        """Provide ``file_columns``, ``unreadable`` and ``stored_rows`` for matching objects.

        ``stored_rows`` is null when the row count is unknown.
        """
        return objects_df.selectExpr(
            "*", "false AS unreadable", "bigint(NULL) AS stored_rows"
        )

    @abstractmethod
    def rows(self, entity: Entity, files_df: DataFrame) -> DataFrame:
        """Read ``object_key``, ``row_no`` and the entity's columns from the inspected files.

        The result may include rows from other files, and is the same on every evaluation.
        """


@dataclass(frozen=True)
class CatalogedLanding(LandingZone):
    """A landing zone backed by a bucket inventory table and tables of string-typed rows."""

    listing: DataFrame
    tables: Mapping[str, DataFrame]

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> CatalogedLanding:
        tables = {
            name: read_table(spark, data_dir, f"landed_{name}") for name in ENTITY_NAMES
        }
        return cls(read_table(spark, data_dir, "landing_objects"), tables)

    def objects(self) -> DataFrame:
        return self.listing

    def rows(self, entity: Entity, files_df: DataFrame) -> DataFrame:
        return self.tables[entity.name]


class StreamLanding(LandingZone):
    """Typed files written by the landing stream. Only files in its commit log are visible."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root.rstrip("/")

    def read(self, entity: Entity) -> DataFrame:
        """Read all landed rows of a table, including message metadata and ``date``."""
        message_schema = (
            "topic string, partition_no int, msg_offset bigint, op string, lsn bigint"
        )
        reader = self._spark.read.schema(
            f"{entity.typed_schema}, {message_schema}, date date"
        )
        return reader.parquet(f"{self._root}/{entity.name}")

    def objects(self) -> DataFrame:
        return union_all(self._objects_of(entity) for entity in ENTITIES)

    def rows(self, entity: Entity, files_df: DataFrame) -> DataFrame:
        # Spark pushes this filter down to its file listing, so it scans only files in the same
        # modification time buckets as the requested ones.
        buckets = distinct_values(
            files_df.select(self._slot("modified_at").alias("slot")), "slot"
        )
        return (
            self.read(entity)
            .where(self._slot("_metadata.file_modification_time").isin(buckets))
            .withColumn("row_no", col("_metadata.row_index"))
            .select(self._key(), "row_no", *entity.columns, "lsn")
        )

    def _objects_of(self, entity: Entity) -> DataFrame:
        """List the files in the commit log, excluding those already expired from the bucket."""
        columns = (
            named_struct(column_name=f.name, column_type=f.kind.value)
            for f in entity.fields
        )
        reader = self._spark.read.format("binaryFile").option(
            "ignoreMissingFiles", True
        )
        return reader.load(f"{self._root}/{entity.name}").select(
            self._key(),
            # The stream never overwrites a file, so any stable value works as the etag.
            col("_metadata.file_size").cast("string").alias("etag"),
            col("_metadata.file_size").alias("size_bytes"),
            col("_metadata.file_modification_time").alias("modified_at"),
            array(*columns).alias("file_columns"),
        )

    @staticmethod
    def _slot(timestamp_col: str) -> Column:
        return floor(unix_seconds(timestamp_col) / _SLOT_SECONDS)

    @staticmethod
    def _key() -> Column:
        """Extract the ``<table>/date=<date>/<file>`` suffix from a row's source file path."""
        return substring_index("_metadata.file_path", "/", -3).alias("object_key")


class FolderLanding(LandingZone):
    """Parquet files from any writer, whose column types may differ from file to file.

    Spark's reader requires one schema for all files. Instead, tasks use Arrow to list folders, read
    footers and read one row group at a time. The file list is never collected to the driver.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = Folder(spark, root).uri()

    def objects(self) -> DataFrame:
        """List all files, using each Parquet file's MD5 checksum as its ``etag``.

        This matches the ETag that object stores assign to single-part uploads. Size and
        modification time cannot reliably detect changes, so every run hashes all Parquet files.
        """
        add_etags = partial(file_tasks.tag_by_content, self._root)
        objects_df = self._spread(self._entries()).mapInArrow(add_etags, _TAGGED_SCHEMA)
        return materialize(_dated(objects_df), "listing")

    def listing(self) -> DataFrame:
        """List ``object_key``, ``size_bytes`` and ``modified_at`` without opening any files."""
        return materialize(_dated(self._entries()), "listing")

    def _entries(self) -> DataFrame:
        """List files lazily. New files keep arriving, so materialize the result before reuse."""
        null_long = lit(None).cast("bigint")
        root = named_struct(
            object_key="", is_folder=True, size_bytes=null_long, modified_ms=null_long
        )
        entries_df = self._list(literal_frame(self._spark, [root]), recursive=False)
        # List the table folders in parallel, then the date partitions within them.
        entries_df = self._list(self._spread(entries_df), recursive=False)
        entries_df = self._list(self._spread(entries_df), recursive=True)
        return entries_df.where(~col("is_folder")).drop("is_folder")

    def inspect(self, objects_df: DataFrame, predicate: Column) -> DataFrame:
        footers_df = self.footers(objects_df.where(predicate & (col("size_bytes") > 0)))
        return objects_df.join(footers_df, "object_key", "left")

    def rows(self, entity: Entity, files_df: DataFrame) -> DataFrame:
        fields = [*entity.fields, Field("lsn", FieldKind.ID)]
        df = self.text_values(files_df, fields, strict=False).select(
            *LINEAGE_COLUMNS, "values.*"
        )
        # Materialize so that validation and loading see the same rows, even if a file is rewritten.
        return materialize(df.withColumn("lsn", expr(parse_id("lsn"))), "landed-rows")

    def footers(self, objects_df: DataFrame) -> DataFrame:
        """Read each file's schema and row group metadata from its Parquet footer."""
        read_footers = partial(file_tasks.read_footers, self._root)
        keys_df = self._spread(objects_df.select("object_key"))
        return keys_df.mapInArrow(read_footers, from_arrow_schema(file_tasks.FOOTER))

    def text_values(
        self, footers_df: DataFrame, fields: Sequence[Field], strict: bool
    ) -> DataFrame:
        """Read rows as lineage columns plus a ``values`` struct of the given fields as strings."""
        groups_df = footers_df.select(
            "object_key", posexplode("group_starts").alias("row_group", "row_no")
        )
        columns = {field.name: field.kind is FieldKind.ID for field in fields}
        read_groups = partial(file_tasks.read_row_groups, self._root, columns, strict)
        values_ddl = ", ".join(f"{name}: string" for name in columns)
        tasks_df = groups_df.repartition(
            shuffle_partitions(self._spark), "object_key", "row_group"
        )
        return tasks_df.mapInArrow(
            read_groups, f"{LINEAGE_SCHEMA}, values struct<{values_ddl}>"
        )

    def copy_to(
        self, target: str, files_df: DataFrame, column: str, edits_df: DataFrame
    ) -> DataFrame:
        """Copy files to ``target``, applying ``edits_df`` to a string column.

        Each edit holds a row's lineage columns and its new ``value``. Files without edits are
        copied byte for byte. Each copy is atomic, and files already in the target are skipped.
        Returns each ``object_key`` with its ``edited_rows`` count.
        """
        copy = partial(
            file_tasks.copy_files, self._root, Folder(self._spark, target).uri(), column
        )
        df = union_all(
            [files_df.select("object_key"), edits_df.select(*LINEAGE_COLUMNS, "value")]
        )
        sorted_df = self._spread(df).sortWithinPartitions(*LINEAGE_COLUMNS)
        copied_df = sorted_df.mapInArrow(copy, from_arrow_schema(file_tasks.COPIED))
        return materialize(copied_df, "copied-files")

    def _list(self, entries_df: DataFrame, recursive: bool) -> DataFrame:
        list_folders = partial(file_tasks.list_folders, self._root, recursive)
        return entries_df.mapInArrow(list_folders, from_arrow_schema(file_tasks.ENTRY))

    def _spread(self, keys_df: DataFrame) -> DataFrame:
        """Repartition by ``object_key`` into a fixed number of partitions.

        The rows are small but expensive to process, so AQE must not coalesce the partitions.
        """
        return keys_df.repartition(
            self._spark.sparkContext.defaultParallelism, "object_key"
        )


def open_landing(spark: SparkSession, location: str) -> LandingZone:
    """Detect the layout at ``location`` and return the matching landing zone implementation."""
    folder = Folder(spark, location)
    if folder.exists("landing_objects.parquet"):
        return CatalogedLanding.read(spark, location)
    if all(folder.exists(f"{name}/_spark_metadata") for name in ENTITY_NAMES):
        return StreamLanding(spark, location)
    return FolderLanding(spark, location)


def _dated(df: DataFrame) -> DataFrame:
    return df.withColumn("modified_at", timestamp_millis("modified_ms")).drop(
        "modified_ms"
    )
