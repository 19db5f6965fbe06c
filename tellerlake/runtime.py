"""Session settings, shared scratch space and small helpers for running Spark jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from types import ModuleType
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

CHECKPOINT_DIR = "spark.checkpoint.dir"
ROWS_PER_TASK = "spark.tellerlake.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 200_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_temporary_folders: ContextVar[list[str]] = ContextVar("temporary_folders")


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The tuning does not affect results."""
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("tellerlake").config(map=options).getOrCreate()


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a single key is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it on the SparkContext if needed.

    Only a local session may fall back to a local temporary directory: on a cluster, executors
    would be unable to read each other's files there.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tellerlake-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    path = f"{get_checkpoint_dir(spark)}/tellerlake/{prefix}-{uuid.uuid4().hex}"
    _temporary_folders.get([]).append(path)
    return path


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories created inside the block.

    Intended for jobs that write their own output. DataFrames created inside the block must not
    be used after it exits.
    """
    scratch_dirs: list[str] = []
    token = _temporary_folders.set(scratch_dirs)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, scratch_dirs):
            path.getFileSystem(hadoop_conf).delete(path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage with a reliable checkpoint, which survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(
    df: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to shared scratch space as Parquet and read it back.

    Unlike a checkpoint, the result supports column and partition pruning and has size
    statistics, which Spark uses to decide whether it is safe to broadcast.
    """
    spark = df.sparkSession
    path = new_scratch_dir(spark, prefix)
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(*dfs: DataFrame) -> Iterator[None]:
    """Cache DataFrames for reuse across actions in the block, and unpersist them on exit."""
    for df in dfs:
        df.persist()
    try:
        yield
    finally:
        for df in reversed(dfs):
            df.unpersist()


def register_pickle_by_value(module: ModuleType) -> None:
    """Serialize a self-contained module's code with its tasks, so executors need not install it."""
    cloudpickle.register_pickle_by_value(module)


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that they share cluster resources."""
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(targets), 1)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
