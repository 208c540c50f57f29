"""Spark session setup, the shared checkpoint directory, and intermediate tables that survive executor loss."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import lru_cache, partial
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from turnwise.kernels.files import resolve_uri

# Static configs that can only be set at session startup.
_START_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loops and micro-batches reuse plans that generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Defaults that the cluster or the caller can override.
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Counts compress to a few bytes per row, so even one megabyte is worth splitting across cores.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Unlike the default INT96, this type has statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Spark estimates size from Parquet file bytes, but counts and routes are tens of times larger in memory.
_DENSE_KEYS = {"corridor_id", "intersection_id"}
_COMPRESSED_SCAN_CONF = {
    "spark.sql.sources.fileCompressionFactor": "16",
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "512k",
}

_scratch_dir: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession tuned for these jobs. Results do not depend on any of its settings."""
    builder = SparkSession.builder.appName("turnwise").config(
        map={**_START_SETTINGS, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    defaults = dict(_DEFAULT_SETTINGS)
    explicit_conf = spark.sparkContext.getConf()
    if _is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if not explicit_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def qualify_path(spark: SparkSession, path: str | os.PathLike) -> str:
    """Return a fully qualified URI, resolving the path against the cluster's default file system as Spark would."""
    path = os.fspath(path).rstrip("/")
    if urlparse(path).scheme:
        return path
    default_fs = spark.sql("SET fs.defaultFS").collect()[0].value
    if default_fs.startswith("file:"):
        return f"file:{os.path.abspath(path)}"
    if not path.startswith("/"):
        raise ValueError(f"give an absolute path or a URI on a cluster, not {path!r}")
    return default_fs.rstrip("/") + path


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not _is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="turnwise-"))
    return sc.getCheckpointDir()


def make_unique_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/turnwise/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Store tables materialized within the block in a temporary directory that is deleted on exit.

    Yields a function that materializes a DataFrame outside that directory, for results that must outlive the block.
    """
    materialize_result = partial(copy_context().run, materialize)
    scratch_uri = qualify_path(spark, make_unique_work_path(spark, "scratch"))
    fs, path = resolve_uri(scratch_uri)
    fs.create_dir(path)
    token = _scratch_dir.set(scratch_uri)
    try:
        yield materialize_result
    finally:
        _scratch_dir.reset(token)
        fs.delete_dir(path)


@lru_cache(maxsize=16)
def _clone_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    session = spark.newSession()
    for key, value in settings - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def create_compressed_scan_session(spark: SparkSession) -> SparkSession:
    """Return a session clone tuned for scanning highly compressed files, leaving the caller's config unchanged."""
    return _clone_session(
        spark, frozenset({**spark.conf.getAll, **_COMPRESSED_SCAN_CONF}.items())
    )


def read_compressed_parquet(
    spark: SparkSession, schema: StructType | str, *paths: str
) -> DataFrame:
    """Read highly compressed Parquet files so that Spark plans for their in-memory size rather than their file size.

    A scan keeps the config of the session that created it. The union with an empty DataFrame binds
    the result to the caller's session.
    """
    empty_df = spark.read.schema(schema).parquet()
    return (
        empty_df.limit(0).union(
            create_compressed_scan_session(spark).read.schema(schema).parquet(*paths)
        )
        if paths
        else empty_df
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet under the checkpoint directory and read it back, truncating its lineage.

    Unlike a checkpoint, Parquet supports column pruning and provides size statistics for planning
    downstream joins. Dictionary encoding is disabled for route edges because it would make them look
    a hundred times smaller than they are in memory, and so eligible for a broadcast join. For the
    same reason, tables with a corridor or intersection key are read with `read_compressed_parquet`.
    """
    spark = frame.sparkSession
    scratch_uri = _scratch_dir.get()
    path = (
        f"{scratch_uri}/{uuid.uuid4().hex}"
        if scratch_uri
        else make_unique_work_path(spark, "table")
    )
    frame.write.option("parquet.enable.dictionary#edges", "false").parquet(path)
    if _DENSE_KEYS.intersection(frame.columns):
        return read_compressed_parquet(spark, frame.schema, path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_all(
    first_df: DataFrame, *other_dfs: DataFrame | None
) -> list[DataFrame | None]:
    """Materialize independent DataFrames concurrently, passing None entries through."""
    dfs = [df for df in (first_df, *other_dfs) if df is not None]
    materialized = iter(
        run_concurrently(
            first_df.sparkSession, *(partial(materialize, df) for df in dfs)
        )
    )
    return [None if df is None else next(materialized) for df in (first_df, *other_dfs)]


def get_target_partition_count(frame: DataFrame) -> int:
    """Return the partition count for an expensive stage with small input, which AQE would otherwise coalesce."""
    spark = frame.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results. Errors are raised after all finish."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
