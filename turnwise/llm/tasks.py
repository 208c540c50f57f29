"""Helpers for running NumPy kernels on Arrow batches, with Spark handling partitioning, grouping and batch sizing.

A kernel returns plain columns in schema order; these helpers convert them to Arrow.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from turnwise.llm.arrays import find_run_offsets

Columns = Sequence[Any]

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Kernels use tens of bytes per character, so Spark's default 64 MB batches would need gigabytes of memory.
_BATCH_BYTES = 4 << 20


def _limit_batch_bytes(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _parse_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _batches(results: Iterable[Columns], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Yield a task's results as record batches, then release unused Arrow memory the worker would otherwise retain."""
    for columns in results:
        arrays = [
            (
                column.cast(field.type)
                if isinstance(column, pa.Array)
                else pa.array(column, field.type)
            )
            for column, field in zip(columns, schema, strict=True)
        ]
        yield pa.record_batch(arrays, schema)
    pa.default_memory_pool().release_unused()


def annotate(
    df: DataFrame, input_col: str, kernel: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns in `schema`, computed row-wise from `input_col`. Columns with the same name are overwritten."""
    _limit_batch_bytes(df.sparkSession)
    arrow_schema = _parse_arrow_schema(schema)

    def apply_kernel(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            batch.to_struct_array()
            for batch in _batches(map(kernel, columns), arrow_schema)
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    kernel_udf = F.arrow_udf(apply_kernel, schema).asNondeterministic()
    temp_col = "_" * (1 + max(map(len, df.columns)))
    annotated = df.withColumn(temp_col, kernel_udf(input_col))
    return annotated.withColumns(
        {name: F.col(temp_col)[name] for name in arrow_schema.names}
    ).drop(temp_col)


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply a kernel to each partition's iterator of non-empty record batches."""
    _limit_batch_bytes(df.sparkSession)
    arrow_schema = _parse_arrow_schema(schema)

    def apply_kernel(batches):
        return _batches(
            kernel(batch for batch in batches if batch.num_rows), arrow_schema
        )

    return df.mapInArrow(apply_kernel, schema)


def map_batches(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply a kernel to each record batch independently."""
    return map_partitions(
        df,
        lambda batches: (result for batch in batches for result in kernel(batch)),
        schema,
    )


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple]:
    def with_offsets(rows):
        return rows, find_run_offsets(*(rows[key].to_numpy() for key in keys))

    pending = []
    for batch, offsets in map(with_offsets, batches):
        last_group_start = int(offsets[-2])
        if (
            last_group_start
            or pending
            and any(pending[0][key][0] != batch[key][0] for key in keys)
        ):
            complete_groups, pending = (
                pa.concat_batches([*pending, batch[:last_group_start]]),
                [],
            )
            yield with_offsets(complete_groups)
        pending.append(batch[last_group_start:])
    if pending:
        yield with_offsets(pa.concat_batches(pending))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
    num_partitions: int,
) -> DataFrame:
    """Repartition by integer keys and apply a kernel to batches of complete groups, along with their offsets.

    Unlike `applyInArrow`, this has no per-group overhead. The caller must ensure group sizes are bounded.
    """
    grouped = df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    return map_partitions(
        grouped,
        lambda batches: (
            result
            for chunk in _iter_complete_groups(batches, keys)
            for result in kernel(*chunk)
        ),
        schema,
    )


class _PickledByValue:
    def __init__(self, value: Any):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size. Each worker deserializes it once and reuses its caches across tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action. Intended for steps that exchange data through materialized tables."""
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)


def document_key(doc_id: str, text: str) -> Column:
    """Build a key that sorts documents by id, nulls last, with a text hash to distinguish texts that share an id."""
    return F.struct(
        F.isnull(doc_id).alias("unnamed"),
        F.col(doc_id).alias("id"),
        F.xxhash64(text).alias("digest"),
    )
