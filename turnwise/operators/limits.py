"""Per-interval constraints shared by sampling and calibration, represented as named limits on sets of routes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from turnwise.keys import INTERVAL_KEY, TOTAL
from turnwise.session import get_target_partition_count

LIMIT_KEYS = [*INTERVAL_KEY, "location"]
LOCATION_NAME = "concat(kind, ' ', loc)"


def build_interval_limits(targets: DataFrame, totals: DataFrame | None) -> DataFrame:
    """Return a `target` per interval and `location`. A total is treated as an extra location that every route passes."""
    limits = targets.selectExpr(
        *INTERVAL_KEY, f"{LOCATION_NAME} AS location", "double(target) AS target"
    )
    if totals is None:
        return limits
    return limits.union(totals.selectExpr(*INTERVAL_KEY, f"'{TOTAL}'", "double(total)"))


def cogroup_in_tasks(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Cogroup two DataFrames and apply an Arrow kernel, repartitioning so that even small inputs use all cores."""
    n_partitions = get_target_partition_count(left)
    left_groups, right_groups = (
        df.toDF(*df.columns).repartition(n_partitions, *keys).groupBy(*keys)
        for df in (left, right)
    )
    return left_groups.cogroup(right_groups).applyInArrow(
        lambda a, b: kernel(a, b), from_arrow_schema(schema)
    )
