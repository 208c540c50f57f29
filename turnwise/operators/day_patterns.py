"""Cluster and classify days by traffic profile: each local hour's share of the daily volume."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwise.functions.calendar import LOCAL_ZONE
from turnwise.functions.sums import exact_sum
from turnwise.operators.sampling import DEFAULT_SEED
from turnwise.operators.volumes import compute_hourly_volumes
from turnwise.session import run_concurrently, materialize

_DAY_KEYS = ["intersection_id", "local_date"]
_DAYS_PER_TASK = 100_000


def build_daily_profiles(
    counts: DataFrame, min_hours: int = 20, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute `vehicles` and the 24-hour `shape` for each intersection-day with traffic and at least `min_hours` of data."""
    days = (
        compute_hourly_volumes(counts, zone)
        .groupBy(*_DAY_KEYS)
        .agg(
            F.expr("sum(vehicles) AS vehicles"),
            F.expr("map_from_entries(collect_list((local_hour, vehicles))) AS hours"),
        )
        .filter(f"size(hours) >= {min_hours} AND vehicles > 0")
    )
    shape_sql = "transform(sequence(0, 23), hour -> coalesce(try_element_at(hours, hour), 0) / vehicles) AS shape"
    return days.selectExpr(*_DAY_KEYS, "vehicles", shape_sql)


def cluster_days(
    days: DataFrame, n_clusters: int = 4, n_init: int = 4, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Cluster days with k-means, keeping the lowest-cost model of `n_init` initializations.

    Returns the days with their `cluster_id` and squared `distance` from the centroid, and each
    cluster's `mean_shape`.
    """
    # Centroid initialization depends on partitioning and row order, so make both deterministic.
    days = materialize(days)
    n_days = days.count()
    ordered = days.repartition(
        n_days // _DAYS_PER_TASK + 1, *_DAY_KEYS
    ).sortWithinPartitions(*_DAY_KEYS)
    days = ordered.withColumn("features", array_to_vector("shape"))
    if not n_days:
        assigned = days.withColumn("cluster_id", F.lit(0))
    else:
        estimators = (
            KMeans(k=n_clusters, seed=seed + n, initSteps=4, maxIter=100, tol=1e-6)
            for n in range(n_init)
        )
        models = run_concurrently(
            days.sparkSession,
            *(partial(estimator.fit, days) for estimator in estimators),
        )
        best_model = min(models, key=lambda model: round(model.summary.trainingCost, 9))
        assigned = best_model.setPredictionCol("cluster_id").transform(days)
    centroids = materialize(
        assigned.selectExpr("cluster_id", "posexplode(shape) AS (hour, share)")
        .groupBy("cluster_id", "hour")
        .agg(
            F.expr("count(*) AS n_days"),
            F.expr(f"{exact_sum('share')} / count(*) AS share"),
        )
        .groupBy("cluster_id", "n_days")
        .agg(F.expr("sort_array(collect_list((hour, share))).share AS mean_shape"))
    )
    distance_sql = "aggregate(zip_with(shape, mean_shape, (a, b) -> a - b), 0D, (sum, gap) -> sum + gap * gap) AS distance"
    return (
        assigned.join(centroids, "cluster_id").selectExpr(
            *_DAY_KEYS, "vehicles", "cluster_id", distance_sql
        ),
        centroids,
    )


def _quantize_shares(days: DataFrame, *columns: str) -> DataFrame:
    """Apply a variance-stabilizing square root to the hourly shares and quantize to integer thousandths.

    With at most 1001 distinct values, an exact median needs little memory for any number of days.
    """
    return days.selectExpr(*columns, "posexplode(shape) AS (hour, share)").selectExpr(
        *columns, "hour", "int(1000 * sqrt(least(greatest(share, 0), 1))) AS level"
    )


def classify_days(labelled: DataFrame, days: DataFrame) -> DataFrame:
    """Return each day's `predicted` type, based on the nearest median profile of the `labelled` day types.

    Medians and L1 distance make the result robust to outliers such as closures or stuck detectors.
    """
    median_profiles = (
        _quantize_shares(labelled, "day_type")
        .groupBy("day_type", "hour")
        .agg(F.expr("median(level) AS typical"))
    )
    return (
        _quantize_shares(days, *_DAY_KEYS)
        .join(materialize(median_profiles), "hour")
        .groupBy(*_DAY_KEYS, "day_type")
        .agg(F.expr("sum(abs(level - typical)) AS distance"))
        .groupBy(*_DAY_KEYS)
        .agg(F.expr("min((distance, day_type)).day_type AS predicted"))
    )
