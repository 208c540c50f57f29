"""Balance a prior origin-destination matrix to observed departures and arrivals by iterative proportional fitting."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwise.functions.text import first_id, last_id
from turnwise.kernels.networks import fit_margins
from turnwise.operators.sizing import dispatch_by_group_size, find_oversized_groups
from turnwise.operators.zones import with_endpoints
from turnwise.session import materialize, get_target_partition_count


def _fit_in_task(cells: DataFrame, sweeps: int) -> DataFrame:
    schema = cells.selectExpr("*", "0D AS balanced").schema.toNullable()
    corridors = cells.repartition(
        get_target_partition_count(cells), "corridor_id"
    ).groupBy("corridor_id")
    return corridors.applyInArrow(lambda matrix: fit_margins(sweeps, matrix), schema)


def _fit_by_joins(cells: DataFrame, sweeps: int) -> DataFrame:
    cells = cells.withColumn("balanced", F.expr("double(prior)"))
    for _ in range(sweeps):
        for endpoint in ("origin", "destination"):
            factor = F.expr(
                f"coalesce(try_divide(max({endpoint}_goal), sum(balanced)), 1) AS factor"
            )
            with_factors = cells.join(
                cells.groupBy("corridor_id", endpoint).agg(factor),
                ["corridor_id", endpoint],
            )
            cells = with_factors.withColumn(
                "balanced", F.expr("balanced * factor")
            ).drop("factor")
        cells = materialize(cells)
    return cells


def balance_matrix(
    trips: DataFrame, observations: DataFrame, sweeps: int = 20
) -> DataFrame:
    """Return the `prior` and `balanced` trip counts for each pair of origin and destination edges.

    Each sweep scales every origin to its observed departures, then every destination to its
    observed arrivals. Endpoints with no observations or no trips are not scaled.
    """
    cells = (
        with_endpoints(trips)
        .groupBy("corridor_id", "origin", "destination")
        .agg(F.expr("count(*) AS prior"))
    )
    for endpoint, kind, edge in (
        ("origin", "depart", first_id("loc")),
        ("destination", "arrival", last_id("loc")),
    ):
        targets = (
            observations.filter(F.col("kind") == kind)
            .groupBy("corridor_id", edge.alias(endpoint))
            .agg(F.expr(f"greatest(sum(measured), 0) AS {endpoint}_goal"))
        )
        cells = cells.join(targets, ["corridor_id", endpoint], "left")
    cells = materialize(cells)
    in_task = partial(_fit_in_task, sweeps=sweeps)
    distributed = partial(_fit_by_joins, sweeps=sweeps)
    fitted = dispatch_by_group_size(
        find_oversized_groups(cells, ["corridor_id"]), [cells], in_task, distributed
    )
    return fitted.select("corridor_id", "origin", "destination", "prior", "balanced")
