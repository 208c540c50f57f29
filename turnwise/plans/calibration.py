"""Queries that optimise or scale route volumes to match the counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnwise.keys import INTERVAL_KEY, ROUTE_KEY
from turnwise.operators.balancing import balance_matrix
from turnwise.operators.calibration import calibrate_routes, calibration_outcome
from turnwise.operators.observations import compute_location_totals
from turnwise.operators.sampling import sample_routes
from turnwise.plans.network import Network, begin_s
from turnwise.session import materialize, materialize_all

VEHICLE_COST = 0.5
SAMPLE_BOUND = 2
INPUT_BOUND = 20


def _load_calibration_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[Network, DataFrame, DataFrame]:
    """Load the network, its quarter-hour targets (negatives clamped to 0) and the candidate routes' passes."""
    network = Network(spark, data_dir, ("turn", "edge"))
    targets = network.targets().withColumn("target", F.expr("greatest(target, 0)"))
    return network, *materialize_all(targets, network.passes())


def _with_outcome(calibrated: DataFrame, targets: DataFrame) -> DataFrame:
    calibrated = materialize(calibrated)
    return calibrated.join(calibration_outcome(calibrated, targets), INTERVAL_KEY)


def calibrate_routes_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optimise route volumes to cover as much of each quarter hour's counted traffic as possible."""
    _, targets, passes = _load_calibration_inputs(spark, data_dir)
    calibrated = _with_outcome(calibrate_routes(targets, passes), targets)
    return calibrated.selectExpr(
        "corridor_id", begin_s(), "edges", "achieved", "x", "uses"
    )


def calibrate_fewer_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optimise route volumes with a per-trip penalty, capping the total at the input's vehicle count."""
    network, targets, passes = _load_calibration_inputs(spark, data_dir)
    totals = network.totals(targets)
    calibrated = _with_outcome(
        calibrate_routes(targets, passes, totals=totals, vehicle_cost=VEHICLE_COST),
        targets,
    )
    cost_sql = f"{VEHICLE_COST}D * trips + net_deficit AS cost"
    return calibrated.join(totals, INTERVAL_KEY).selectExpr(
        "corridor_id", begin_s(), "edges", "total", cost_sql, "x", "uses"
    )


def calibrate_sampled_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optimise randomly sampled route volumes, adjusting each route by at most two trips."""
    _, targets, passes = _load_calibration_inputs(spark, data_dir)
    calibrated = calibrate_routes(
        targets, passes, prior=sample_routes(targets, passes), bound=SAMPLE_BOUND
    )
    return calibrated.selectExpr(
        "corridor_id", begin_s(), "edges", "prior AS sampled", "x", "uses"
    )


def calibrate_input_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the input demand to the full period's turn counts, adjusting each route by at most twenty trips."""
    network = Network(spark, data_dir, ["turn"])
    prior, targets = materialize_all(
        network.trips()
        .groupBy(*ROUTE_KEY)
        .agg(F.expr("0L AS interval_idx"), F.expr("count(*) AS uses")),
        compute_location_totals(network.observations).selectExpr(
            "*", "0L AS interval_idx", "total AS target"
        ),
    )
    calibrated = _with_outcome(
        calibrate_routes(
            targets, network.passes(prior), prior=prior, bound=INPUT_BOUND
        ),
        targets,
    )
    return calibrated.select(*ROUTE_KEY, "prior", "status", "net_deficit", "x", "uses")


def balance_od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the input origin-destination matrix to match the counted departures and arrivals."""
    network = Network(spark, data_dir, ("depart", "arrival"))
    return balance_matrix(network.trips(), network.observations)
