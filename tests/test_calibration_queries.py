"""Check that calibrated volumes are feasible and match a reference solver's objective. Optima may not be unique."""

import math
from collections import Counter, defaultdict

from pytest import approx

from tests.brute_force import solve_simplex
from tests.support import parametrize_queries
from turnwise.plans import calibration


def compute_optimal_objective(
    interval, trip_cost=0.0, max_trips=None, prior=None, bound=None
):
    """Return the maximum of counted traffic minus trip costs, subject to the target constraints."""
    routes = sorted(interval.counted)
    lower_bounds = {
        route: max(prior[route] - bound, 0) if prior else 0 for route in routes
    }
    min_loads = interval.loads(lower_bounds)
    constraints = [
        (
            [n for n, route in enumerate(routes) if loc in interval.passed[route]],
            max(target, 0) - min_loads[loc],
        )
        for loc, target in interval.targets.items()
    ]
    if prior:
        constraints += [
            ([n], prior[route] + bound - lower_bounds[route])
            for n, route in enumerate(routes)
        ]
    if max_trips is not None:
        constraints.append((range(len(routes)), max_trips))
    return sum(min_loads.values()) + solve_simplex(
        [len(interval.passed[route]) - trip_cost for route in routes], constraints
    )


def achieved(interval, rows):
    """Assert that `uses` is the floor or ceiling of `x`, then return the counted traffic of the unrounded volumes."""
    assert all(
        row.uses in (math.floor(row.x), math.ceil(row.x)) for row in rows.values()
    )
    return sum(interval.loads({route: row.x for route, row in rows.items()}).values())


def solved(answer):
    intervals = {
        key: interval
        for key, interval in answer.inputs.intervals("turn", "edge").items()
        if interval.counted
    }
    results = answer.routes_by("corridor_id", "begin_s")
    assert intervals and set(results) == set(intervals)
    for key, interval in intervals.items():
        assert set(results[key]) == interval.counted
        interval.assert_not_overfilled(
            {route: row.x for route, row in results[key].items()}
        )
        yield key, interval, results[key]


@parametrize_queries(calibration.calibrate_routes_full, group_limits=[5])
def test_full_calibration_maximizes_counted_traffic(answer):
    for _, interval, rows in solved(answer):
        optimum = approx(compute_optimal_objective(interval), abs=1e-6)
        assert achieved(interval, rows) == optimum
        assert all(row.achieved == optimum for row in rows.values())


@parametrize_queries(calibration.calibrate_fewer_vehicles, group_limits=[30])
def test_penalized_calibration_minimizes_cost_within_trip_limit(answer):
    for key, interval, rows in solved(answer):
        max_trips, trips = answer.inputs.departures[key], sum(
            row.x for row in rows.values()
        )
        measured = sum(max(target, 0) for target in interval.targets.values())
        min_cost = approx(
            measured - compute_optimal_objective(interval, 0.5, max_trips), abs=1e-6
        )
        assert trips <= max_trips + 1e-6
        assert 0.5 * trips + measured - achieved(interval, rows) == min_cost
        assert all(
            (row.total, row.cost) == (max_trips, min_cost) for row in rows.values()
        )


@parametrize_queries(calibration.calibrate_sampled_routes)
def test_sampled_calibration_is_optimal_within_two_trips_per_route(answer):
    for _, interval, rows in solved(answer):
        sampled = {route: row.sampled for route, row in rows.items()}
        interval.assert_not_overfilled(sampled)
        assert not interval.open_routes(sampled)
        assert all(abs(row.x - row.sampled) <= 2 + 1e-9 for row in rows.values())
        assert achieved(interval, rows) == approx(
            compute_optimal_objective(interval, prior=sampled, bound=2), abs=1e-6
        )


@parametrize_queries(calibration.calibrate_input_routes)
def test_input_demand_is_calibrated_only_when_below_target_and_feasible(answer):
    priors = defaultdict(Counter)
    results = answer.routes_by("corridor_id")
    for (corridor, _, path), trips in answer.inputs.volumes.items():
        priors[corridor][path] += trips
    assert {
        corridor: {path: row.prior for path, row in rows.items()}
        for corridor, rows in results.items()
    } == priors
    observed = answer.inputs.observed("turn")
    for corridor, prior in priors.items():
        targets, rows = Counter(), results[corridor]
        for location, _, _, value in observed[corridor]:
            targets[location] += int(value)
        interval = answer.inputs.interval(corridor, targets, prior)
        measured = sum(targets.values())
        min_loads = interval.loads(
            {path: max(trips - 20, 0) for path, trips in prior.items()}
        )
        volumes = {path: row.x for path, row in rows.items()}
        if measured <= sum(interval.loads(prior).values()):
            status = "skipped"
        else:
            status = (
                "infeasible"
                if any(min_loads[loc] > target for loc, target in targets.items())
                else "solved"
            )
        if status == "solved":
            interval.assert_not_overfilled(volumes)
            for path, x in volumes.items():
                assert (
                    abs(x - prior[path]) <= 20 + 1e-9
                    if path in interval.counted
                    else x == 0
                )
            assert achieved(interval, rows) == approx(
                compute_optimal_objective(interval, prior=prior, bound=20), abs=1e-6
            )
        else:
            assert volumes == prior
        deficit = approx(measured - achieved(interval, rows), abs=1e-6)
        assert all(
            (row.status, row.net_deficit) == (status, deficit) for row in rows.values()
        )


@parametrize_queries(calibration.balance_od_matrix)
def test_od_balancing_matches_iterative_proportional_fitting(answer):
    prior, targets = Counter(), Counter()
    for (corridor, _, path), trips in answer.inputs.volumes.items():
        prior[corridor, path[0], path[-1]] += trips
    for corridor, observed in answer.inputs.observed("depart", "arrival").items():
        for (kind, loc), _, _, value in observed:
            targets[
                (corridor, 1, loc[0]) if kind == "depart" else (corridor, 2, loc[-1])
            ] += value
    balanced = dict(prior)
    for axis in (1, 2) * 20:
        marginals = Counter()
        for cell, trips in balanced.items():
            marginals[cell[0], axis, cell[axis]] += trips
        for cell in balanced:
            if (key := (cell[0], axis, cell[axis])) in targets and marginals[key]:
                balanced[cell] *= max(targets[key], 0) / marginals[key]
    actual = {
        cell: (row.prior, row.balanced)
        for cell, row in answer.by("corridor_id", "origin", "destination").items()
    }
    assert actual == {
        cell: (trips, approx(balanced[cell], abs=1e-9)) for cell, trips in prior.items()
    }
