"""Invariant tests for the sampling queries, since sampled demand has no single expected result."""

import math
from collections import Counter, defaultdict

import pytest

from tests.brute_force import ids
from tests.support import at, parametrize_queries
from turnwise.keys import OD_KINDS
from turnwise.plans import sampling

SCENARIO_WEEK = at("2024-10-28 05:00:00"), at("2024-11-04 05:59:59")


def pair_intervals_with_results(intervals, results):
    """Return (key, problem, result rows) for each interval, asserting that no results belong to other intervals."""
    assert intervals and set(results) <= set(intervals)
    return [
        (key, interval, results.get(key, {})) for key, interval in intervals.items()
    ]


def get_interval_problems(answer, *kinds, width=900):
    return pair_intervals_with_results(
        answer.inputs.intervals(*kinds, width=width),
        answer.routes_by("corridor_id", "begin_s"),
    )


def get_route_uses(rows):
    return {route: row.uses for route, row in rows.items()}


def sum_turn_ratios(inputs):
    ratios = defaultdict(Counter)
    for corridor, observations in inputs.observed("ratio").items():
        for location, _, _, value in observations:
            ratios[corridor][location] += value
    return ratios


def check_turn_quotas(turns, uses):
    """Assert that no turn exceeds its quota by more than two trips, and return the routes no turn ratio blocks."""
    loads, has_capacity = turns.loads(uses), {}
    for (kind, loc), ratio in turns.targets.items():
        approach_volume = sum(
            load for (_, other_loc), load in loads.items() if other_loc[0] == loc[0]
        )
        quota = approach_volume * max(ratio, 0)
        assert loads[kind, loc] < quota + 2 + 1e-9
        has_capacity[kind, loc] = loads[kind, loc] < quota + 1 - 1e-9 and (
            approach_volume > 0 or ratio > 1e-9
        )
    return {
        route
        for route, locations in turns.passed.items()
        if all(map(has_capacity.get, locations))
    }


@parametrize_queries(sampling.sample_routes_min_locations)
def test_routes_pass_at_least_two_count_locations(answer):
    for _, interval, rows in get_interval_problems(answer, "turn"):
        interval.assert_sampled(rows, lambda locations: len(locations) >= 2)
        assert all(
            row.n_locations == len(interval.passed[route])
            for route, row in rows.items()
        )


@parametrize_queries(sampling.sample_routes_od)
def test_sample_satisfies_hourly_od_matrices(answer):
    for _, interval, rows in get_interval_problems(answer, *OD_KINDS, width=3600):
        interval.assert_sampled(rows)


@parametrize_queries(sampling.sample_routes_weighted, group_limits=[10])
def test_zero_weight_route_is_unused_when_weighted_route_has_same_locations(answer):
    for (corridor, _), interval, rows in get_interval_problems(answer, "turn", "edge"):
        interval.assert_sampled(rows)
        weighted_route_locations = [
            interval.passed[route] for route, row in rows.items() if row.weight > 0
        ]
        for route, row in rows.items():
            input_weights = [
                element.probability for element in answer.inputs.routes[corridor][route]
            ]
            assert row.weight == pytest.approx(
                sum(1 if weight is None else max(weight, 0) for weight in input_weights)
            )
            assert (
                row.weight > 0
                or row.uses == 0
                or interval.passed[route] not in weighted_route_locations
            )


@parametrize_queries(sampling.sample_replications)
def test_replications_are_valid_and_differ(answer):
    intervals = answer.inputs.intervals("turn", "edge")
    seeded_intervals = {
        (seed, *key): interval
        for seed in range(42, 47)
        for key, interval in intervals.items()
    }
    demands = defaultdict(set)
    for (seed, *key), interval, rows in pair_intervals_with_results(
        seeded_intervals, answer.routes_by("seed", "corridor_id", "begin_s")
    ):
        interval.assert_sampled(rows)
        demands[seed].update((*key, *volume) for volume in get_route_uses(rows).items())
    assert len(set(map(frozenset, demands.values()))) == 5


@parametrize_queries(sampling.sample_routes_to_total, group_limits=[2])
def test_totals_are_reached_unless_routes_are_exhausted(answer):
    for key, interval, rows in get_interval_problems(answer, "turn"):
        uses, total = get_route_uses(rows), answer.inputs.departures[key]
        assert {route: (row.total, row.counted) for route, row in rows.items()} == {
            route: (total, route in interval.counted) for route in interval.passed
        }
        interval.assert_not_overfilled(uses)
        counted_trips = sum(uses[route] for route in interval.counted)
        assert counted_trips == total or (
            counted_trips < total and not interval.open_routes(uses)
        )
        assert sum(uses.values()) == total or interval.counted == set(interval.passed)


@parametrize_queries(sampling.sample_routes_with_uncounted, group_limits=[10])
def test_uncounted_routes_are_sampled_only_while_a_counted_route_has_capacity(answer):
    for key, interval, rows in get_interval_problems(answer, "turn", "edge"):
        uses, total = get_route_uses(rows), answer.inputs.departures[key]
        assert {route: (row.total, row.counted) for route, row in rows.items()} == {
            route: (total, route in interval.counted) for route in interval.passed
        }
        interval.assert_not_overfilled(uses)
        assert sum(uses.values()) == total or (
            sum(uses.values()) < total and not interval.open_routes(uses)
        )
        assert interval.open_routes({}) or not any(uses.values())
    assert any(row.uses and not row.counted for row in answer.rows)


@parametrize_queries(sampling.trace_sampled_routes)
def test_exported_vehicles_satisfy_counts_and_use_expected_route_ids(answer):
    for (corridor, begin), interval, rows in get_interval_problems(
        answer, "turn", "edge"
    ):
        interval.assert_sampled(rows)
        ranks = {
            route: rank
            for rank, route in enumerate(sorted(answer.inputs.routes[corridor]))
        }
        assert all(
            row.xml_id == f"{begin}_{ranks[route]}" for route, row in rows.items()
        )


@parametrize_queries(sampling.cross_validate_demand)
def test_each_location_is_held_out_once_and_within_target_in_other_folds(answer):
    actual = answer.by("fold", "corridor_id", "begin_s", "kind", "loc")
    expected = {}
    observations = answer.inputs.observed("turn", "edge")
    sorted_locations = {
        corridor: sorted({row[0] for row in records})
        for corridor, records in observations.items()
    }
    for (corridor, begin), interval in answer.inputs.intervals("turn", "edge").items():
        for (kind, loc), target in interval.targets.items():
            holdout_fold = sorted_locations[corridor].index((kind, loc)) % 5
            expected |= {
                (fold, corridor, begin, kind, " ".join(loc)): (
                    fold == holdout_fold,
                    target,
                )
                for fold in range(5)
            }
    assert {key: (row.hidden, row.target) for key, row in actual.items()} == expected
    assert all(row.hidden or row.assigned <= max(row.target, 0) for row in answer.rows)


@parametrize_queries(sampling.sample_routes_ratios, group_limits=[5])
def test_sample_satisfies_edge_counts_subject_to_turn_ratios(answer):
    ratios = sum_turn_ratios(answer.inputs)
    for (corridor, _), interval, rows in get_interval_problems(answer, "edge"):
        uses = get_route_uses(rows)
        assert set(rows) == set(interval.passed)
        interval.assert_not_overfilled(uses)
        turns = answer.inputs.interval(corridor, ratios[corridor])
        assert not interval.open_routes(uses) & check_turn_quotas(turns, uses)


@parametrize_queries(sampling.sample_routes_ratios_only)
def test_total_is_distributed_by_turn_ratios_only(answer):
    inputs = answer.inputs
    turns = {
        corridor: inputs.interval(corridor, ratios)
        for corridor, ratios in sum_turn_ratios(inputs).items()
    }
    intervals = {key: turns[key[0]] for key in inputs.departures if key[0] in turns}
    for key, interval, rows in pair_intervals_with_results(
        intervals, answer.routes_by("corridor_id", "begin_s")
    ):
        uses = get_route_uses(rows)
        total = inputs.departures[key]
        assert {route: row.total for route, row in rows.items()} == dict.fromkeys(
            interval.counted, total
        )
        open_routes = check_turn_quotas(interval, uses) & interval.counted
        assert sum(uses.values()) == total or (
            sum(uses.values()) < total and not open_routes
        )
