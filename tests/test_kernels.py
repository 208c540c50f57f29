"""Unit tests for the sampling and linear programming kernels, without Spark."""

import math
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import IntervalProblem
from turnwise.kernels.drawing import SamplingRules, sample_block

WEIGHTS = {"x": 3.0, "y": 1.0, "z": 0.5, "w": 0.0}
CONTENDED_NETWORK = {
    "x": ["edge a"],
    "y": ["edge a", "edge b"],
    "z": ["edge a", "edge b", "edge c"],
    "w": ["edge c"],
}
TURN_RATIO_NETWORK = {
    "x": ["edge a", "ratio a b"],
    "y": ["edge a", "edge c", "ratio a c"],
    "z": ["ratio a b"],
    "w": ["ratio a c"],
}

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=200
)
network_strategy = st.lists(
    st.sets(st.integers(0, 5), min_size=1), min_size=1, max_size=8
)
counts = st.lists(st.integers(0, 12), min_size=6, max_size=6)


def draw(network, targets, rules=SamplingRules(), intervals=(0,), reverse=False):
    """Sample every interval with the same targets and return the trip counts by interval and route."""
    step = -1 if reverse else 1
    target_rows = [
        {
            "corridor_id": 1,
            "interval_idx": interval,
            "location": location,
            "target": float(target),
        }
        for interval in intervals
        for location, target in targets.items()
    ]
    pass_rows = [
        {
            "edges": route,
            "location": location,
            "weight": WEIGHTS.get(route, 1.0),
            "needs_od": False,
        }
        | {"urn": zlib.crc32((route if rules.weighted else location).encode())}
        for route, locations in network.items()
        for location in locations
    ]
    uses = {interval: dict.fromkeys(network, 0) for interval in intervals}
    block = [pa.Table.from_pylist(rows[::step]) for rows in (target_rows, pass_rows)]
    for row in sample_block(rules, [42], *block).to_pylist():
        uses[row["interval_idx"]][row["edges"]] = row["uses"]
    return uses


def exact_outcome_probabilities(network, targets, weighted):
    """Compute the probability of each final demand by enumerating all sequences of single draws."""

    @cache
    def compute_distribution(uses):
        loads = {
            loc: sum(
                trips for route, trips in zip(network, uses) if loc in network[route]
            )
            for loc in targets
        }
        turn_volume = sum(loads[loc] for loc in targets if "ratio" in loc)
        limits = {
            loc: turn_volume * target + 1 if "ratio" in loc else target
            for loc, target in targets.items()
        }
        open_routes = [
            route
            for route in network
            if all(loads[loc] < limits[loc] for loc in network[route])
        ]
        has_counted_route = any(
            "edge" in loc for route in open_routes for loc in network[route]
        )
        if not open_routes or (
            sum(uses) == targets["total"]
            if "total" in targets
            else not has_counted_route
        ):
            return {uses: 1.0}
        if weighted:
            weights = {
                route: WEIGHTS[route] for route in open_routes if WEIGHTS[route]
            } or dict.fromkeys(open_routes, 1)
        else:
            routes_per_location = Counter(
                loc for route in open_routes for loc in network[route]
            )
            weights = {
                route: sum(1 / routes_per_location[loc] for loc in network[route])
                for route in open_routes
            }
        distribution = Counter()
        for route, weight in weights.items():
            for outcome, prob in compute_distribution(
                tuple(n + (other == route) for other, n in zip(network, uses))
            ).items():
                distribution[outcome] += prob * weight / sum(weights.values())
        return distribution

    return compute_distribution((0,) * len(network))


@pytest.mark.parametrize("weighted", [False, True])
@pytest.mark.parametrize(
    ("network", "targets"),
    [
        (CONTENDED_NETWORK, {"edge a": 5, "edge b": 2, "edge c": 3}),
        (CONTENDED_NETWORK, {"edge a": 5, "edge b": 2, "edge c": 3, "total": 4}),
        (
            TURN_RATIO_NETWORK,
            {
                "edge a": 5,
                "edge c": 1,
                "ratio a b": 0.75,
                "ratio a c": 0.25,
                "total": 9,
            },
        ),
        (
            TURN_RATIO_NETWORK,
            {"edge a": 4, "edge c": 2, "ratio a b": 0.5, "ratio a c": 0.375},
        ),
    ],
)
def test_samples_match_sequential_draw_distribution(network, targets, weighted):
    n_runs = 8000
    expected = exact_outcome_probabilities(network, targets, weighted)
    demands = draw(network, targets, SamplingRules(weighted), range(n_runs))
    observed = Counter(tuple(uses.values()) for uses in demands.values())
    assert set(observed) <= set(expected)
    for outcome, prob in expected.items():
        assert (
            abs(observed[outcome] - n_runs * prob) <= 4 * math.sqrt(n_runs * prob) + 2
        )


@deterministic_settings
@given(network_strategy, counts, st.booleans())
def test_sample_is_maximal_without_exceeding_targets(
    route_locations, target_counts, weighted
):
    network = {
        f"r{n}": [f"edge {loc}" for loc in locations]
        for n, locations in enumerate(route_locations)
    }
    targets = {f"edge {loc}": count - 1 for loc, count in enumerate(target_counts[:5])}
    uses = draw(network, targets, SamplingRules(weighted))[0]
    interval = IntervalProblem(
        targets, network, lambda route, location: location in network[route]
    )
    interval.assert_not_overfilled(uses)
    assert not interval.open_routes(uses)


def test_interval_sample_is_independent_of_other_rows_and_row_order():
    targets = {"edge a": 50, "edge b": 20, "edge c": 30}
    block_uses = draw(
        CONTENDED_NETWORK | {"other": ["edge 0"]},
        targets,
        intervals=range(9),
        reverse=True,
    )
    assert block_uses[5] == draw(CONTENDED_NETWORK, targets, intervals=[5])[5] | {
        "other": 0
    }


def assert_vertex(route_locations, capacities, volumes, upper_bound=math.inf):
    """Assert that the solution is a vertex of the feasible region.

    The binding capacity constraints must uniquely determine all route volumes strictly between their bounds.
    """
    interior_routes = np.flatnonzero((volumes > 1e-7) & (volumes < upper_bound - 1e-7))
    matrix = np.zeros((len(capacities), len(interior_routes)))
    loads = np.zeros(len(capacities))
    for column, route in enumerate(interior_routes):
        matrix[list(route_locations[route]), column] = 1
    for locations, trips in zip(route_locations, volumes):
        loads[list(locations)] += trips
    assert not len(interior_routes) or np.linalg.matrix_rank(
        matrix[loads > np.array(capacities) - 1e-6]
    ) == len(interior_routes)
