"""Tests that random expansions of demand preserve volumes exactly and sample uniformly."""

import math
from collections import Counter, defaultdict

from tests.brute_force import ids
from tests.support import parametrize_queries
from turnwise.plans import exports


@parametrize_queries(exports.expand_trips, group_limits=[5])
def test_route_uses_expand_to_sequentially_numbered_trips(answer):
    assert (
        Counter((row.corridor_id, row.begin_s, ids(row.edges)) for row in answer.rows)
        == answer.inputs.volumes
    )
    next_position = Counter()
    bucket_counts = Counter()
    for row in sorted(answer.rows, key=lambda row: row.depart_s):
        assert row.position == next_position[row.corridor_id, row.begin_s]
        assert row.vehicle_id == f"{row.begin_s}_{row.position}"
        next_position[row.corridor_id, row.begin_s] += 1
        bucket_counts[(row.depart_s - row.begin_s) // 90] += 1
    assert set(bucket_counts) == set(range(10))
    assert all(
        abs(trips - len(answer.rows) / 10) <= 1.5 * math.sqrt(len(answer.rows)) + 1
        for trips in bucket_counts.values()
    )


@parametrize_queries(exports.round_scaled_demand)
def test_scaled_volumes_are_rounded_without_bias(answer):
    assert {
        (row.corridor_id, row.begin_s, ids(row.edges)): row.prior for row in answer.rows
    } == answer.inputs.volumes
    rounded_up = defaultdict(list)
    for row in answer.rows:
        assert row.scaled == row.prior * 1.25 and row.uses in (
            math.floor(row.scaled),
            math.ceil(row.scaled),
        )
        rounded_up[row.scaled % 1].append(row.uses > row.scaled)
    assert all(
        abs(sum(flags) - len(flags) * fraction) <= 2.5 * math.sqrt(len(flags))
        for fraction, flags in rounded_up.items()
    )


@parametrize_queries(exports.attach_stops, group_limits=[1])
def test_stops_are_sampled_uniformly_from_route_candidates(answer):
    trips_by_id = answer.by("trip_id")
    trips_by_route = defaultdict(list)
    for trip in answer.inputs.vehicles:
        if ids(trip.edges):
            trips_by_route[trip.corridor_id, ids(trip.edges)].append(
                trips_by_id.pop(trip.trip_id)
            )
    assert not trips_by_id
    for (corridor, path), trips in trips_by_route.items():
        choices = {
            row.element_id: len(row.stops)
            for row in answer.inputs.routes[corridor].get(path, ())
            if row.stops
        }
        choice_counts = Counter(trip.element_id for trip in trips)
        assert set(choice_counts) <= set(choices or [None])
        assert all(
            (trip.n_choices, trip.n_stops)
            == (len(choices), choices.get(trip.element_id, 0))
            for trip in trips
        )
        assert all(
            abs(choice_counts[element_id] - len(trips) / len(choices))
            <= 2.5 * math.sqrt(len(trips)) + 1
            for element_id in choices
        )


@parametrize_queries(exports.write_route_flows_xml)
def test_all_flow_styles_encode_same_volumes(answer):
    volumes = answer.inputs.volumes
    flows = answer.by("style", "corridor_id", "flow_id")
    paths = defaultdict(list)
    for corridor, path in sorted({(corridor, path) for corridor, _, path in volumes}):
        paths[corridor].append(path)
    assert len(flows) == 3 * len(volumes)
    for (corridor, begin, path), trips in volumes.items():
        rate = f"{trips / 900:.4f}"
        amounts = {
            "number": ("number", str(trips)),
            "poisson": ("period", f"exp({rate})"),
        }
        amounts["probability"] = (
            ("probability", rate) if trips <= 900 else amounts["number"]
        )
        for style, amount in amounts.items():
            flow = flows[style, corridor, f"{begin}_{paths[corridor].index(path)}"]
            assert (flow.edges, flow.attribute, flow.amount, flow.flow_end) == (
                " ".join(path),
                *amount,
                begin + 900,
            )
            assert (
                0
                <= flow.flow_begin - begin
                <= (900 / trips + 0.005 if style == "number" else 0)
            )
