"""Route sampling loop for one block of a corridor's intervals.

Each draw changes which routes are eligible for the next, so this is the only sequential step of
sampling. The network is indexed once per block and reused for all of its intervals, and the cost of a
draw does not grow with the size of the network.

Each urn (a pool of candidate routes) has its own random stream and clock. Disconnected components of a
network therefore draw the same trips at the same times, whether they are sampled together or separately.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import blake2b
from heapq import heappop, heappush, heapreplace
from itertools import chain, islice
from math import isnan, log, nan

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from turnwise.kernels.arrays import (
    Adjacency,
    repeat_key_columns,
    encode,
    lookup_indices,
)
from turnwise.keys import DRAWS, OD_KINDS, TOTAL

SAMPLE_SCHEMA = pa.schema(
    {
        "corridor_id": pa.int64(),
        "seed": pa.int32(),
        "interval_idx": pa.int64(),
        "edges": pa.string(),
        "weight": pa.float64(),
        "n_locations": pa.int64(),
        "uses": pa.int64(),
    }
)
TIMELINE_SCHEMA = pa.schema(
    {
        "corridor_id": pa.int64(),
        "interval_idx": pa.int64(),
        "part": pa.int64(),
        "draw": pa.int64(),
        "resort": pa.float64(),
        "moment": pa.float64(),
        "change": pa.int64(),
        "cut_short": pa.bool_(),
    }
)

# The multiplier of the 128-bit PCG generators. The top 64 bits of such a congruential stream pass BigCrush.
_MULTIPLIER = 0x2360ED051FC65DA44385DF649FCCF645
_STATE_MASK = 2**128 - 1
_TO_FRACTION = 2.0**-128


@dataclass(frozen=True)
class SamplingRules:
    """Configuration for route sampling.

    weighted: sample from all open routes by weight, instead of picking a location and then a route.
    min_locations: minimum number of measured locations a route must pass in the interval. If 0, uncounted
        routes are also sampled by weight toward the interval's total, as long as a counted route is open.
    ratio_tolerance: number of trips by which a turn may exceed its target ratio.
    """

    weighted: bool = False
    min_locations: int = 1
    ratio_tolerance: float = 1.0

    def __post_init__(self):
        if self.min_locations < (0 if self.weighted else 1):
            raise ValueError(
                "min_locations must be at least 1, or 0 when drawing by weight"
            )
        if self.ratio_tolerance < 0:
            raise ValueError("ratio_tolerance must not be negative")


class _Network:
    """Index of a corridor's route-location pairs. Locations are named `<kind> <ids>`.

    Routes are drawn from urns: one per location or, if `weighted`, one per route with its weight as the rate.
    """

    def __init__(self, passes: pa.Table, weighted: bool):
        self.routes, route_ids = encode(passes["edges"])
        self.locations, location_ids = encode(passes["location"])
        self.through = Adjacency(location_ids, route_ids)
        self.passed = Adjacency(route_ids, location_ids)
        self.weights = np.zeros(len(self.routes))
        self.weights[route_ids] = passes["weight"].to_numpy()
        self.urns = (
            [[route] for route in range(len(self.routes))]
            if weighted
            else self.through.members
        )
        self.rates = self.weights.tolist() if weighted else [1.0] * len(self.locations)
        keys = np.zeros(len(self.urns), np.int64)
        keys[route_ids if weighted else location_ids] = passes["urn"].to_numpy()
        self.urn_keys = keys.view(np.uint64).tolist()
        self.needs_od = passes["needs_od"][0].as_py()
        name_parts = pc.split_pattern(self.locations, " ", max_splits=2)
        kinds = pc.list_element(name_parts, 0).to_numpy(zero_copy_only=False)
        self.is_od = np.isin(kinds, OD_KINDS)
        self.approach_of_ratio = {
            int(i): name_parts[i][1].as_py() for i in np.flatnonzero(kinds == "ratio")
        }


class _UrnSampler:
    """Priority queue that selects urns in proportion to their rates and draws an open route from each.

    Waiting times are exponential and therefore memoryless, so an empty urn can be removed from the
    queue and re-added when a route reopens without introducing bias. Urns with rate 0 are a fallback:
    they run on a separate clock, and drawing from one resets the main clock. `blocks` holds the number
    of constraints blocking each route.
    """

    def __init__(self, network: _Network, block_counts: list[int], key: str):
        self.network, self.blocks = network, block_counts
        self.key = int.from_bytes(blake2b(key.encode(), digest_size=16).digest())
        self.queue: list[tuple[bool, float, int]] = []
        self.left_in: dict[int, list[int]] = {}
        self.states: dict[int, int] = {}
        self.resort = self.moment = 0.0

    def _first_state(self, urn: int) -> int:
        state = (self.key ^ self.network.urn_keys[urn]) * _MULTIPLIER & _STATE_MASK
        return state ^ state >> 64 | 1

    def fill(self, urns: Iterable[int]) -> None:
        """Restore all routes to the given urns and enqueue any urn that is not already queued."""
        for urn in urns:
            if urn not in self.left_in:
                state = self.states[urn] = (
                    self.states.get(urn) or self._first_state(urn)
                ) * _MULTIPLIER & _STATE_MASK
                rate = self.network.rates[urn]
                wait = -log(state * _TO_FRACTION)
                heappush(
                    self.queue,
                    (
                        not rate,
                        self.moment + wait / rate if rate else self.resort + wait,
                        urn,
                    ),
                )
            self.left_in[urn] = self.network.urns[urn]

    def __iter__(self) -> Iterator[int]:
        """Yield routes. The top 32 bits of the RNG state select the route; the rest set the next waiting time."""
        queue = self.queue
        candidates = self.left_in
        block_counts = self.blocks
        rates = self.network.rates
        states = self.states
        while queue:
            is_fallback, now, urn = queue[0]
            routes, state = candidates[urn], states[urn] * _MULTIPLIER & _STATE_MASK
            route = routes[(state >> 96) * len(routes) >> 32]
            if block_counts[route]:
                routes = candidates[urn] = [
                    other for other in routes if not block_counts[other]
                ]
                if not routes:
                    del candidates[urn]
                    heappop(queue)
                    continue
                state = state * _MULTIPLIER & _STATE_MASK
                route = routes[(state >> 96) * len(routes) >> 32]
            states[urn], wait = state, -log(
                (state & 0xFFFF_FFFF_FFFF_FFFF_FFFF_FFFF) * 2.0**-96
            )
            if is_fallback:
                self.resort, self.moment = now, 0.0
                heapreplace(queue, (True, now + wait, urn))
            else:
                self.moment = now
                heapreplace(queue, (False, now + wait / rates[urn], urn))
            yield route


class _TurnQuotas:
    """Enforces turn ratios as quotas that grow with approach volume, blocking and reopening routes as needed."""

    def __init__(
        self,
        network: _Network,
        ratios: dict[int, float],
        block_counts: list[int],
        tolerance: float,
    ):
        self.network = network
        self.ratios = ratios
        self.blocks = block_counts
        self.tolerance = tolerance
        self.full = {turn: ratio <= 0 for turn, ratio in ratios.items()}
        # Turns on the same approach share one dict of trip counts.
        approaches: dict[str, dict[int, int]] = {}
        self.tallies = {
            turn: approaches.setdefault(network.approach_of_ratio[turn], {})
            for turn in ratios
        }
        for turn, trip_counts in self.tallies.items():
            trip_counts[turn] = 0

    def record(self, route: int) -> list[int]:
        """Record a trip on `route` and return the routes that reopen as a result."""
        routes_by_location, block_counts, released_routes = (
            self.network.through.members,
            self.blocks,
            [],
        )
        for route_turn in filter(
            self.tallies.__contains__, self.network.passed.members[route]
        ):
            trip_counts = self.tallies[route_turn]
            trip_counts[route_turn] += 1
            approach_volume = sum(trip_counts.values())
            for turn, trips in trip_counts.items():
                is_full = trips >= approach_volume * self.ratios[turn] + self.tolerance
                if is_full != self.full[turn]:
                    self.full[turn], delta = is_full, 1 if is_full else -1
                    for other in routes_by_location[turn]:
                        block_counts[other] += delta
                    if not is_full:
                        released_routes += routes_by_location[turn]
        return [other for other in released_routes if not block_counts[other]]


class _IntervalSampler:
    """Samples routes for one interval. `remaining` starts as the per-location targets, with NaN for no target.

    Turn ratios and uncounted routes are never exhausted, so they are only sampled while `wanted` is true:
    while an open route passes a count location or, if the interval has a total, any measured location.
    """

    def __init__(
        self,
        urn_sampler: _UrnSampler,
        remaining: list[float],
        has_total: bool,
        rules: SamplingRules,
    ):
        self.lottery = urn_sampler
        self.room = remaining
        self.weighted = rules.weighted
        network = urn_sampler.network
        ratios = {
            turn: max(remaining[turn], 0.0)
            for turn in network.approach_of_ratio
            if not isnan(remaining[turn])
        }
        self.quotas = (
            _TurnQuotas(network, ratios, urn_sampler.blocks, rules.ratio_tolerance)
            if ratios
            else None
        )
        self.measured = {
            location for location, target in enumerate(remaining) if not isnan(target)
        }
        self.wanting = self.measured if has_total else self.measured.difference(ratios)
        self.may_outlast = rules.min_locations == 0 if has_total else bool(ratios)
        self.counted = self.maybe_open = None
        for turn in ratios:
            remaining[turn] = nan

    def wanted(self) -> bool:
        """Return whether any counted route is open. Routes found blocked are not rechecked until they reopen."""
        if self.counted is None:
            self.counted = set().union(
                *(
                    self.lottery.network.through.members[location]
                    for location in self.wanting
                )
            )
            self.maybe_open = set(self.counted)
        while self.maybe_open:
            if not self.lottery.blocks[route := self.maybe_open.pop()]:
                self.maybe_open.add(route)
                return True
        return False

    def __iter__(self) -> Iterator[int]:
        """Yield sampled routes until no route is open."""
        urn_sampler = self.lottery
        remaining = self.room
        quotas = self.quotas
        block_counts = self.lottery.blocks
        routes_by_location = urn_sampler.network.through.members
        locations_by_route = urn_sampler.network.passed.members
        for route in urn_sampler:
            for location in locations_by_route[route]:
                remaining[location] -= 1.0
                if remaining[location] == 0.0:
                    for other in routes_by_location[location]:
                        block_counts[other] += 1
            if quotas and (reopened := quotas.record(route)):
                if self.counted:
                    self.maybe_open.update(self.counted.intersection(reopened))
                affected_locations = chain.from_iterable(
                    locations_by_route[other] for other in reopened
                )
                urn_sampler.fill(
                    reopened
                    if self.weighted
                    else self.measured.intersection(affected_locations)
                )
            yield route

    def while_wanted(self) -> Iterable[int]:
        return (
            (route for _, route in zip(iter(self.wanted, False), self))
            if self.may_outlast
            else self
        )


class _IntervalBlock:
    """A batch of intervals on the same network, stored as matrices with one row per interval."""

    def __init__(self, rules: SamplingRules, limits: pa.Table, passes: pa.Table):
        self.rules = rules
        self.corridor = limits["corridor_id"][0].as_py()
        self.network = network = _Network(passes, rules.weighted)
        self.intervals, row_indices = np.unique(
            limits["interval_idx"].to_numpy(), return_inverse=True
        )
        # Column layout: the locations, the TOTAL and DRAWS limits, then a catch-all for locations without routes.
        col_indices = lookup_indices(
            limits["location"],
            pa.concat_arrays([network.locations, pa.array([TOTAL, DRAWS])]),
        )
        limit_matrix = np.full((len(self.intervals), len(network.locations) + 3), nan)
        limit_matrix[row_indices, col_indices] = limits["target"].to_numpy()
        self.targets = limit_matrix[:, :-3]
        self.totals, self.draws = (
            [None if isnan(n) else max(int(n), 0) for n in limit_matrix[:, i]]
            for i in (-3, -2)
        )

        is_measured = ~np.isnan(self.targets)
        self.n_locations = network.passed.count(is_measured)
        min_locations = np.maximum(rules.min_locations, np.isnan(limit_matrix[:, [-3]]))
        self.blocks = network.passed.count(self.targets <= 0) + (
            self.n_locations < min_locations
        )
        if network.needs_od:
            self.blocks += network.passed.count(network.is_od & is_measured) == 0
        is_open = self.blocks == 0
        self.open_urns = (
            is_open
            if rules.weighted
            else is_measured & (network.through.count(is_open) > 0)
        )

    def run(self, seed: int, row: int) -> _IntervalSampler:
        urn_sampler = _UrnSampler(
            self.network,
            self.blocks[row].tolist(),
            f"{seed}/{self.corridor}/{self.intervals[row]}",
        )
        urn_sampler.fill(self.open_urns[row].nonzero()[0].tolist())
        return _IntervalSampler(
            urn_sampler,
            self.targets[row].tolist(),
            self.totals[row] is not None,
            self.rules,
        )

    def uses(self, seed: int, row: int) -> list[int]:
        sampler = self.run(seed, row)
        trip_counts = [0] * len(self.network.routes)
        n_draws = self.draws[row]
        for route in (
            islice(sampler.while_wanted(), self.totals[row])
            if n_draws is None
            else islice(sampler, n_draws)
        ):
            trip_counts[route] += 1
        return trip_counts


def sample_block(
    rules: SamplingRules, seeds: Sequence[int], limits: pa.Table, passes: pa.Table
) -> pa.Table:
    """Return trip counts per seed and interval for routes that are initially open or receive trips.

    Random streams are seeded by interval and urn keys, and routes are processed in sorted order, so the
    result is independent of row order and of the other contents of the block.
    """
    if not limits.num_rows or not passes.num_rows:
        return SAMPLE_SCHEMA.empty_table()
    block = _IntervalBlock(rules, limits, passes)
    trip_counts = np.array(
        [
            [block.uses(seed, row) for row in range(len(block.intervals))]
            for seed in seeds
        ]
    )
    seed_idx, row, route = np.nonzero((block.blocks == 0) | (trip_counts > 0))
    key_columns = [
        np.full(len(route), block.corridor),
        np.take(seeds, seed_idx),
        block.intervals[row],
    ]
    route_columns = [
        block.network.routes.take(route),
        block.network.weights[route],
        block.n_locations[row, route],
    ]
    return pa.table(
        [*key_columns, *route_columns, trip_counts[seed_idx, row, route]],
        schema=SAMPLE_SCHEMA,
    )


def sample_by_route(
    rules: SamplingRules, seeds: Sequence[int], limits: pa.Table, passes: pa.Table
) -> pa.Table:
    """Run `sample_block` and sort by route, so that the repeated `edges` strings compress well downstream."""
    return sample_block(rules, seeds, limits, passes).sort_by("edges")


def time_draws(
    rules: SamplingRules, seed: int, limits: pa.Table, passes: pa.Table
) -> pa.Table:
    """Return the draw timeline for one part of an interval, up to its draw limit. Draw 0 is the initial state.

    `change` is +1 where the part starts needing draws and -1 where it stops.
    """
    if not limits.num_rows or not passes.num_rows:
        return TIMELINE_SCHEMA.empty_table()
    block = _IntervalBlock(rules, limits, passes)
    sampler, (max_draws,) = block.run(seed, 0), block.draws
    steps = (
        (sampler.lottery.resort, sampler.lottery.moment, sampler.wanted())
        for _ in chain([None], islice(sampler, max_draws))
    )
    fallback_times, times, needs_draws = np.fromiter(steps, np.dtype((float, 3))).T
    draw = np.arange(len(times))
    key_columns = repeat_key_columns(limits, TIMELINE_SCHEMA.names[:3], len(times))
    change = np.diff(needs_draws, prepend=0).astype(np.int64)
    return pa.table(
        [*key_columns.values(), draw, fallback_times, times, change, draw == max_draws],
        schema=TIMELINE_SCHEMA,
    )
