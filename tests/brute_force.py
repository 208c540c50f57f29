"""Brute-force reference implementations of the queries, sharing no code or optimizations with the library."""

import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timezone
from functools import cache, cached_property
from itertools import groupby
from types import SimpleNamespace
from zoneinfo import ZoneInfo

import numpy as np
import pyarrow.parquet as pq

CHICAGO = ZoneInfo("America/Chicago")


def ids(text):
    return tuple(re.findall(r"[^ \t\n\v\f\r]+", text or ""))


def number(text):
    return (
        float(text)
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text or "", re.ASCII)
        else None
    )


def parse_time_seconds(text):
    if parts := re.fullmatch(r"(\d+):(\d+):(\d+(?:\.\d+)?)", text or "", re.ASCII):
        return int(parts[1]) * 3600 + int(parts[2]) * 60 + float(parts[3])
    return number(text)


def get_bin_start(event_time):
    """Return the start of the 15-minute bin containing `event_time`, in epoch seconds."""
    return int(event_time.timestamp() // 900 * 900)


def to_utc_datetime(seconds):
    return datetime.fromtimestamp(seconds, timezone.utc)


def to_local_datetime(seconds):
    return datetime.fromtimestamp(seconds, CHICAGO)


def path_contains_location(path, loc):
    edges = tuple(edge for edge, _ in groupby(loc))
    return loc[0] in path and path[path.index(loc[0]) :][: len(edges)] == edges


def prorate(observations, width, origin=0):
    """Prorate (location, begin, end, value) tuples into targets keyed by interval start and location."""
    targets = defaultdict(Counter)
    for location, begin, end, value in observations:
        for index in range(
            math.floor((begin - origin) / width) - 1,
            math.ceil((end - origin) / width) + 1,
        ):
            start = origin + index * width
            if (
                overlap := min(end, origin + (index + 1) * width) - max(begin, start)
            ) > 0:
                targets[start][location] += int(value * (overlap / (end - begin)))
    return targets


def solve_simplex(objective, limits):
    """Return max(objective . x) for x >= 0 by tableau simplex. Each limit is (variables, upper bound on their sum)."""
    n, m = len(objective), len(limits)
    tableau = np.zeros((m + 1, n + m + 1))
    tableau[m, :n] = objective
    for row, (variables, upper_bound) in enumerate(limits):
        tableau[row, [*variables, n + row]], tableau[row, -1] = 1, upper_bound
    # Perturb the bounds to break ties, which could otherwise cause cycling.
    tableau[:m, -1] += np.random.default_rng(0).uniform(0, 1e-9, m)
    while tableau[m, :-1].max(initial=0) > 1e-9:
        column = tableau[:, tableau[m, :-1].argmax()].copy()
        row = min(
            np.flatnonzero(column[:m] > 1e-9), key=lambda i: tableau[i, -1] / column[i]
        )
        pivot = tableau[row] / column[row]
        tableau -= np.outer(column, pivot)
        tableau[row] = pivot
    return -tableau[m, -1]


class IntervalProblem:
    """Sampling problem for one interval: `targets` by location, and the target locations `passed` by each route."""

    def __init__(self, targets, routes, passes):
        self.targets = targets
        self.passed = {
            route: [location for location in targets if passes(route, location)]
            for route in routes
        }
        self.counted = {route for route, locations in self.passed.items() if locations}

    def loads(self, trip_counts):
        loads = dict.fromkeys(self.targets, 0)
        for route, trips in trip_counts.items():
            for location in self.passed[route]:
                loads[location] += trips
        return loads

    def open_routes(self, trip_counts, is_allowed=bool):
        """Return the routes that have capacity for another trip and whose location list satisfies `is_allowed`."""
        loads = self.loads(trip_counts)
        return {
            route
            for route, locations in self.passed.items()
            if is_allowed(locations)
            and all(loads[location] < self.targets[location] for location in locations)
        }

    def assert_not_overfilled(self, trip_counts):
        assert min(trip_counts.values(), default=0) >= 0
        for location, load in self.loads(trip_counts).items():
            assert load <= max(self.targets[location], 0) + 1e-6, location

    def assert_sampled(self, rows, is_allowed=bool):
        """Assert that the rows match the initially open routes, no target is exceeded, and no trip can be added."""
        trip_counts = {route: row.uses for route, row in rows.items()}
        assert set(rows) == self.open_routes({}, is_allowed)
        self.assert_not_overfilled(trip_counts)
        assert not self.open_routes(trip_counts, is_allowed)


class InputTables:
    """In-memory cache of the input tables in a directory."""

    def __init__(self, folder):
        self.folder = folder
        self.read, self.passes = cache(self._read), cache(self._passes)

    def _read(self, name):
        def null_if_non_finite(value):
            return (
                None if isinstance(value, float) and not math.isfinite(value) else value
            )

        records = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        return [
            SimpleNamespace(
                **{key: null_if_non_finite(value) for key, value in record.items()}
            )
            for record in records
        ]

    @cached_property
    def routes(self):
        """Candidate route rows grouped by corridor and path."""
        routes = defaultdict(dict)
        for row in self.read("candidate_routes"):
            if ids(row.edges):
                routes[row.corridor_id].setdefault(ids(row.edges), []).append(row)
        return routes

    @cached_property
    def zones(self):
        zones = defaultdict(lambda: (set(), set()))
        for row in sorted(
            self.read("zone_definitions"), key=lambda row: row.definition_id
        ):
            sources, sinks = (
                [set(ids(row.edges))] * 2
                if ids(row.edges)
                else zones[row.corridor_id, row.zone_id]
            )
            zones[row.corridor_id, row.zone_id] = sources | set(
                row.sources or ()
            ), sinks | set(row.sinks or ())
        return zones

    @cached_property
    def vehicles(self):
        return [
            row
            for row in self.read("input_trips")
            if row.traveller == "vehicle" and row.depart_s is not None
        ]

    @cached_property
    def departures(self):
        """Vehicle counts by corridor and interval start, including vehicles without edges."""
        return Counter(
            (row.corridor_id, int(row.depart_s // 900 * 900)) for row in self.vehicles
        )

    @cached_property
    def volumes(self):
        """Vehicle counts by corridor, interval start and path."""
        routed_vehicles = (row for row in self.vehicles if ids(row.edges))
        return Counter(
            (row.corridor_id, int(row.depart_s // 900 * 900), ids(row.edges))
            for row in routed_vehicles
        )

    def observed(self, *kinds):
        """Return valid observations of the given kinds as (location, begin, end, value) tuples by corridor."""
        observations = defaultdict(list)
        for row in self.read("observations"):
            if (
                row.kind in kinds
                and ids(row.loc)
                and None not in (row.measured, row.begin_s, row.end_s)
            ):
                if row.end_s > row.begin_s:
                    observations[row.corridor_id].append(
                        ((row.kind, ids(row.loc)), row.begin_s, row.end_s, row.measured)
                    )
        return observations

    def _passes(self, corridor, path, location):
        kind, loc = location
        if kind == "zone_od":
            return (
                path[0] in self.zones[corridor, loc[0]][0]
                and path[-1] in self.zones[corridor, loc[-1]][1]
            )
        if kind in ("depart", "arrival", "od"):
            return (kind == "arrival" or path[0] == loc[0]) and (
                kind == "depart" or path[-1] == loc[-1]
            )
        return path_contains_location(path, loc)

    def interval(self, corridor, targets, routes=None):
        routes = self.routes[corridor] if routes is None else routes
        return IntervalProblem(
            targets,
            routes,
            lambda path, location: self.passes(corridor, path, location),
        )

    def intervals(self, *kinds, width=900):
        """Build sampling problems from observations of the given kinds, keyed by corridor and interval start."""
        return {
            (corridor, begin): self.interval(corridor, targets)
            for corridor, observations in self.observed(*kinds).items()
            for begin, targets in prorate(observations, width).items()
        }

    def turn_targets(self, period=None):
        """Aggregate turn counts by corridor and bin, zero-filling gaps within `period` or, by default, each day."""
        intersections = {row.intersection_id: row for row in self.read("intersections")}
        series = defaultdict(Counter)
        for row in self.read("turn_counts"):
            event_time = row.data_update_time
            intersection = intersections.get(row.intersection_id)
            if None in (
                event_time,
                intersection,
                row.entrance_direction,
                row.exit_direction,
            ):
                continue
            if period is None or period[0] <= event_time <= period[1]:
                turn = "turn", (
                    f"{intersection.code}-{row.entrance_direction}-in",
                    f"{intersection.code}-{row.exit_direction}-out",
                )
                day = None if period else event_time.astimezone(CHICAGO).date()
                series[intersection.corridor_id, turn, day][
                    get_bin_start(event_time)
                ] += (row.vehicle_count or 0)
        targets = defaultdict(dict)
        for (corridor, turn, _), bins in series.items():
            for start in range(min(bins), max(bins) + 1, 900):
                targets[corridor, start][turn] = bins[start]
        return targets

    @cached_property
    def bin_volumes(self):
        """Vehicle counts by intersection and bin."""
        volumes = Counter()
        for row in self.read("turn_counts"):
            if row.intersection_id is not None and row.data_update_time is not None:
                volumes[row.intersection_id, get_bin_start(row.data_update_time)] += (
                    row.vehicle_count or 0
                )
        return dict(volumes)
