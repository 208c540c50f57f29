"""Tests that route and location strings do not add shuffle bytes for every row. All test data is synthetic."""

from collections import Counter
from types import SimpleNamespace
from uuid import uuid4

import pytest

from tests.support import frame, rows, create_isolated_session
from tests.test_shuffle_sizes import measure_shuffle_rows
from turnwise.operators.components import find_route_components
from turnwise.operators.counts import compute_typical_hourly_volumes
from turnwise.operators.eligibility import compute_route_capacity
from turnwise.operators.grids import build_count_targets
from turnwise.operators.matching import (
    match_paths,
    match_routes,
    find_uncovered_locations,
)
from turnwise.operators.ranges import join_by_ranges
from turnwise.operators.routes import (
    deduplicate_routes,
    interval_histograms,
    build_route_inventory,
    compute_size_histograms,
)
from turnwise.operators.sizing import GROUP_LIMIT_SETTING
from turnwise.plans.sampling import _with_uses

CORRIDORS, EDGES, INTERVALS = 128, 8, 16

# Total size of all route strings. Edge IDs are hash digests, so they do not compress.
TEXT_BYTES = CORRIDORS * EDGES * 128


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with many shuffle partitions and automatic broadcast joins disabled."""
    return create_isolated_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 16,
        },
    )


@pytest.fixture(scope="module")
def roads(cluster):
    """Build corridors with one route each, two trips per interval and a count location on every edge."""
    edge_ids_expr = (
        f"transform(sequence(1, {EDGES}), n -> sha2(concat(id, '/', n), 512))"
    )
    routes = cluster.range(CORRIDORS).selectExpr(
        "id AS corridor_id", f"array_join({edge_ids_expr}, ' ') AS edges"
    )
    routes = cluster.createDataFrame(routes.toArrow())
    passes = routes.selectExpr(
        "corridor_id", "'edge' AS kind", "explode(split(edges, ' ')) AS loc", "edges"
    )
    passes = cluster.createDataFrame(passes.toArrow())
    intervals_expr = f"explode(sequence(0L, {INTERVALS - 1})) AS interval_idx"
    return SimpleNamespace(
        routes=routes,
        passes=passes,
        locations=passes.drop("edges"),
        volumes=routes.selectExpr("*", intervals_expr, "2L AS uses"),
        targets=passes.drop("edges").selectExpr("*", intervals_expr, "3L AS target"),
    )


def measure_shuffle_ratio(spark, query, *columns):
    """Run a query and return its rows and the ratio of its shuffle write bytes to `TEXT_BYTES`."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    job_group = uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = rows(query(), *columns)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    store = sc._jsc.sc().statusStore()
    return (
        result,
        sum(
            store.lastStageAttempt(stage).shuffleWriteBytes()
            for stage in stages
            if tracker.getStageInfo(stage)
        )
        / TEXT_BYTES,
    )


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_join_by_ranges_matches_standard_join_on_null_and_duplicate_keys(cluster, how):
    left = frame(
        cluster,
        "key int, a string",
        [(1, "a"), (1, "a"), (1, None), (2, "b"), (None, "c")],
    )
    right = frame(
        cluster,
        "key int, b string",
        [(1, "x"), (1, None), (3, "y"), (3, "y"), (None, "z")],
    )
    assert rows(join_by_ranges(left, right, ["key"], how)) == rows(
        left.join(right, "key", how)
    )


def test_interval_histograms_colocate_intervals_of_each_route(cluster, roads):
    targets = roads.targets.filter("interval_idx > 0")
    actual, shuffle_ratio = measure_shuffle_ratio(
        cluster,
        lambda: interval_histograms(roads.volumes, targets, roads.passes),
        "metric",
        "size",
        "frequency",
    )
    expected_per_corridor = {
        ("edges", EDGES, 2): INTERVALS,
        ("locations", EDGES, 2): INTERVALS - 1,
        ("locations", 0, 2): 1,
    }
    assert Counter(actual) == {
        row: n * CORRIDORS for row, n in expected_per_corridor.items()
    }
    assert 0 < shuffle_ratio < 30


def test_route_inventory_does_not_shuffle_candidate_matches(cluster, roads):
    candidates = roads.routes.selectExpr("*", "1D AS probability")
    locations = roads.locations.filter("corridor_id > 0")
    actual, shuffle_ratio = measure_shuffle_ratio(
        cluster,
        lambda: build_route_inventory(
            candidates, match_routes(roads.routes, locations)
        ),
    )
    assert actual == [
        (corridor, 1, 1, 1, int(corridor == 0)) for corridor in range(CORRIDORS)
    ]
    assert 0 < shuffle_ratio < 5.5


def test_route_matching_is_consistent_across_corridor_sizes(spark):
    session = create_isolated_session(spark, {GROUP_LIMIT_SETTING: 3000})
    sizes = {1: (3, 1), 2: (200, 1), 3: (9, 9)}
    paths = [
        (corridor, f"a m{n} z")
        for corridor, (n_routes, _) in sizes.items()
        for n in range(n_routes)
    ]
    turns = [
        (corridor, "turn", f"a m{n} z")
        for corridor, (_, n_turns) in sizes.items()
        for n in range(n_turns)
    ]
    od_pairs = [
        (corridor, *location)
        for corridor in sizes
        for location in [("od", "a z"), ("zone_od", "A Z")]
    ]
    zone_edges = [
        (corridor, *zone_edge)
        for corridor in sizes
        for zone_edge in [("A", "source", "a"), ("Z", "sink", "z")]
    ]
    passes = match_routes(
        frame(session, "corridor_id bigint, edges string", paths),
        frame(session, "corridor_id bigint, kind string, loc string", turns + od_pairs),
        zones=frame(
            session,
            "corridor_id bigint, zone_id string, side string, edge string",
            zone_edges,
        ),
    )
    turn_matches = [(*turn, turn[2]) for turn in turns]
    assert rows(passes) == sorted(
        turn_matches
        + [
            (*od, path)
            for od in od_pairs
            for corridor, path in paths
            if corridor == od[0]
        ]
    )


def test_finding_uncovered_locations_shuffles_routes_once(cluster, roads):
    origins = roads.routes.selectExpr(
        "corridor_id", "'depart' AS kind", "substring_index(edges, ' ', 1) AS loc"
    )
    totals = origins.union(
        frame(cluster, origins.schema.toDDL(), [(0, "edge", "x")])
    ).selectExpr("*", "1D AS total")
    actual, shuffle_ratio = measure_shuffle_ratio(
        cluster,
        lambda: find_uncovered_locations(totals, match_routes(roads.routes, totals)),
    )
    assert actual == [(0, "edge", "x", 1.0)]
    assert 0 < shuffle_ratio < 2.5


@pytest.mark.parametrize("partitions", [4, 32])
def test_routes_with_shared_prefix_stay_colocated_as_partitions_increase(
    spark, roads, partitions
):
    session = create_isolated_session(
        spark, {"spark.sql.shuffle.partitions": partitions}
    )
    prefixes = rows(roads.routes)
    paths = [
        (corridor, None, f"{prefix} exit{n % 16}")
        for corridor, prefix in prefixes
        for n in range(20)
    ]
    candidates = frame(
        session,
        "candidate_routes",
        [(element_id, *path) for element_id, path in enumerate(paths)],
    )
    exits = [
        (corridor, "edge", f"exit{n}", 1.0)
        for corridor, _ in prefixes
        for n in (15, 16)
    ]
    totals = frame(
        session, "corridor_id bigint, kind string, loc string, total double", exits
    )
    actual, shuffle_ratio = measure_shuffle_ratio(
        session,
        lambda: find_uncovered_locations(
            totals, match_routes(deduplicate_routes(candidates), totals)
        ),
    )
    assert actual == exits[1::2]
    assert 0 < shuffle_ratio < 4


def test_joining_uses_colocates_intervals_of_each_route(cluster, roads):
    sampled = roads.volumes.filter("interval_idx > 0")
    actual, shuffle_ratio = measure_shuffle_ratio(
        cluster, lambda: _with_uses(roads.volumes.drop("uses"), sampled), "uses"
    )
    assert Counter(actual) == {(0,): CORRIDORS, (2,): CORRIDORS * (INTERVALS - 1)}
    assert 0 < shuffle_ratio < 8


def test_path_matching_shuffles_routes_and_locations_once(cluster, roads):
    actual, shuffle_ratio = measure_shuffle_ratio(
        cluster, lambda: match_paths(roads.routes, roads.locations)
    )
    assert len(actual) == CORRIDORS * EDGES and all(
        edges.split()[position] == loc for _, _, loc, edges, position, _ in actual
    )
    assert 0 < shuffle_ratio < 3


def test_corridor_too_large_to_index_colocates_routes_with_shared_prefix(spark, roads):
    session = create_isolated_session(
        spark, {"spark.sql.shuffle.partitions": 16, GROUP_LIMIT_SETTING: 100}
    )
    paths = [
        (1, f"{prefix} exit{n} end")
        for (prefix,) in rows(roads.routes, "edges")
        for n in range(16)
    ]
    routes = frame(session, "corridor_id bigint, edges string", paths)
    locations = frame(
        session, "corridor_id bigint, kind string, loc string", [(1, "edge", "end")]
    )
    actual, shuffle_ratio = measure_shuffle_ratio(
        session, lambda: match_paths(routes, locations), "edges", "position"
    )
    assert actual == sorted((path, EDGES + 1) for _, path in paths)
    assert 0 < shuffle_ratio < 3


def test_size_histograms_are_aggregated_within_route_partitions(spark):
    settings = {
        "shuffle.partitions": 16,
        "adaptive.enabled": False,
        "autoBroadcastJoinThreshold": -1,
    }
    session = create_isolated_session(
        spark, {f"spark.sql.{name}": value for name, value in settings.items()}
    )
    routes = session.range(4096).selectExpr(
        "id div 32 AS corridor_id", "string(id) AS edges"
    )
    route_frequencies = routes.selectExpr(
        "*", "1L AS frequency", "'routes' AS population"
    )
    histograms = compute_size_histograms(
        route_frequencies, routes.filter("edges % 32 = 0")
    )
    actual, shuffle_rows = measure_shuffle_rows(
        spark, "histograms", lambda: rows(histograms, "metric", "size", "frequency")
    )
    assert Counter(actual) == {
        ("edges", 1, 32): 128,
        ("locations", 0, 31): 128,
        ("locations", 1, 1): 128,
    }
    assert 0 < shuffle_rows < 5000


def test_component_sizes_are_computed_without_route_strings(cluster, roads):
    routes = roads.routes.selectExpr("*", "corridor_id AS first_element_id")
    passes = roads.routes.filter("corridor_id = 0").selectExpr(
        "*", "'edge' AS kind", "explode(array('a', 'b')) AS loc"
    )
    actual, shuffle_ratio = measure_shuffle_ratio(
        cluster, lambda: find_route_components(routes, passes)
    )
    assert [row[2:] for row in actual] == [
        (n, 1, 0 if n else 2) for n in range(CORRIDORS)
    ]
    assert 0 < shuffle_ratio < 2.8


def test_route_capacity_colocates_passes_of_each_route(cluster, roads):
    actual, shuffle_ratio = measure_shuffle_ratio(
        cluster,
        lambda: compute_route_capacity(roads.targets, roads.passes),
        "n_locations",
        "capacity",
    )
    assert actual == [(EDGES, 3)] * CORRIDORS * INTERVALS
    assert 0 < shuffle_ratio < 12


def test_bins_are_shuffled_as_one_row_per_hour_across_dst_fall_back(spark):
    movement_exprs = (
        "'i' AS intersection_id",
        "'N' AS entrance_direction",
        "'S' AS exit_direction",
    )
    timestamp_expr = "timestamp_seconds(1730091600 + id * 900) AS data_update_time"
    turn_counts = spark.range(960).selectExpr(
        *movement_exprs, timestamp_expr, "25L AS vehicle_count"
    )
    days = spark.range(10).selectExpr(
        "DATE'2024-10-28' + int(id) AS local_date", "'any' AS day_type"
    )
    actual, shuffle_rows = measure_shuffle_rows(
        spark,
        "hours",
        lambda: rows(compute_typical_hourly_volumes(turn_counts, days), "vehicles"),
    )
    assert actual == [(100,)] * 24 and 0 < shuffle_rows < 700


def test_route_matching_preserves_weight_without_extra_shuffle(cluster, roads):
    weighted_routes = roads.routes.selectExpr("*", "corridor_id / 2 AS weight")
    actual, shuffle_ratio = measure_shuffle_ratio(
        cluster,
        lambda: match_routes(weighted_routes, roads.locations, keep=["weight"]),
        "corridor_id",
        "weight",
    )
    assert actual == [(n, n / 2) for n in range(CORRIDORS) for _ in range(EDGES)]
    assert 0 < shuffle_ratio < 3


def test_count_targets_are_colocated_by_location_for_aggregation(cluster, roads):
    observations = roads.locations.selectExpr(
        "*", "0D AS begin_s", f"{900 * INTERVALS}D AS end_s", "160D AS measured"
    )
    actual, shuffle_ratio = measure_shuffle_ratio(
        cluster, lambda: build_count_targets(observations, 900), "target", "n_sources"
    )
    assert actual == [(160 // INTERVALS, 1)] * CORRIDORS * EDGES * INTERVALS
    assert 0 < shuffle_ratio < 5
