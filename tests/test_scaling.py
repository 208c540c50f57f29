"""Tests for cluster-scale behaviour that inspect query plans and force the code paths for oversized groups."""

import re
from collections import Counter

import pytest
from pytest import approx

from tests.support import frame, rows, create_isolated_session
from tests.test_kernels import (
    CONTENDED_NETWORK,
    TURN_RATIO_NETWORK,
    WEIGHTS,
    exact_outcome_probabilities,
)
from turnwise.operators import counts
from turnwise.operators.balancing import balance_matrix
from turnwise.operators.grids import replicate_across_intervals, with_bounds
from turnwise.operators.ordering import with_prefix_sum
from turnwise.operators.sampling import SamplingRules, sample_routes
from turnwise.operators.signals import with_active_program
from turnwise.operators.sizing import GROUP_LIMIT_SETTING
from turnwise.operators.skew import (
    BROADCAST_LIMIT_SETTING,
    broadcast_or_salted_join,
    salted_join,
)
from turnwise.operators.trips import DEPARTURE_ORDER, expand_trips
from turnwise.plans import volumes
from turnwise.plans.network import Network
from turnwise.sources.tables import read_table, read_tables


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def cluster(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    return create_isolated_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        },
    )


def test_period_filter_is_pushed_down_and_columns_are_pruned(cluster, tables, plan_of):
    turn_counts = read_table(cluster, tables("odd").folder, "turn_counts")
    plan = plan_of(
        counts.bin_volumes(
            turn_counts.filter(counts.is_in_period("2024-10-28", "2024-10-29"))
        )
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(data_update_time.*LessThanOrEqual\(data_update_time",
        plan,
    )
    assert "partial_sum" in plan and "direction" not in plan


def test_trips_are_expanded_numbered_and_sorted_without_being_shuffled(
    cluster, plan_of
):
    uses = frame(
        cluster,
        "corridor_id bigint, interval_idx bigint, edges string, uses bigint",
        [(1, 0, "a", 500)],
    )
    plan = plan_of(
        expand_trips(with_bounds(uses, 900)).orderBy(
            "corridor_id", "interval_idx", *DEPARTURE_ORDER
        )
    )
    assert plan.count("Exchange") == plan.count("Sort") == 1 and plan.index(
        "Generate"
    ) < plan.index("Exchange")


@pytest.mark.parametrize("one_in", [1, 16])
def test_salted_join_distributes_skewed_key_and_preserves_rows(spark, one_in):
    settings = {
        "shuffle.partitions": 12,
        "adaptive.enabled": False,
        "autoBroadcastJoinThreshold": -1,
    }
    session = create_isolated_session(
        spark, {f"spark.sql.{name}": value for name, value in settings.items()}
    )
    facts = session.range(6000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id > 1 THEN id END AS key"
    )
    lookup = session.range(3000).selectExpr("id AS key", "-id AS value")
    joined = salted_join(facts, lookup, "key", "id", "left", one_in)
    assert rows(joined, "id", "value") == rows(
        facts.join(lookup, "key", "left"), "id", "value"
    )
    assert max(Counter(rows(joined.selectExpr("spark_partition_id()"))).values()) < 1200


@pytest.mark.parametrize(
    "limit, strategy", [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_table_is_broadcast_only_within_limit(spark, limit, strategy):
    session = create_isolated_session(
        spark,
        {BROADCAST_LIMIT_SETTING: limit, "spark.sql.autoBroadcastJoinThreshold": -1},
    )
    joined = broadcast_or_salted_join(session.range(50), session.range(10), "id", "id")
    plan = session.sql("EXPLAIN SELECT * FROM {joined}", joined=joined).first().plan
    assert strategy in next(line for line in plan.splitlines() if "Join" in line)
    assert joined.count() == 10


def test_counts_are_not_partitioned_by_intersection_id_alone(cluster, tables, plan_of):
    turn_counts, *lookups = read_tables(
        cluster,
        tables("odd").folder,
        "turn_counts",
        "intersections",
        "signal_schedules",
    )
    assert re.search(
        r"SortMergeJoin \[intersection_id#\d+, _salt",
        plan_of(with_active_program(turn_counts, *lookups)),
    )
    assert "hashpartitioning" not in plan_of(
        counts.find_invalid_counts(turn_counts, lookups[0])
    )


def test_single_corridor_route_intervals_are_distributed_across_all_partitions(
    cluster, plan_of
):
    paths = cluster.range(600).selectExpr("1L AS corridor_id", "string(id) AS edges")
    route_intervals = replicate_across_intervals(
        paths, cluster.range(20).selectExpr("1L AS corridor_id", "id AS interval_idx")
    )
    partition_sizes = Counter(rows(route_intervals.selectExpr("spark_partition_id()")))
    plan = plan_of(route_intervals)
    assert (
        len(partition_sizes) == 3
        and sum(partition_sizes.values()) == 12_000
        and max(partition_sizes.values()) < 5000
    )
    assert plan.index("Generate") < plan.index("Exchange") and not re.search(
        r"Exchange.*\n.*Exchange", plan
    )


def test_prefix_sum_is_correct_when_skewed_group_is_split(spark):
    records = [("hot" if n % 3 else f"cold {n % 30}", n, n % 7) for n in range(300)]
    df = frame(
        create_isolated_session(spark, {GROUP_LIMIT_SETTING: 50}),
        "key string, n int, value int",
        records,
    )
    expected = [
        (n, sum(value for other_key, _, value in records[:n] if other_key == key))
        for key, n, _ in records
    ]
    assert (
        rows(with_prefix_sum(df, ["key"], ["n"], "value", "before"), "n", "before")
        == expected
    )


def test_sample_is_independent_of_partitioning(spark, tables):
    def run_sampling(settings):
        network = Network(
            create_isolated_session(spark, settings),
            tables("odd").folder,
            ["turn", "edge"],
        )
        return rows(sample_routes(*network.targets_and_passes()))

    assert run_sampling({}) == run_sampling(
        {GROUP_LIMIT_SETTING: 500, "spark.sql.shuffle.partitions": 5}
    )


def build_sampling_inputs(session, network, targets, n_intervals):
    """Build keyword arguments for `sample_routes` with the same targets in every interval."""
    passes = [
        (1, route, *loc.split(" ", 1), WEIGHTS.get(route[0], 0.0))
        for route in network
        for loc in network[route]
    ]
    passes = frame(
        session,
        "corridor_id bigint, edges string, kind string, loc string, weight double",
        passes,
    )
    interval_targets = [
        (1, n, *loc.split(" ", 1), targets[loc])
        for n in range(n_intervals)
        for loc in targets
        if loc != "total"
    ]
    interval_targets = frame(
        session,
        "corridor_id bigint, interval_idx bigint, kind string, loc string, target double",
        interval_targets,
    )
    totals = [
        (1, n, targets["total"]) for n in range(n_intervals) if "total" in targets
    ]
    weights = [(1, route, WEIGHTS.get(route[0], 0.0)) for route in network]
    return {
        "targets": interval_targets,
        "passes": passes,
        "totals": frame(
            session, "corridor_id bigint, interval_idx bigint, total bigint", totals
        ),
        "routes": frame(
            session, "corridor_id bigint, edges string, weight double", weights
        ),
    }


@pytest.mark.parametrize(
    ("rules", "more_targets"),
    [
        (SamplingRules(), {}),
        (
            SamplingRules(),
            {"ratio a b": 0.75, "ratio a c": 0.25, "ratio p q": 0.5, "ratio p r": 0.5},
        ),
        (
            SamplingRules(weighted=True),
            {"ratio a b": 0.75, "ratio a c": 0.25, "total": 1500},
        ),
        (SamplingRules(weighted=True, min_locations=0), {"total": 700}),
    ],
    ids=["plain", "ratios", "weighted ratios under a total", "uncounted routes"],
)
def test_split_and_unsplit_intervals_produce_same_sample(spark, rules, more_targets):
    disconnected_routes = {
        "x2": ["edge m"],
        "y2": ["edge m", "edge n"],
        "w2": ["edge n"],
        "y3": ["ratio p q"],
        "z3": ["ratio p r"],
    }
    network = TURN_RATIO_NETWORK | disconnected_routes | {"z4": [], "w4": ["edge k"]}
    targets = {
        "edge a": 1000,
        "edge c": 90,
        "edge m": 40,
        "edge n": 70,
        "edge k": 300,
    } | more_targets

    def run_sampling(settings):
        sampled = sample_routes(
            rules=rules,
            **build_sampling_inputs(
                create_isolated_session(spark, settings), network, targets, 5
            ),
        )
        return rows(sampled, "interval_idx", "edges", "n_locations", "uses")

    assert run_sampling({}) == run_sampling({GROUP_LIMIT_SETTING: 2})


def test_split_intervals_match_sequential_draw_distribution(spark):
    network = CONTENDED_NETWORK | {"v": ["edge d"]}
    targets = {"edge a": 5, "edge b": 2, "edge c": 3, "edge d": 2, "total": 6}
    inputs = build_sampling_inputs(
        create_isolated_session(spark, {GROUP_LIMIT_SETTING: 2}), network, targets, 1500
    )
    uses = {
        row[:2]: row[2]
        for row in rows(sample_routes(**inputs), "interval_idx", "edges", "uses")
    }
    observed = Counter(tuple(uses[n, route] for route in network) for n in range(1500))
    expected = exact_outcome_probabilities(network, targets, weighted=False)
    assert set(observed) <= set(expected)
    assert all(
        abs(observed[demand] - 1500 * prob) <= 4 * (1500 * prob) ** 0.5 + 2
        for demand, prob in expected.items()
    )


def test_single_task_and_join_based_matrix_balancing_match(spark, tables):
    def run_balancing(settings):
        network = Network(
            create_isolated_session(spark, settings), tables("odd").folder
        )
        return {
            row[:3]: row[-1]
            for row in rows(
                balance_matrix(network.trips(), network.observations, sweeps=3)
            )
        }

    assert run_balancing({GROUP_LIMIT_SETTING: 2}) == approx(run_balancing({}))
