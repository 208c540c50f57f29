"""Tests that rows that cannot affect a result are not shuffled. All test data is synthetic."""

from tests.support import frame, rows, create_isolated_session
from turnwise.operators import matching, validation
from turnwise.operators.grids import with_bounds
from turnwise.operators.sampling import expand_routes_by_interval, sample_routes
from turnwise.operators.sizing import GROUP_LIMIT_SETTING
from turnwise.plans.sampling import sample_routes_with_uncounted

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
PASSES_SCHEMA = "corridor_id bigint, kind string, loc string, edges string"
TARGETS_SCHEMA = (
    "corridor_id bigint, interval_idx bigint, kind string, loc string, target bigint"
)


def measure_shuffle_rows(spark, job_group, action):
    """Run an action and return its result and the number of shuffle records its jobs wrote."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    store = sc._jsc.sc().statusStore()
    return result, sum(
        store.lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


def test_path_matching_shuffles_only_counted_turns(spark):
    paths = [
        " ".join([f"start{n}", *(f"e{step}" for step in range(100))]) for n in range(50)
    ]
    routes = frame(
        spark, "corridor_id bigint, edges string", [(1, path) for path in paths]
    )
    turns = frame(
        spark, "corridor_id bigint, kind string, loc string", [(1, "turn", "e3 e5")]
    )
    actual, shuffle_rows = measure_shuffle_rows(
        spark, "offers", lambda: rows(matching.match_paths(routes, turns, 2))
    )
    assert (
        actual == [(1, "turn", "e3 e5", path, 4, 1) for path in sorted(paths)]
        and 0 < shuffle_rows < 500
    )


def test_corridor_with_many_locations_returns_all_matches(spark):
    routes = spark.range(6000).selectExpr(
        "1L AS corridor_id", "concat('a', id, ' b', id, ' c') AS edges"
    )
    turns = spark.range(6000).selectExpr(
        "1L AS corridor_id", "'turn' AS kind", "concat('a', id, ' b', id) AS loc"
    )
    expected = sorted((f"a{n} b{n}", f"a{n} b{n} c") for n in range(6000))
    assert (
        rows(matching.match_routes(routes, turns, ["turn"]), "loc", "edges") == expected
    )


def test_corridor_too_large_to_index_shuffles_only_counted_turns(spark):
    session = create_isolated_session(spark, {**NO_BROADCAST, GROUP_LIMIT_SETTING: 100})
    paths = [
        " ".join([f"start{n}", *(f"e{step}" for step in range(100))]) for n in range(50)
    ]
    routes = frame(
        session, "corridor_id int, edges string", [(1, path) for path in paths]
    )
    turns = frame(
        session, "corridor_id bigint, kind string, loc string", [(1, "turn", "e3 e5")]
    )
    actual, shuffle_rows = measure_shuffle_rows(
        spark, "sifted offers", lambda: rows(matching.match_paths(routes, turns, 2))
    )
    assert actual == [(1, "turn", "e3 e5", path, 4, 1) for path in sorted(paths)]
    assert 0 < shuffle_rows < 1000


def test_routes_are_expanded_by_interval_after_last_shuffle(spark):
    session = create_isolated_session(spark, NO_BROADCAST)
    interval_indices = range(-70, 130)
    passes = frame(
        session, PASSES_SCHEMA, [(1, "edge", "ab"[n % 2], f"r{n}") for n in range(40)]
    )
    targets = frame(
        session,
        TARGETS_SCHEMA,
        [(1, idx, "edge", "a", 0) for idx in interval_indices if idx % 3 == 0],
    )
    intervals = frame(
        session,
        "corridor_id bigint, interval_idx bigint",
        [(1, idx) for idx in interval_indices],
    )
    route_intervals = expand_routes_by_interval(
        passes.select("corridor_id", "edges"), intervals, targets, passes
    )
    actual, shuffle_rows = measure_shuffle_rows(
        spark,
        "product",
        lambda: rows(route_intervals, "interval_idx", "edges", "counted"),
    )
    assert actual == sorted(
        (idx, f"r{n}", idx % 3 == n % 2 == 0)
        for idx in interval_indices
        for n in range(40)
    )
    assert 0 < shuffle_rows < len(actual) / 5


def test_uses_are_joined_before_routes_are_expanded_by_interval(spark, tables, capsys):
    sample_routes_with_uncounted(
        create_isolated_session(spark, NO_BROADCAST), tables("odd").folder
    ).explain()
    plan = capsys.readouterr().out
    assert plan.index("Generate") < plan.index("Join") < plan.index("Exchange")


def test_cross_validation_samples_same_trips_without_full_route_strings(
    spark, monkeypatch
):
    paths = {
        "a b" + " x" * 100: "ab",
        "a c" + " y" * 100: "ac",
        "b c" + " z" * 100: "bc",
    }
    passes = frame(
        spark,
        PASSES_SCHEMA,
        [(1, "edge", loc, path) for path in paths for loc in paths[path]],
    )
    targets = with_bounds(
        frame(spark, TARGETS_SCHEMA, [(1, 0, "edge", loc, 40) for loc in "abc"]), 900
    )
    key_lengths = []

    def sample_routes_spy(training_targets, fold_passes, **kwargs):
        key_lengths.extend(len(edges) for (edges,) in rows(fold_passes, "edges"))
        return sample_routes(training_targets, fold_passes, **kwargs)

    monkeypatch.setattr(validation, "sample_routes", sample_routes_spy)
    holdout = validation.cross_validate(targets, passes, folds=2).filter(
        "fold = 1 AND hidden"
    )
    sampled = rows(sample_routes(targets.filter("loc <> 'b'"), passes), "edges", "uses")
    assert rows(holdout, "loc", "assigned") == [
        ("b", sum(uses for path, uses in sampled if "b" in paths[path]))
    ]
    assert max(key_lengths) <= 16
