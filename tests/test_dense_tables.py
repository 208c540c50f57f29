"""Check that joins on highly compressed tables are planned by uncompressed size. All rows are synthetic."""

import re

from tests.support import frame, rows, create_isolated_session
from turnwise.operators.sampling import sample_routes
from turnwise.session import materialize
from turnwise.sources.tables import read_table


def get_join_strategies(df, capsys):
    df.explain()
    return re.findall(r"\w+Join", capsys.readouterr().out)


def counted(session):
    """Build a DataFrame that takes over 10 MB in memory but under 1 MB in Parquet."""
    return session.range(100_000).selectExpr(
        "id", "repeat('x', 100) AS intersection_id", "DATE'2024-11-01' AS day"
    )


def test_highly_compressed_materialized_table_is_not_broadcast(spark, capsys):
    session = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}
    )
    original_conf = session.conf.getAll
    df = materialize(counted(session))
    assert get_join_strategies(session.range(10**9).join(df, "id"), capsys) == [
        "SortMergeJoin"
    ]
    assert (
        df.sparkSession is session
        and session.conf.getAll == original_conf
        and df.count() == 100_000
    )


def test_sampling_many_intervals_does_not_broadcast_network(spark, capsys):
    turn_exprs = "1L AS corridor_id", "'turn' AS kind", "'a b' AS loc"
    targets_df = spark.range(5000).selectExpr(
        *turn_exprs, "id AS interval_idx", "1L AS target"
    )
    incidence_df = frame(
        spark,
        "corridor_id bigint, kind string, loc string, edges string",
        [(1, "turn", "a b", "a b")],
    )
    sampled_df = sample_routes(materialize(targets_df), materialize(incidence_df))
    assert get_join_strategies(sampled_df, capsys) == ["ShuffledHashJoin"]
    assert rows(sampled_df, "interval_idx", "uses") == [(n, 1) for n in range(5000)]
