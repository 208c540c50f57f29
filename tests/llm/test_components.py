import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tests.llm.corpus import find_component_roots
from tests.support import frame, rows, create_isolated_session
from turnwise.llm.components import connected_components
from turnwise.llm.tasks import map_groups
from turnwise.llm.tiles import tile
from turnwise.operators.skew import BROADCAST_LIMIT_SETTING


@pytest.mark.parametrize("links_per_task", [150, 10_000])
def test_connected_components_on_path_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(1)
    edges = [
        *pairwise(range(200)),
        *((-(2**63), leaf) for leaf in range(1000, 1300)),
        (5, 5),
        (2**63 - 1, 7000),
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2400, 2600)) for _ in range(300)
    ]
    actual = dict(
        rows(
            connected_components(
                frame(spark, "node bigint, peer bigint", edges * 2), links_per_task
            )
        )
    )
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    assert actual.keys() == expected.keys()
    assert (
        len({(actual[node], expected[node]) for node in expected})
        == len(set(expected.values()))
        == len(set(actual.values()))
    )


@pytest.mark.parametrize("limit", [0, 100])
def test_tiling_colocates_each_pair_exactly_once(spark, limit):
    members = [
        (node, 0 if node < 90 else node % 7, node % 3 > 0, node % 3 < 2)
        for node in range(120)
    ]
    session = create_isolated_session(spark, {BROADCAST_LIMIT_SETTING: limit})
    tiles_df = tile(
        frame(
            session,
            "node bigint, bucket bigint, probing boolean, indexed boolean",
            members,
        ),
        "node",
        10,
    )
    assignments = rows(tiles_df, "bucket", "tile", "node", "probing", "indexed")
    pairs = [
        (a[2], b[2])
        for a in assignments
        for b in assignments
        if a[:2] == b[:2] and a[3] and b[4]
    ]
    assert sorted(pairs) == [
        (a[0], b[0]) for a in members for b in members if a[1] == b[1] and a[2] and b[3]
    ]
    assert max(Counter(row[:2] for row in assignments).values()) < 40


def test_map_groups_keeps_groups_intact_across_arrow_batches(spark):
    session = create_isolated_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}
    )
    input_df = session.range(200).selectExpr(
        "bigint(sqrt(id)) AS major", "id % 2 AS minor"
    )

    def count_group_rows(batch, offsets):
        yield batch["major"].take(offsets[:-1]), batch["minor"].take(
            offsets[:-1]
        ), np.diff(offsets)

    result_df = map_groups(
        input_df,
        ["major", "minor"],
        count_group_rows,
        "major bigint, minor bigint, count bigint",
        2,
    )
    assert rows(result_df) == rows(input_df.groupBy("major", "minor").count())
