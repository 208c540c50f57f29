"""Tests that data quality reports list every rejected record with a reason."""

import pytest

from tests.support import frame, rows
from turnwise.operators import grids, totals
from turnwise.operators.observations import (
    find_invalid_observations,
    filter_valid_observations,
)
from turnwise.operators.routes import find_route_issues
from turnwise.operators.trips import unusable_trips, filter_valid_trips
from turnwise.sources.count_xml import CountFiles
from turnwise.sources.network_xml import read_routes
from turnwise.sources.tables import read_table


@pytest.fixture
def odd(spark, tables):
    return lambda name: read_table(spark, tables("odd").folder, name)


def count_by_column(df, column):
    return dict(rows(df.groupBy(column).count()))


def test_every_observation_is_used_or_reported(odd):
    observations = odd("observations")
    reason_counts = count_by_column(find_invalid_observations(observations), "reason")
    assert set(reason_counts) == {
        "unknown_kind",
        "no_location",
        "no_value",
        "empty_span",
    }
    assert (
        sum(reason_counts.values()) + filter_valid_observations(observations).count()
        == observations.count()
    )


def test_every_trip_is_exported_or_reported(odd):
    trips = odd("input_trips")
    reason_counts = count_by_column(unusable_trips(trips, "vehicle"), "reason")
    assert set(reason_counts) == {"no_edges", "no_departure"}
    assert (
        sum(reason_counts.values()) + filter_valid_trips(trips, "vehicle").count()
        == count_by_column(trips, "traveller")["vehicle"]
    )


def test_reports_routes_without_edges_or_positive_weight(spark):
    elements = [
        (0, 1, None, " "),
        (1, 1, None, "a", 0.0),
        (2, 1, None, "a", -1.0),
        (3, 1, None, "a", float("-inf")),
    ]
    findings = find_route_issues(frame(spark, "candidate_routes", elements))
    assert count_by_column(findings, "finding") == {
        "no_edges": 1,
        "weight_not_positive": 2,
    }


def test_reports_invalid_grid_settings_and_totals_lists(spark):
    raw_settings = [
        ("soon",),
        (None, "late"),
        (None, None, "0"),
        ("9", "9"),
        (None, None, "300", "1,2"),
        (*[None] * 3, "1,"),
    ]
    corridors = frame(
        spark,
        "corridors",
        [(n, None, *settings) for n, settings in enumerate(raw_settings)],
    )
    observations = frame(
        spark,
        "observations",
        [(n, "edge", "a", 0, 900) for n in range(len(raw_settings))],
    )
    settings = grids.resolve_grid_settings(observations, corridors)
    problems = rows(
        grids.find_corridors_without_grid(settings), "corridor_id", "problem"
    )
    assert problems == list(
        enumerate(["no_begin", "no_end", "no_interval_length", "empty_range"])
    )
    rejected = totals.find_rejected_lists(
        corridors, grids.build_corridor_grids(settings)
    )
    assert rows(rejected, "corridor_id", "expected_items") == [(4, 3), (5, 1)]


def test_reports_study_file_issues(odd):
    study_files = odd("study_files").filter("study_id = 1")
    route_issue_counts = count_by_column(read_routes(study_files).findings, "finding")
    assert route_issue_counts == {
        "broken_file": 1,
        "no_edges": 2,
        "unreadable_probability": 2,
    }
    assert count_by_column(CountFiles(study_files, ["turn"]).findings(), "finding") == {
        "broken_file": 1,
        "unsound_interval": 3,
        "childless_interval": 1,
        "missing_value": 1,
        "unreadable_value": 2,
        "no_location": 1,
    }
