"""Tests that sketch estimates are within their stated error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

from tests.support import parametrize_queries
from turnwise.plans import volumes


@parametrize_queries(volumes.approx_volume_percentiles)
def test_percentiles_are_observed_volumes_within_rank_error(answer):
    exact = defaultdict(list)
    actual = answer.by("intersection_id")
    for (intersection, _), vehicles in answer.inputs.bin_volumes.items():
        exact[intersection].append(vehicles)
    assert actual.keys() == exact.keys()
    for intersection, row in actual.items():
        sorted_volumes = sorted(exact[intersection])
        assert row.n_bins == len(sorted_volumes) and row.p50 <= row.p85 <= row.p95
        for quantile, value in ((0.5, row.p50), (0.85, row.p85), (0.95, row.p95)):
            ranks = range(
                bisect_left(sorted_volumes, value) + 1,
                bisect_right(sorted_volumes, value) + 1,
            )
            assert any(
                abs(rank - quantile * len(sorted_volumes))
                <= 0.01 * len(sorted_volumes) + 1
                for rank in ranks
            )


@parametrize_queries(volumes.approx_report_counts)
def test_distinct_reports_are_estimated_within_five_percent(answer):
    exact = defaultdict(list)
    actual = answer.by("grain", "period_start")
    for row in answer.inputs.read("turn_counts"):
        if None not in (report := (row.intersection_id, row.data_update_time)):
            day = row.received_at.date()
            for period in (
                ("day", day),
                ("week", day - timedelta(day.weekday())),
                ("all", None),
            ):
                exact[period].append(report)
    assert actual.keys() == exact.keys()
    for period, reports in exact.items():
        assert actual[period].n_rows == len(reports)
        assert abs(actual[period].reports - len(set(reports))) <= max(
            0.05 * len(set(reports)), 2
        )
