"""Query tests on small tables, with expected rows calculated by hand from the query definitions.

Timestamps are in UTC. Chicago is UTC-5 until 3 November 2024 and UTC-6 afterwards.
"""

from datetime import date

import pytest

from tests.support import Example, QueryRun, at, sort_records
from turnwise.plans import exports, fit, intervals, sampling, signals, volumes

INTERSECTIONS = [
    ("A", "a", "First", 1),
    ("B", "b", "Second", 1),
    ("C", "c", "Third", 2),
]
HALF_HOUR_CORRIDORS = [(1, None, "0", "0:30:00", "900")]
CASES = []


def add_case(query, expected, **tables):
    run = QueryRun(query, Example({"intersections": INTERSECTIONS, **tables}))
    CASES.append(pytest.param(run, expected, id=query.__name__))


def november_date(day, time=None):
    return at(f"2024-11-{day:02} {time}") if time else date(2024, 11, day)


def make_turn_count(time, vehicles, turn="NS", intersection="a", received=None):
    return intersection, time, *turn, vehicles, received or time


def make_workdays(*days):
    return [(november_date(day), "work") for day in days]


def make_candidate_routes(*paths):
    return [(index, 1, None, path) for index, path in enumerate(paths)]


def measured(location, value, begin=0, end=900, corridor=1):
    return corridor, *location.split(" ", 1), begin, end, value


def trips(*departures, traveller="vehicle"):
    return [
        (index, 1, traveller, *departure) for index, departure in enumerate(departures)
    ]


# Interval grids and totals

add_case(
    intervals.interval_turn_ratios,
    [
        (1, 0, "a b", 1.4, 0.5),
        (1, 1, "a b", 1.4, 0.6),
        (1, 0, "a c", 0.3, None),
        (1, 1, "a c", 0.3, None),
    ],
    corridors=HALF_HOUR_CORRIDORS,
    observations=[
        measured("ratio a b", 0.6),
        measured("ratio a  b", 0.6, 900, 1800),
        measured("ratio a b", 0.2, 600, 900),
        measured("ratio a c", 0.3, 1800, 2700),
        measured("turn a b", 9),
    ],
)
add_case(
    intervals.split_total_count,
    [
        (1, 0, 1, 4),
        (1, 1, 1, 4),
        (1, 2, 1, 4),
        (2, 0, 7.5, 15),
        (2, 1, 0.5, 1),
        (3, 0, 0, None),
    ],
    corridors=[
        (1, None, None, None, "900", "10"),
        (2, None, "0", "1800", None, "16"),
        (3, None, "0", "9", "9", "5"),
    ],
    observations=[
        measured("edge a", 5, 0, 2700),
        measured("edge a", 7.9, corridor=2),
        measured("ratio a b", 0.5, corridor=2),
    ],
)
add_case(
    intervals.departures_per_interval,
    [(1, 0, 2, 0, 3), (1, 1, 2, 1, 3)],
    corridors=HALF_HOUR_CORRIDORS,
    input_trips=[
        *trips((0,), (899,), (900,), (1800,), (1801,), (None,), (1e30,)),
        (9, 1, "person", 1000, "a"),
    ],
)
add_case(
    intervals.prorate_counts,
    [(1, 0, "edge", "a", 4, 2)],
    corridors=[(1, None, "450", "1350", "900")],
    observations=[
        measured("edge a", 5),
        measured("edge a", 5, 900, 1800),
        measured("edge a", 1e19),
    ],
)

# Routes
BLOCKED_ROUTE_TABLES = {
    "candidate_routes": make_candidate_routes("a b", "a c", "a d", "z"),
    "observations": [
        measured("edge a", 5),
        measured("edge b", 0),
        measured("od a c", 3),
        measured("edge q", 2),
    ],
}

# Sampling, with counts that fully determine the result

add_case(
    sampling.trace_sampled_routes,
    [(1, 900, "b c", "900_1", "later", 2, 3), (1, 900, "d", "900_2", None, None, 2)],
    candidate_routes=[
        (0, 1, "unused", "a"),
        (1, 1, "first", "b c"),
        (2, 1, "later", "b  c"),
        (3, 1, None, "b c"),
    ]
    + [(4, 1, None, "d")],
    observations=[measured("turn b c", 3, 900, 1800), measured("edge d", 2, 900, 1800)],
)
add_case(
    sampling.sample_routes_with_uncounted,
    [(1, 0, "a", 4, 0, True, 0), (1, 0, "z", 4, 1, False, 4)]
    + [(1, 900, "a", 2, 0, True, 0), (1, 900, "z", 2, 1, False, 0)],
    candidate_routes=[(0, 1, None, "a", 0), (1, 1, None, "z")],
    observations=[measured("edge a", 3), measured("edge a", 0, 900, 1800)],
    input_trips=trips(*[(5,)] * 4, *[(905,)] * 2),
)
add_case(
    sampling.cross_validate_demand,
    [
        (0, 1, 0, "edge", "a", True, 10, 25, 7.171372),
        (0, 1, 0, "edge", "b", False, 25, 25, 0),
        *((fold, 1, 0, "edge", "a", False, 10, 10, 0) for fold in range(1, 5)),
        *(
            (fold, 1, 0, "edge", "b", fold == 1, 25, 10, 7.171372)
            for fold in range(1, 5)
        ),
    ],
    candidate_routes=make_candidate_routes("a b"),
    observations=[measured("edge a", 10), measured("edge b", 25)],
)

# Exports

add_case(
    exports.write_person_flows_xml,
    [
        (1, 0, "0_1", "0.00", "900.00", "exp(0.0100)", "b c"),
        (1, 1, "900_0", "900.00", "1800.00", "exp(0.0011)", "a&b"),
        (1, 2, "900_1", "900.00", "1800.00", "exp(0.0011)", "b c"),
    ],
    input_trips=trips(
        *[(5, "b c")] * 9, (900, "b  c"), (1799, "a&b"), (None, "x"), traveller="person"
    ),
)
add_case(
    exports.write_distribution_flows_xml,
    [
        (1, "0_mix", "0_mix", "0.00", "900.00", "probability", "0.5000", 2),
        (1, "900_mix", "900_mix", "900.00", "1800.00", "probability", "1.0000", 1),
        (1, "1800_mix", "1800_mix", "1800.00", "2700.00", "number", "901", 1),
    ],
    input_trips=trips(
        (1, "b"),
        *[(1, "a")] * 449,
        *[(900, "a")] * 900,
        *[(1800, "a")] * 901,
        (1e30, "a"),
    ),
)

# Goodness of fit. A count of 25 vs. 20 and 10 trips scales to hourly flows of 100 vs. 80 and 40.

SCORING_TABLES = {
    "observations": [
        measured("edge a", 25),
        measured("edge b", 25),
        measured("turn a b", 6),
        measured("depart a", 16),
    ],
    "input_trips": trips(*[(1, "a")] * 10, *[(2, "a b")] * 10),
}
add_case(
    fit.write_mismatch_xml,
    [
        (1, 0, "depart", "a", 16, 20, -4, 1.885618),
        (1, 0, "edge", "a", 25, 20, 5, 2.108185),
        (1, 0, "edge", "b", 25, 10, 15, 7.171372),
        (1, 0, "turn", "a b", 6, 10, -4, 2.828427),
    ],
    **SCORING_TABLES,
)
add_case(
    fit.interval_mismatch_statistics,
    [
        (
            1,
            0,
            "geh",
            4,
            1.885618,
            7.171372,
            3.498400,
            2.468306,
            "depart",
            "a",
            "edge",
            "b",
        ),
        (1, 0, "overflow", 2, -4, -4, -4, -4, "depart", "a", "depart", "a"),
        (1, 0, "underflow", 2, 5, 15, 10, 10, "edge", "a", "edge", "b"),
    ],
    **SCORING_TABLES,
)
add_case(
    fit.location_fit_summary,
    [(1, "edge", "a", 3, 75, 57, 20, -2, 1, 7.171372, 900)],
    observations=[
        measured("edge a", 25, begin, begin + 900) for begin in (0, 900, 1800)
    ],
    input_trips=trips(*[(0, "a")] * 20, *[(900, "a")] * 10, *[(1800, "a")] * 27),
)
add_case(
    fit.interval_trip_histograms,
    [
        *[
            (1, 0, "edges", 3, 2),
            (1, 0, "edges", 1, 1),
            (1, 0, "locations", 2, 2),
            (1, 0, "locations", 0, 1),
        ],
        *[(1, 900, "edges", 3, 1), (1, 900, "locations", 1, 1)],
    ],
    observations=[measured("turn a b", 0), measured("ratio a b", 1, 5000, 6000)],
    input_trips=trips((0, "a b a"), (0, "a b a"), (899, "z"), (900, "a b a")),
)
TURN_RATIO_TABLES = {
    "observations": [
        measured(f"ratio {turn}", share)
        for turn, share in [("a b", 0.5), ("a c", 0.5), ("x y", 1)]
    ]
    + [measured("ratio a b", 1e20)],
    "input_trips": trips(*[(1, "a b")] * 3, (2, "a c"), (3, "a d")),
}
add_case(
    fit.turn_share_fit,
    [
        (1, 0, "a b", 0.5, 3, 4, 0.75),
        (1, 0, "a c", 0.5, 1, 4, 0.25),
        (1, 0, "x y", 1, 0, 0, 0),
    ],
    **TURN_RATIO_TABLES,
)
add_case(fit.ratio_fit, [(1, 0, 3, 4, 50)], **TURN_RATIO_TABLES)
add_case(
    fit.demand_zone_matrix,
    [(1, 0, "in", "out", 2), (1, 0, "out", "out", 2), (1, 3600, None, "in", 1)],
    zone_definitions=[
        (0, 1, "in", "old"),
        (1, 1, "in", "a"),
        (2, 1, "out", "b", ["a"]),
    ],
    input_trips=trips((0, "a b"), (3599, "a x b"), (3600, "old a")),
)
add_case(
    fit.demand_edge_counts,
    [(1, 0, "a", 2, 2, 1), (1, 0, "b", 2, 0, 1), (1, 3600, "b", 1, 1, 1)],
    input_trips=trips((0, "a b"), (3599, "a b a"), (3600, "b")),
)

# Volumes

add_case(
    volumes.day_type_profiles,
    [("a", "work", 6, 3, 20, 10), ("a", "work", 7, 1, 0, None)],
    day_types=make_workdays(3, 4),
    turn_counts=[
        *[
            make_turn_count(november_date(3, "06:30"), 10),
            make_turn_count(november_date(3, "07:30"), 20),
        ],
        *[
            make_turn_count(november_date(4, "07:30"), 12),
            make_turn_count(november_date(4, "07:44"), 18, "EW"),
            make_turn_count(november_date(4, "07:45"), None),
        ],
        make_turn_count(november_date(5, "07:30"), 99),
    ],
)
add_case(
    volumes.peak_hour_volumes,
    [
        ("a", november_date(5), "AM", november_date(5, "17:45"), 100, 0.5),
        ("a", november_date(5), "PM", november_date(5, "18:15"), 80, 0.4),
    ],
    turn_counts=[
        make_turn_count(november_date(5, time), vehicles)
        for time, vehicles in [
            ("14:00", 90),
            ("17:45", 20),
            ("18:15", 30),
            ("18:30", 50),
            ("23:00", 80),
        ]
    ],
)
add_case(
    volumes.volume_rollup,
    [
        (november_date(4), "approach", 1, "A", "N", 1, 2, 0, 0, 3),
        (november_date(4), "approach", 1, "A", "E", 0, 0, 4, 0, 4),
        (november_date(4), "approach", 2, "C", "W", 0, 0, 0, 8, 8),
        (november_date(4), "intersection", 1, "A", None, 1, 2, 4, 0, 7),
        (november_date(4), "intersection", 2, "C", None, 0, 0, 0, 8, 8),
        (november_date(4), "corridor", 1, None, None, 1, 2, 4, 0, 7),
        (november_date(4), "corridor", 2, None, None, 0, 0, 0, 8, 8),
        (november_date(4), "network", None, None, None, 1, 2, 4, 8, 15),
    ],
    turn_counts=[
        *[
            make_turn_count(november_date(4, "06:00"), 1, "NE"),
            make_turn_count(november_date(11, "05:59"), 2, "NS"),
            make_turn_count(november_date(6, "12:00"), 4, "EN"),
        ],
        *[
            make_turn_count(november_date(6, "12:00"), 8, "WW", "c"),
            make_turn_count(november_date(6, "12:00"), 16, "nS"),
        ],
        make_turn_count(november_date(6, "12:00"), 32, "NS", "unlisted"),
    ],
)
add_case(
    volumes.weekly_volume_trend,
    [
        ("a", november_date(1), 100, 1, 100, None),
        ("a", november_date(2), 0, 2, 50, None),
        ("a", november_date(8), 150, 2, 75, 50),
    ]
    + [("a", november_date(9), 30, 2, 90, None)],
    turn_counts=[
        make_turn_count(november_date(day, "12:00"), vehicles)
        for day, vehicles in [(1, 100), (2, 0), (8, 150), (9, 30)]
    ],
)
add_case(
    volumes.representative_day,
    [
        (1, "work", november_date(4), 13, 2),
        (1, "work", november_date(5), 3, 1),
        (1, "work", november_date(6), 16, 3),
    ],
    day_types=make_workdays(4, 5, 6),
    turn_counts=[
        make_turn_count(november_date(4, "14:00"), 10),
        make_turn_count(november_date(5, "14:00"), 20),
        make_turn_count(november_date(6, "14:59"), 30),
    ]
    + [make_turn_count(november_date(6, "14:00"), 9, intersection="b")],
)
add_case(
    volumes.expand_short_counts,
    [
        ("a", 48, 960, 2, 480, 480),
        ("b", 3, 27, 0, None, 240),
        ("c", 1, 7, 0, None, None),
    ],
    turn_counts=[
        *(
            make_turn_count(
                november_date(4 + (n + 6) // 24, f"{(n + 6) % 24:02}:00"),
                10 if n < 24 else 30,
            )
            for n in range(48)
        ),
        *(
            make_turn_count(november_date(day, "15:00"), vehicles, intersection="b")
            for day, vehicles in [(4, 5), (5, 15), (6, 7)]
        ),
        make_turn_count(november_date(6, "15:00"), 7, intersection="c"),
    ],
)
TURN_COUNTS = [
    *[
        make_turn_count(november_date(1, "13:10"), 20),
        make_turn_count(november_date(5, "14:00"), 10),
        make_turn_count(november_date(5, "14:59"), 10, "NE"),
    ],
    make_turn_count(november_date(5, "14:30"), None, "WE"),
]
add_case(
    volumes.turn_ratios_from_counts,
    [(1, "A-N-in", "A-S-out", 8, 30, 0.75), (1, "A-N-in", "A-E-out", 8, 10, 0.25)]
    + [(1, "A-W-in", "A-E-out", 8, 0, None)],
    turn_counts=TURN_COUNTS,
)
add_case(
    volumes.edge_counts_from_turns,
    [(1, edge, november_date(1, "13:00"), 20) for edge in ("A-N-in", "A-S-out")]
    + [
        (1, edge, november_date(5, "14:00"), n)
        for edge, n in [("A-N-in", 20), ("A-W-in", 0), ("A-S-out", 10), ("A-E-out", 10)]
    ],
    turn_counts=TURN_COUNTS,
)

# Feed data quality

NOON = november_date(5, "12:00")
add_case(
    volumes.feed_quality_audit,
    [
        ("a", november_date(5), True, 5, 1, 2, 1, 1, 1, 1),
        (None, november_date(6), False, 1, 1, 0, 0, 0, 1, 0),
    ],
    turn_counts=[
        *[
            make_turn_count(NOON, None, received=november_date(5, "13:00")),
            make_turn_count(NOON, None, received=november_date(5, "13:00:01")),
        ],
        *[
            make_turn_count(NOON, -1),
            make_turn_count(NOON, 1, "nS"),
            make_turn_count(NOON, 1, ("N", None)),
        ],
        make_turn_count(NOON, 1, intersection=None, received=november_date(6, "00:00")),
    ],
)
add_case(
    volumes.detector_outages,
    [("a", november_date(5, "23:15"), november_date(6, "00:15"), 4)],
    turn_counts=[
        make_turn_count(time, None)
        for time in (
            november_date(6, "00:15"),
            november_date(5, "22:00"),
            november_date(5, "23:14"),
        )
    ],
)
add_case(
    volumes.link_flow_balance,
    [(1, "A-S-out", "B-N-in", november_date(5), 100, 80, -0.2)],
    candidate_routes=make_candidate_routes(
        "A-N-in A-S-out between B-N-in B-S-out", "B-S-out B-N-in"
    ),
    turn_counts=[
        make_turn_count(NOON, 60),
        make_turn_count(NOON, 40, "ES"),
        make_turn_count(NOON, 80, "NW", "b"),
        make_turn_count(november_date(6, "12:00"), 7),
    ],
)
add_case(
    volumes.volume_anomalies,
    [("a", november_date(8, "14:00"), "work", 27, 14, 2)],
    day_types=make_workdays(4, 5, 6, 7, 8),
    turn_counts=[
        make_turn_count(november_date(day, "14:00"), vehicles)
        for day, vehicles in enumerate([2, 12, 14, 15, 27], 4)
    ]
    + [
        make_turn_count(november_date(day, "15:00"), vehicles)
        for day, vehicles in enumerate([1, 1, 1, 900], 4)
    ],
)

# Signals

add_case(
    signals.volume_by_signal_plan,
    [
        ("A", november_date(5), "off", 2, 5),
        ("A", november_date(5), "1", 1, 2),
        ("B", november_date(5), None, 1, 8),
    ],
    signal_schedules=[
        ("s1", "A", None, None, "off", [(79200, "off"), (18000, "1")]),
        ("s2", "A", 0, 0, "other"),
    ],
    turn_counts=[
        make_turn_count(november_date(5, "10:59:59"), 1),
        make_turn_count(november_date(5, "11:00"), 2),
        make_turn_count(november_date(6, "04:00"), 4),
    ]
    + [make_turn_count(NOON, 8, intersection="b")],
)


def phase(
    duration=None, state=None, max_duration=None, yellow=None, red=None, name=None
):
    return duration, state, None, max_duration, None, yellow, red, name


STAGE_PHASES = [phase(30, "Gr"), phase(5, "y"), phase(15, "rg")]
RING_PHASES = [
    phase(99, "G", 20, 3, 2, "1"),
    phase(99, "G", 30, 3, None, "2"),
    phase(99, "G", 50, 3, 2, "12"),
]
SIGNAL_PROGRAMS = [
    (
        1,
        "A",
        "actuated",
        "1",
        0,
        [("cycleTime", "9"), ("cycleTime", "50")],
        STAGE_PHASES,
    ),
    (
        2,
        "A",
        "NEMA",
        "2",
        0,
        [("ring1", "1,2"), ("total-cycle-length", "60")],
        RING_PHASES,
    ),
    (3, "B", "actuated", "1", 0, [("cycleTime", "long")], []),
]
add_case(
    signals.signal_cycle_audit,
    [(1, 50, 50, True, True), (2, 60, 58, False, False), (3, None, 0, None, False)],
    signal_programs=SIGNAL_PROGRAMS,
    signal_schedules=[("s1", "A", None, None, "off", [(18000, "1")])],
)
add_case(
    signals.signal_green_splits,
    [(1, 0, 30, 5, 0.6), (1, 1, 15, 0, 0.3)],
    signal_programs=SIGNAL_PROGRAMS,
)


@pytest.mark.parametrize(("answer", "expected"), CASES, indirect=["answer"])
def test_query_returns_expected_rows(answer, expected):
    def approx_if_numeric(value):
        return pytest.approx(value, abs=1e-6) if type(value) in (int, float) else value

    assert answer.tuples() == [
        tuple(map(approx_if_numeric, row)) for row in sort_records(expected)
    ]
