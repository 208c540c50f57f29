"""Small input tables covering edge cases and data quality issues. All rows and malformed files are synthetic."""

import json
from datetime import date, timedelta
from math import inf, nan
from random import Random

import pyarrow.parquet as pq

from tests.support import arrow_table, at
from turnwise.sources.tables import SCHEMAS

# Includes an ID with a non-ASCII space, and two IDs whose sort order is reversed in UTF-16.
EDGES = [
    "a",
    "b",
    "c",
    "d",
    "e",
    "A",
    "a#1",
    "R&D<\"'>",
    "é",
    "no\u00a0break",
    "\uff5e",
    "\U0001f697",
    "total",
]
ZONES = ["north", "North", "south", "Z&Z"]
KINDS = ["turn", "ratio", "edge", "od", "depart", "arrival", "zone_od"]

INTERSECTIONS = [
    ("J101", "id-1", "Main & First", 1),
    ("J102", "id-2", "Main & First", 1),
    ("J<2>", "id-3", None, 2),
    ("J301", "id-4", "main & first ", 3),
    ("J401", "id-5", "Counted once", 4),
    ("J501", "id-6", "Never counted", 5),
]
TURN_ROUTES = [
    (1, "J101-N-in J101-S-out"),
    (1, "J101-W-in  J101-E-out link J102-W-in\tJ102-E-out "),
    (1, "J101-W-in J101-E-out link J102-W-in J102-N-out"),
    (1, "J101-N-in J101-E-out link J102-W-in J102-E-out"),
    (1, "J102-N-in J102-S-out loop J102-N-in J102-E-out"),
    (1, "J101-N -in J101-S-out"),
    (2, "J<2>-N-in J<2>-S-out"),
    (2, "J<2>-W-in J<2>-E-out R&D"),
    (4, "J401-N-in J401-S-out"),
]
CORRIDORS = [
    (1, "split total", None, None, None, "40"),
    (2, "listed totals", "0:00:00", "0:30:00", "600", "5,0,007"),
    (3, "input totals", "-450", "1e3", "0:07:30.5", "input"),
    (4, "short list", None, "2000", "900", "1,2"),
    (5, "unreadable", "soon", None, None, "10"),
    (6, "zero length", None, None, "0", None),
    (7, "reversed", "900", "0", None, None),
    (8, "no counts", "0", "1", "0.1", "9"),
    (9, None, "25:00:00", "26:00:00", "1800", "3,x"),
    (10, "nothing known", None, None, None, " 5"),
]
DAY_TYPES = [
    (date(2024, 3, 10), "weekend"),
    (date(2024, 10, 28), "weekday"),
    (date(2024, 11, 3), "weekend"),
    (date(2024, 11, 4), "weekday"),
    (date(2024, 12, 25), "holiday"),
]

HEADER = (
    "intersection_id,data_update_time,entrance_direction,exit_direction,vehicle_count"
)
COUNT_FILES = [
    f"""{HEADER}
id-1,2024-10-28 05:00:00,N,S,7
id-1,2024-10-28 05:00:00,N,S,7

id-1,2024-10-28T00:20:00.1234567-05:00,N,S,
"id-1","2024-10-28 05:30:00Z","N ","a ""b"", c","-3"
,2024-10-28 05:45:00+05:45,"",S,+4
id-1,2024-02-30 00:00:00,N,S,1
id-1,2024-10-28 24:00:00,N,S,1
id-1,2024-10-28 05:00:60,N,S,1
id-1,2024-10-28,N,S,1
id-1, 2024-10-28 05:00:00,N,S,1
id-1,,N,S,1
id-1,1969-12-31 23:59:59,N,S,2
id-1,2024-10-28 05:00:00,N,S,1.0
id-1,2024-10-28 05:00:00,N,S, 1
id-1,2024-10-28 05:00:00,N,S,\u0663
id-1,2024-10-28 05:00:00,N,S,9223372036854775808
id-9,2024-10-28 05:00:00,N,S,-9223372036854775808
id-1,2024-10-28 05:00:00,N,S
id-1,2024-10-28 05:00:00,N,S,1,
id-1,"2024-10-28 05:00:00,N,S,1
id-1,2024-10-28 05:00:00,N,S,"1""
id\\1,2024-10-28 05:00:00,#N,S,1
\t
{HEADER}""",
    '\ufeff"vehicle_count",note,exit_direction,entrance_direction,data_update_time,intersection_id\r\n'
    '0,"x,y",S,N,2024-10-28 05:14:59,id-1\r\n\r\n5,,E,W,2024-12-01 00:00:00,id-2\r\n',
    f"{HEADER}\nid-1,2024-10-28 05:01:00,N,S,99\nid-2,2024-12-01 00:10:00,W,E,6\n",
    "intersection_id,data_update_time\nid-1,2024-10-28 05:00:00\n",
    f"\n{HEADER}\nid-1,2024-10-28 05:00:00,N,S,1",
    HEADER,
    "",
]

ROUTES_XML = """<?xml version="1.0" encoding="UTF-8"?>
<routes xmlns:xsi="http://www.w3.org/2001/XMLSchema-instance" xsi:noNamespaceSchemaLocation="routes.xsd">
  <!-- <route id="hidden" edges="x y"/> -->
  <route id='r0' edges=' a  b&#9;c ' probability="2.5e-1">
    <stop lane="a_0" duration="5"/><stop busStop="R&amp;D"/>
  </route>
  <route edges="a d" probability="often"/>
  <route id="" edges="b c" probability="-1"/>
  <route id="blank" edges=" "/>
  <routeDistribution id="mix"><route id="r1" edges="a b &lt;e&gt;" probability=""/></routeDistribution>
  <vehicle id="v0" depart="100:00:01.9"><route edges="a b c"/><stop lane="b_0"/></vehicle>
  <vehicle id="v1" depart="triggered" route="r0"/>
  <person depart="-3.5"><walk from="a" to="c"/><walk edges="é c"/></person>
  <person id="p1"/>
</routes>"""
TURNS_XML = """<data>
  <interval id="i0" begin="0:00:00" end="600">
    <edgeRelation from="a" to="b" count="7.9"/><edgeRelation from="a" to="b" count="3"/>
    <edgeRelation from="a" via=" b " to="c" count="5" probability=".5"/>
    <edgeRelation from="a" to="d" count="4"/><edgeRelation from="a" count="1"/>
    <edgeRelation from="b" to="c" count="NaN"/><edgeRelation from="b" to="c" count=""/><edgeRelation from="b" to="c"/>
    <tazRelation from="north" to="south" count="2"/><edge id="a" entered="1"/><note count="1"/>
  </interval>
  <interval begin="600" end="900"/>
  <interval begin="900" end="900"><edgeRelation from="a" to="b" count="1"/></interval>
  <interval begin="dawn" end="900"/><interval end="900"/>
</data>"""
EDGES_XML = """<data><interval begin="150.5" end="750.5">
  <edge id="c" entered="8" departed="x" arrived="0"/><edge id="&lt;e&gt;" entered="-1" departed="2"/>
  <edge entered="3"/><edge id="b"/>
</interval></data>"""
ZONES_XML = """<additional>
  <taz id="north" edges="a b"><tazSource id="c"/></taz><taz id="south"><tazSink id="c"/><tazSource/></taz>
  <taz edges="d"/><taz id="void" edges=" "/>
</additional>"""
SIGNALS_XML = """<additional>
  <tlLogic id="J1" type="NEMA"/>
  <tlLogic id="J1" type="actuated" programID="p1" offset="x">
    <param key="b" value="1"/><param key="a" value="x;y"/><param key="b" value="2"/>
    <param key="b"/><param key="a-" value=""/>
    <phase duration="30" state="GgrR" minDur="5" maxDur="1e2" name=" 2"/>
    <phase duration="4s" vehext="2" yellow="3" red=".5"/>
  </tlLogic>
  <WAUT id="w1" refTime="1:00:00" period="-1" startProg="off">
    <wautSwitch time="7200" to="p2"/><wautSwitch time="1:00:00" to="p1"/><wautSwitch time="7200" to="p3"/>
    <wautSwitch time="noon" to="p4"/><wautSwitch time="86400" to="p5"/><wautSwitch time="9000.5"/>
  </WAUT>
  <WAUT id="w2" refTime="?" period="600"><wautSwitch time="-5" to="p1"/><wautSwitch time="0" to="p2"/></WAUT>
  <WAUT startProg="p1"/>
  <wautJunction wautID="w1" junctionID="J1"/><wautJunction wautID="w1" junctionID="J1"/>
  <wautJunction wautID="w1" junctionID="J2"/><wautJunction wautID="w2"/><wautJunction junctionID="J3"/>
</additional>"""
CONFIG = {
    "J1": {"id": "id-1", "name": ' "É" & Co\n'},
    "J2": {"id": "id-2", "lanes": [1]},
    "J3": {"name": None},
}
STUDY_FILES = [
    (1, "routes", ROUTES_XML),
    (1, "routes", '<routes><route edges="a b"/>'),
    (1, "routes", '<routes><walk edges="z"/></routes>'),
    *((1, role, TURNS_XML) for role in ("turn_data", "ratio_data", "od_data")),
    (
        1,
        "turn_data",
        '<data><interval begin="0" end="1"><edgeRelation from="a&b" to="c"/></interval></data>',
    ),
    (1, "edge_data", EDGES_XML),
    (1, "zones", ZONES_XML),
    (
        1,
        "zones",
        '<a><taz id="north" edges="e"><tazSink id="a"/></taz><taz id="south"><tazSource id="a"/></taz></a>',
    ),
    (1, "zones", '<a><taz id="north" edges="lost"/></a><b/>'),
    (1, "signals", SIGNALS_XML),
    (1, "signals", '<a><wautJunction wautID="w2" junctionID="J9"/></a>'),
    (
        1,
        "config",
        json.dumps({"revision": 1, "signalized_intersections": CONFIG}, indent=2),
    ),
    (
        1,
        "config",
        '{"signalized_intersections": {"J1": {"id": "old", "name": "old"}, "J1": {"id": "new"}}}',
    ),
    (1, "config", "{'signalized_intersections': {'J1': {'id': 'x'}}}"),
    (1, "config", '{"signalized_intersections": []}'),
    (2, "routes", '<routes><route edges="a b"/></routes>'),
    (
        2,
        "edge_data",
        '<data><interval begin="60" end="120"><edge id="a" entered="3"/></interval></data>',
    ),
    (3, "routes", ROUTES_XML),
    (3, "edge_data", ""),
    (4, "turn_data", TURNS_XML),
]


def _generate_turn_counts(rng):
    def make_report(intersection, event_time):
        directions = rng.choice(
            [
                "NS",
                "NE",
                "WE",
                "WN",
                "NS",
                "WE",
                "NN",
                "nS",
                ("N ", "S"),
                ("", "E"),
                (None, "S"),
            ]
        )
        count = rng.choice([0, 1, 2, 3, 5, 8, 40, -2, None])
        delay = rng.choice([0, 60, 3600, 3600.000001, 200_000])
        return (
            intersection,
            event_time,
            *directions,
            count,
            event_time + timedelta(seconds=delay),
        )

    # Cover both DST transitions, both boundaries of the scenario week, and the Unix epoch.
    starts = [
        "2024-03-10 07:00",
        "2024-10-28 04:30",
        "2024-11-03 05:30",
        "2024-11-04 05:15",
        "1969-12-31 23:30",
    ]
    reports = [
        make_report(
            intersection,
            at(start)
            + timedelta(minutes=15 * bin_idx, seconds=rng.choice([0, 0, 61.5, 899.5])),
        )
        for intersection in ["id-1", "id-1", "id-2", "id-3", "id-4", "ID-1", None]
        for start in starts
        for bin_idx in rng.choices([0, 1, 2, 2, 3, 4, 6, 7, 12, 14], k=14)
    ]
    noon = at("2024-10-30 17:00")
    redelivered = [
        (*row[:-1], row[-1] + timedelta(days=rng.choice([0, 30])))
        for row in rng.sample(reports, 40)
    ]
    return [
        *reports,
        *redelivered,
        ("id-5", noon, "N", "S", 3, noon),
        ("id-1", None, "N", "S", 1, noon),
    ]


def _join_with_random_whitespace(rng, ids):
    """Join IDs into a string with random leading, separating and trailing whitespace."""
    return rng.choice(["", "", " ", "\n"]) + "".join(
        id_ + rng.choice([*"    \t\n\v\f\r", "  "]) for id_ in ids
    )


def _generate_paths(rng):
    paths = [rng.choices(EDGES[:5], k=rng.randint(1, 4)) for _ in range(9)]
    paths += [rng.sample(EDGES, 2) + rng.sample(EDGES[:5], 1) for _ in range(5)]
    return [
        *paths,
        ["a", "b"] * 150 + ["c"],
        ["\uff5e"],
        ["\U0001f697"],
        ["unseen"],
        [],
    ]


def _generate_observations(rng, corridor, paths):
    def sample_location(kind):
        path = rng.choice(paths[:14])
        if kind == "zone_od":
            return rng.choices([*ZONES, "nowhere"], k=rng.choice([1, 2, 2, 2, 3]))
        if kind in ("turn", "ratio"):
            return rng.choice(
                [
                    path[:2],
                    path[:2],
                    path[-2:],
                    path[:3],
                    path[::2],
                    [path[0], *path[:2]],
                ]
            )
        return [rng.choice(path)] if kind == "edge" else path

    kinds = (
        KINDS
        if corridor in (1, 2)
        else KINDS[:3] if corridor != 4 else ["turn", "depart", "arrival", "Turn"]
    )
    spans = [
        (0, 900),
        (0, 900),
        (900, 1800),
        (0, 1800),
        (450, 1350.5),
        (-900, 300),
        (600, 600),
        (900, 0),
        (0, inf),
    ]
    for kind in kinds * 4:
        loc = sample_location(kind)
        values = (
            [0.1, 0.25, 0.5, 0.3, 0.0, -0.2]
            if kind == "ratio"
            else [5, 6, 7.9, 9, 10, 12, 14, 20, 0.4, -3]
        )
        for begin, end in rng.sample(spans, 3):
            yield corridor, kind, _join_with_random_whitespace(
                rng, loc
            ), begin, end, rng.choice([*values, *values, None, nan, inf])
    yield corridor, "edge", " ", 0, 900, 5


def _generate_signal_tables(rng):
    def make_phase():
        durations = [rng.choice([3, 4.5, 30, 0, None, nan]) for _ in range(6)]
        state = rng.choice(["GGrr", "yygr", "rY", "", None, "rrrrG"])
        return rng.choice(
            [
                None,
                *[
                    (
                        durations[0],
                        state,
                        *durations[1:],
                        rng.choice(["1", "2", " 2", None]),
                    )
                ]
                * 5,
            ]
        )

    params = [("cycleTime", "33"), ("cycleTime", "x"), ("cycleTime", None)]
    params += [("total-cycle-length", "3e1"), ("ring1", "1,2")]
    programs = [
        (
            logic_id,
            rng.choice(["J101", "J102", "J999"]),
            rng.choice(["actuated", "actuated", "NEMA", "nema"]),
            rng.choice(["p1", "p2", "p9"]),
            0,
            rng.choice([None, [], *(rng.sample([*params, None], 4) for _ in range(6))]),
            rng.choice(
                [None, [], *([make_phase() for _ in range(3)] for _ in range(6))]
            ),
        )
        for logic_id in range(40)
    ]
    switches = [
        (7200, "p2"),
        (3600, "p1"),
        (7200, "p3"),
        (None, "p4"),
        (5400, None),
        None,
        (-5, "p0"),
        (90_000, "p5"),
    ]
    schedules = [
        ("b", "J101", None, None, "unused", []),
        ("a", "J101", None, 0, "off", switches),
        ("c", "J102", 50_000, 7000, "p1", switches[:3]),
        ("d", "J<2>", -10, 86_400, "p2", None),
        ("e", None, 0, 86_400, "p9", switches),
    ]
    return {"signal_programs": programs, "signal_schedules": schedules}


def build_tables(seed=7):
    """Generate the records for every input table, keyed by table name."""
    rng = Random(seed)
    paths = {corridor: _generate_paths(rng) for corridor in (1, 2, 3, 4, 6, 11)}
    stops = [
        None,
        None,
        [],
        [("S&1", None, 30.0)],
        [(None, "a_0", 2.5), None, ("S2", None, nan)],
    ]
    routes = {
        corridor: paths[corridor] + paths[corridor][:6] for corridor in (1, 2, 3, 4)
    }
    route_rows = [
        (corridor, _join_with_random_whitespace(rng, path))
        for corridor in routes
        for path in routes[corridor]
    ]
    candidates = [
        (
            element_id,
            corridor,
            rng.choice(["r1", "r2", None]),
            edges,
            rng.choice([None, 0.5, 3, 0, -1, nan, inf]),
        )
        for element_id, (corridor, edges) in enumerate(
            [*route_rows, *TURN_ROUTES, (1, None)]
        )
    ]
    departures = [
        0,
        0,
        899.999,
        900,
        1800,
        1801,
        -0.001,
        -20.25,
        10.5,
        10.5,
        300,
        1234.5678,
        3599,
        None,
        nan,
        -inf,
    ]
    trips = [
        (
            corridor,
            rng.choice([*["vehicle"] * 6, "person", "person", "Vehicle"]),
            rng.choice(departures),
            edges,
        )
        for corridor in (1, 2, 3, 4, 11)
        for edges in [
            None,
            *(
                _join_with_random_whitespace(rng, path)
                for path in rng.choices(paths[corridor], k=45)
            ),
        ]
    ]
    endpoint_options = [None, [], ["a"], ["b", None, "c"], ["d", "e"]]
    zones = [
        (
            corridor,
            zone,
            rng.choice([None, " ", edges]),
            *rng.sample(endpoint_options, 2),
        )
        for corridor in (1, 2, 11)
        for zone in ZONES * 3
        for edges in [_join_with_random_whitespace(rng, rng.sample(EDGES[:5], 3))]
    ]
    observations = (
        _generate_observations(rng, corridor, paths[corridor])
        for corridor in (1, 2, 3, 4, 6)
    )
    delivery_times = [
        at("2024-11-05 00:00") + timedelta(days=days) for days in (1, 2, 0, 2, 3, 3, 3)
    ]
    return {
        "turn_counts": _generate_turn_counts(rng),
        "intersections": INTERSECTIONS,
        "day_types": DAY_TYPES,
        "count_files": [
            (n, f"{n}.csv", *file)
            for n, file in enumerate(zip(delivery_times, COUNT_FILES))
        ],
        "corridors": CORRIDORS,
        "candidate_routes": [
            (*candidate, rng.choice(stops)) for candidate in candidates
        ],
        "observations": [row for rows in observations for row in rows],
        "zone_definitions": [(n, *zone) for n, zone in enumerate(zones)],
        "input_trips": [
            (n, *trip)
            for n, trip in enumerate([*trips, *[(12, "vehicle", 5.0, "rush")] * 901])
        ],
        "study_files": [(n, *file) for n, file in enumerate(STUDY_FILES)],
        **_generate_signal_tables(rng),
    }


def write(output_dir, records):
    """Write every input table to `output_dir` as Parquet. Tables missing from `records` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, records.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
