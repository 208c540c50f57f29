"""End-to-end CLI tests, from input files to output files, for a single-corridor workflow."""

import json
from datetime import date

import pytest

from tests import odd_tables
from tests.support import at, documents, rows
from turnwise.cli import main

FILES = {
    "counts.csv": """vehicle_count,lane,exit_direction,entrance_direction,data_update_time,intersection_id
3,1,S,N,2024-01-02 03:00:00+00:00,id-1
2.0,2,S,N,2024-01-01 21:10:00-06:00,id-1
,1,S,N,2024-01-02 03:30:00,id-1
8,1,S,N,2024-01-05 00:00:00+00,id-1
""",
    "config.json": json.dumps(
        {"signalized_intersections": {"A": {"id": "id-1", "name": "Main & First"}}}
    ),
    "routes.xml": """<routes>
        <vehicle id="v" depart="5"><route edges="A-N-in A-S-out"><stop parking="true" until="9"/></route></vehicle>
        <route id="around" edges="bypass"/>
    </routes>""",
    "edges.xml": '<data><interval begin="0" end="0:30:00"><edge id="A-N-in" left="4"/></interval></data>',
    # These two files are deliberately malformed.
    "broken.xml": "<routes>",
    "unreadable.xml": '<data><interval begin="0" end="900"><edge id="A-N-in" entered="many"/></interval></data>',
}
COUNT_INPUT_ARGS = "--counts", "counts.csv", "--intersections", "config.json"
PERIOD_ARGS = "--start", "2024-01-01 00:00:00-05:00", "--end", "2024-01-01 23:59:59"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command and returns the output directory it prints."""
    for name, content in FILES.items():
        (tmp_path / name).write_text(content)

    def run_command(*args):
        resolved_args = [str(tmp_path / arg) if arg in FILES else arg for arg in args]
        main([*resolved_args, "--output", f"{tmp_path}/out"], spark)
        return capsys.readouterr().out.strip()

    return run_command


def test_scenario(run):
    output = run("scenario", *COUNT_INPUT_ARGS, "--routes", "routes.xml", *PERIOD_ARGS)
    files = documents(output)
    assert [
        turn.get("count")
        for turn in files["counts/corridor_0.xml"].iter("edgeRelation")
    ] == ["5", "0", "0"]
    assert [
        route.get("edges") for route in files["trips/corridor_0.xml"].iter("route")
    ] == ["A-N-in A-S-out"] * 5


def test_rerun_overwrites_files_at_fixed_paths(run, tmp_path):
    for end, vehicles in [("2024-01-01 21:05:00", 3), ("2024-01-01 23:59:59", 5)]:
        run(
            "scenario",
            *COUNT_INPUT_ARGS,
            "--routes",
            "routes.xml",
            *PERIOD_ARGS[:3],
            end,
            "--fixed-paths",
        )
        files = documents(tmp_path / "out")
        assert files.keys() == {"counts/corridor_0.xml", "trips/corridor_0.xml"}
        assert len(files["trips/corridor_0.xml"]) == vehicles


def test_incremental_refresh_ingests_new_day_and_rows_at_watermark(
    run, spark, tmp_path
):
    def make_report(day, vehicles):
        return "id-1", at(day), "N", "S", vehicles, at(day)

    feed = [
        make_report("2024-11-05", 3),
        make_report("2024-11-05", 9),
        make_report("2024-11-06", 4),
    ]
    for source_rows in (feed[:1], feed):
        output = run(
            "refresh",
            "--tables",
            odd_tables.write(tmp_path, {"turn_counts": source_rows}),
            "--snapshot",
        )
    for table in ("corrected_bins", "daily_volumes"):
        actual = rows(spark.read.parquet(f"{output}/{table}"), "utc_date", "vehicles")
        assert actual == [(date(2024, 11, 5), 12), (date(2024, 11, 6), 4)]


def test_demand(run, spark):
    inputs = (
        "--routes",
        "routes.xml",
        "--edge-counts",
        "edges.xml",
        "--value-attribute",
        "depart=left",
    )
    options = (
        "--interval",
        "900",
        "--total",
        "3,1",
        "--named-routes",
        "--keep-stops",
        "--prefix",
        "x",
        "--histograms",
    )
    output = run("demand", *inputs, *options)
    trips = documents(output)["trips/corridor_0.xml"]
    assert sorted(vehicle.get("route") for vehicle in trips.iter("vehicle")) == [
        "x0_0",
        "x0_0",
        "x0_1",
        "x900_0",
    ]
    assert [stop.attrib for stop in trips.iter("stop")] == [
        {"parking": "true", "until": "9"}
    ] * 2
    assert [
        edge.get("deficit")
        for edge in documents(output)["mismatch/corridor_0.xml"].iter("edge")
    ] == ["0", "1"]
    summary_df = spark.read.parquet(f"{output}/summary").filter("metric = 'trips'")
    assert rows(summary_df, "lowest", "lowest_at_s", "highest") == [(1, 900, 3)]
    length_histogram_df = spark.read.parquet(f"{output}/histograms").filter(
        "population = 'trips' AND metric = 'edges'"
    )
    assert rows(length_histogram_df, "size", "frequency") == [(1, 1), (2, 3)]
    route_lineage = rows(
        spark.read.parquet(f"{output}/trips_routes"), "xml_id", "route_id", "uses"
    )
    assert route_lineage == [
        ("x0_0", None, 2),
        ("x0_1", "around", 1),
        ("x900_0", None, 1),
    ]
    location_histogram_df = spark.read.parquet(f"{output}/interval_histograms").filter(
        "metric = 'locations'"
    )
    assert rows(location_histogram_df, "interval_idx", "size", "frequency") == [
        (0, 0, 1),
        (0, 1, 2),
        (1, 1, 1),
    ]
    underflow_df = spark.read.parquet(f"{output}/mismatch_statistics").filter(
        "metric = 'underflow'"
    )
    assert rows(underflow_df, "interval_idx", "highest", "highest_loc") == [
        (1, 1, "A-N-in")
    ]


def test_daily_report_uses_utc_days(run, spark):
    output = run(
        "daily-report",
        *COUNT_INPUT_ARGS,
        "--first",
        "2024-01-02",
        "--last",
        "2024-01-04",
    )
    assert rows(spark.read.parquet(f"{output}/daily_volumes")) == [
        ("Main & First", date(2024, 1, 2), 5)
    ]


def test_time_of_day_uses_local_time(run, spark):
    output = run(
        "time-of-day", *COUNT_INPUT_ARGS, "--code", "A", "--days", "2024-01-01=holiday"
    )
    curves_df = spark.read.parquet(f"{output}/curves")
    assert rows(curves_df, "hour_of_day", "vehicles") == [
        (21, 3),
        (21 + 10 / 60, 2),
        (21.5, 0),
    ]
    assert set(rows(curves_df, "label")) == {("2024-01-01 (holiday)",)}


def test_query(run, spark, tables):
    output = run("query", "count_coverage", "--tables", tables("odd").folder)
    assert rows(spark.read.parquet(output).filter("n_rows = 0"), "name") == [
        ("Never counted",)
    ]


@pytest.mark.parametrize(
    ("words", "complaint"),
    [
        (("demand", "--routes", "routes.xml"), "at least one count input"),
        (
            (
                "demand",
                "--routes",
                "routes.xml",
                "--edge-counts",
                "edges.xml",
                "--total",
                "1,2",
            ),
            "unusable totals",
        ),
        (
            (
                "demand",
                "--routes",
                "routes.xml",
                "--edge-counts",
                "edges.xml",
                "broken.xml",
            ),
            "broken_file",
        ),
        (
            ("demand", "--routes", "routes.xml", "--edge-counts", "unreadable.xml"),
            "unreadable_value",
        ),
        (
            (
                "time-of-day",
                *COUNT_INPUT_ARGS,
                "--code",
                "Z",
                "--days",
                "2024-01-01=holiday",
            ),
            "no intersection has the code",
        ),
        (
            (
                "scenario",
                *COUNT_INPUT_ARGS,
                "--routes",
                "routes.xml",
                "broken.xml",
                *PERIOD_ARGS,
            ),
            "broken.xml: no element found",
        ),
    ],
)
def test_exits_with_error_on_invalid_input(run, capsys, words, complaint):
    with pytest.raises(SystemExit) as exc_info:
        run(*words)
    assert exc_info.value.code and complaint in capsys.readouterr().err
