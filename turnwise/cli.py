"""Command-line interface. Each command runs one job and prints its output directory."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from turnwise.functions.calendar import LOCAL_ZONE, UTC
from turnwise.functions.traffic import GEH_THRESHOLD
from turnwise.jobs import demand, publishing, reports, scenarios, warehouse
from turnwise.jobs.demand_settings import INPUT_TABLES, DemandInputs, DemandOptions
from turnwise.keys import ALL_KINDS
from turnwise.operators.sampling import DEFAULT_SEED, SamplingRules
from turnwise.operators.trips import FLOW_STYLES
from turnwise.plans import catalog
from turnwise.session import build_session, scratch
from turnwise.sinks.demand_xml import DemandWriteOptions
from turnwise.sinks.versions import publish
from turnwise.sources.count_xml import ROLE_AND_TAG_BY_KIND, ValueAttributes
from turnwise.sources.inputs import load_intersections, load_routes
from turnwise.sources.study_files import read_study_files
from turnwise.sources.tables import SCHEMAS, read_tables
from turnwise.streaming import volumes as live
from turnwise.streaming.demand import LiveDemand
from turnwise.streaming.feed import read_feed

# Maps each study file option to the role of its files.
_FILE_OPTIONS = {
    "--routes": "routes",
    "--turn-counts": "turn_data",
    "--turn-ratios": "ratio_data",
    "--edge-counts": "edge_data",
    "--od-counts": "od_data",
    "--zones": "zones",
}

_FIXED_PATHS_HELP = "write the XML files directly below the output folder, at the same paths in every run"
_SNAPSHOT_HELP = "at the end, also write the contents as plain Parquet for other tools, and print that folder"

# Maps each streaming job name to its class and the static tables it needs in addition to the feed.
_STREAMING_JOBS = {
    "bins": (live.LiveBins, ()),
    "rolling-hours": (live.LiveRollingHours, ()),
    "sessions": (live.LiveSessions, ()),
    "detector-status": (live.LiveDetectorStatus, ()),
    "daily-totals": (live.LiveDailyTotals, ("intersections",)),
    "alerts": (live.LiveAlerts, ("turn_counts",)),
    "demand": (LiveDemand, ("intersections", "candidate_routes")),
}


def _run_scenario(spark: SparkSession, args: Namespace) -> str:
    """Export a period's turning counts and, if routes are given, generate trips that match them."""
    inputs = args.counts, load_intersections(spark, args.intersections)
    common_args = args.start, args.end, args.output, args.zone
    if not args.routes:
        return scenarios.export_turn_counts(
            *inputs, *common_args, args.fixed_paths
        ).folder
    routes = load_routes(spark, args.routes)
    run = scenarios.build_scenarios(
        *inputs,
        routes,
        *common_args,
        args.seed,
        score=True,
        fixed_paths=args.fixed_paths,
    )
    return run.folder


def _run_backfill(spark: SparkSession, args: Namespace) -> str:
    """Backfill missing scenarios for each corridor and day."""
    network = load_intersections(spark, args.intersections), load_routes(
        spark, args.routes
    )
    backfill = scenarios.Backfill(
        args.counts, *network, args.output, args.zone, args.seed
    )
    backfill.run(args.dates_per_step)
    return backfill.folder


def _build_demand_options(
    args: Namespace, kinds: Sequence[str], strict: bool = False
) -> DemandOptions:
    traveller = "person" if args.pedestrians else "vehicle"
    write_options = DemandWriteOptions(
        traveller,
        args.prefix,
        dict(args.attribute),
        args.named_routes,
        args.distribution,
        args.flows,
    )
    return DemandOptions(
        kinds=kinds,
        rules=SamplingRules(args.weighted, args.min_locations, args.ratio_tolerance),
        max_gap=args.max_gap,
        extra_od=args.extra_od,
        ratio_total=args.ratio_total,
        timely_ratios=args.timely_ratios,
        calibrate=args.calibrate,
        calibrate_input=args.calibrate_input,
        vehicle_cost=args.vehicle_cost,
        keep_stops=args.keep_stops,
        geh_ok=args.geh_ok,
        precision=args.precision,
        histograms=args.histograms,
        style=write_options,
        fixed_paths=args.fixed_paths,
        strict=strict,
        seed=args.seed,
    )


def _run_demand_from_files(spark: SparkSession, args: Namespace) -> str:
    """Synthesize one study's demand from its route and count files."""
    paths = {
        role: getattr(args, role)
        for role in _FILE_OPTIONS.values()
        if getattr(args, role)
    }
    options = _build_demand_options(
        args,
        [kind for kind, (role, _) in ROLE_AND_TAG_BY_KIND.items() if role in paths],
        strict=True,
    )
    settings = spark.createDataFrame(
        [(0, None, args.begin, args.end, args.interval, args.total)],
        SCHEMAS["corridors"],
    )
    if unknown_kinds := dict(args.value_attribute).keys() - ALL_KINDS:
        raise ValueError(
            f"unknown kinds {sorted(unknown_kinds)}; the kinds are {ALL_KINDS}"
        )
    attributes = ValueAttributes(
        **{kind: name or None for kind, name in args.value_attribute}
    )
    files = read_study_files(spark, paths)
    return demand.synthesize_from_files(
        files, args.output, options, attributes, settings
    ).folder


def _run_demand_from_tables(spark: SparkSession, args: Namespace) -> str:
    """Synthesize demand for each corridor in the tables, using its own interval grid and totals."""
    inputs = DemandInputs(*read_tables(spark, args.tables, *INPUT_TABLES))
    return demand.synthesize_demand(
        inputs, args.output, _build_demand_options(args, args.kinds)
    ).folder


def _run_daily_report(spark: SparkSession, args: Namespace) -> str:
    """Report vehicles per intersection name and day."""
    inputs = args.counts, load_intersections(spark, args.intersections)
    return reports.report_daily_volumes(
        *inputs, args.first, args.last, args.output, args.zone
    ).folder


def _run_time_of_day(spark: SparkSession, args: Namespace) -> str:
    """Report one intersection's volume curve on each labelled date."""
    intersections = load_intersections(spark, args.intersections)
    if intersections.filter(intersections.code == args.code).isEmpty():
        raise ValueError(f"no intersection has the code {args.code!r}")
    return reports.report_time_of_day(
        args.counts, intersections, args.code, dict(args.days), args.output, args.zone
    ).folder


def _run_refresh(spark: SparkSession, args: Namespace) -> str:
    """Refresh the warehouse tables: delivered recounts, corrected bins and daily volumes."""
    counts, files = read_tables(spark, args.tables, "turn_counts", "count_files")
    warehouse.DeliveredCounts(spark, f"{args.output}/delivered_counts").ingest(files)
    bins = warehouse.CorrectedBins(spark, f"{args.output}/corrected_bins")
    bins.refresh(counts)
    bins.correct(files)
    daily_volumes = warehouse.DailyVolumes(spark, f"{args.output}/daily_volumes")
    daily_volumes.refresh(counts)
    if args.snapshot:
        return publish(
            f"{args.output}/snapshots",
            corrected_bins=bins.read(),
            daily_volumes=daily_volumes.read(),
        ).folder
    return args.output


def _run_publish(spark: SparkSession, args: Namespace) -> str:
    """Ingest new counts and recounts, and rebuild the affected daily scenarios at their fixed paths."""
    network = read_tables(spark, args.tables, "intersections", "candidate_routes")
    job = publishing.PublishedScenarios(
        *network, args.output, args.name, args.zone, args.seed
    )
    job.refresh(*read_tables(spark, args.tables, "turn_counts", "count_files"))
    return args.output


def _run_streaming_job(spark: SparkSession, args: Namespace) -> str:
    """Stream incoming count files into a table, resuming where the last run stopped."""
    job_class, required_tables = _STREAMING_JOBS[args.job]
    if required_tables and not args.tables:
        raise ValueError(
            f"this job needs --tables, a folder with {' and '.join(required_tables)}"
        )
    inputs = read_tables(spark, args.tables, *required_tables) or [spark]
    job = job_class(*inputs, args.output)
    job.follow(read_feed(spark, args.landing), args.every).awaitTermination()
    return (
        publish(f"{args.output}/snapshots", result=job.result()).path("result")
        if args.snapshot
        else args.output
    )


def _run_query(spark: SparkSession, args: Namespace) -> str:
    """Run a predefined query and write its result."""
    return publish(args.output, result=catalog()[args.name](spark, args.tables)).path(
        "result"
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} has no '='")
    return key, value


def _parse_bound(text: str) -> str | int:
    return text if text == "full" else int(text)


def _add_count_args(parser: ArgumentParser, zone: str = LOCAL_ZONE) -> ArgumentParser:
    parser.add_argument(
        "--counts",
        required=True,
        help="turning counts: a Parquet table, or CSV with a header",
    )
    parser.add_argument(
        "--intersections",
        required=True,
        help="the register: a Parquet table, or a JSON configuration",
    )
    parser.add_argument(
        "--zone",
        default=zone,
        help="the time zone of dates and clock times (%(default)s)",
    )
    return parser


def _add_route_args(parser: ArgumentParser, required: bool) -> ArgumentParser:
    parser.add_argument(
        "--routes",
        nargs="+",
        required=required,
        help="candidate routes: Parquet tables or XML files",
    )
    parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    return parser


def _add_table_args(parser: ArgumentParser, required: bool = True) -> ArgumentParser:
    parser.add_argument(
        "--tables", required=required, help="the folder that holds <table>.parquet"
    )
    return parser


def _add_study_args(parser: ArgumentParser) -> ArgumentParser:
    add = parser.add_argument_group("inputs").add_argument
    for option, role in _FILE_OPTIONS.items():
        add(option, dest=role, nargs="+", metavar="XML", required=role == "routes")
    add(
        "--value-attribute",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KIND=NAME",
        help="like depart=departed",
    )
    add("--begin", help="seconds or H:M:S; by default the earliest begin of the counts")
    add("--end", help="by default the latest end of the counts")
    add("--interval", help="by default the shortest interval of the counts")
    add(
        "--total",
        help="trips in the whole run, a comma-separated list with one number per interval, or 'input'",
    )
    return parser


def _add_demand_args(parser: ArgumentParser) -> ArgumentParser:
    add = parser.add_argument_group("sampling").add_argument
    add("--seed", type=int, default=DEFAULT_SEED)
    add("--weighted", action="store_true", help="follow the routes' probabilities")
    add(
        "--min-locations",
        type=int,
        default=1,
        help="the fewest counts to pass; 0 needs --weighted and a total",
    )
    add("--max-gap", type=int, default=0, help="uncounted edges allowed within a turn")
    add(
        "--extra-od",
        action="store_true",
        help="allow origins and destinations that were not counted",
    )
    add(
        "--ratio-total",
        type=float,
        default=1.0,
        help="what an approach's ratios add up to",
    )
    add(
        "--ratio-tolerance",
        type=float,
        default=1.0,
        help="trips by which a turn may run ahead of its ratio",
    )
    add(
        "--timely-ratios",
        action="store_true",
        help="use each interval's own ratios, not their sum over time",
    )
    add = parser.add_argument_group("calibration").add_argument
    add(
        "--calibrate",
        type=_parse_bound,
        metavar="full|TRIPS",
        help="optimise freely, or within TRIPS of the sample",
    )
    add(
        "--calibrate-input",
        action="store_true",
        help="start from the routes as listed instead of a sample",
    )
    add(
        "--vehicle-cost",
        type=float,
        default=0.0,
        help="from 0 to below 1; prefers fewer, longer trips",
    )
    add = parser.add_argument_group("output").add_argument
    add(
        "--pedestrians", action="store_true", help="write persons who walk their routes"
    )
    add("--prefix", default="", help="put before every id")
    add(
        "--attribute",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="add to every trip or flow",
    )
    add(
        "--named-routes",
        action="store_true",
        help="define routes once per interval and refer to them",
    )
    add(
        "--distribution",
        metavar="NAME",
        help="refer to one route distribution per interval",
    )
    add("--flows", choices=FLOW_STYLES, help="write flows instead of single trips")
    add("--fixed-paths", action="store_true", help=_FIXED_PATHS_HELP)
    add("--keep-stops", action="store_true")
    add(
        "--geh-ok",
        type=float,
        default=GEH_THRESHOLD,
        help="the GEH below which a count is met",
    )
    add("--precision", type=int, default=2, help="decimals of ratio deficits")
    add(
        "--histograms",
        action="store_true",
        help="also compare candidate routes and trips by size",
    )
    return parser


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="turnwise", description="Road-traffic counts and travel demand on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], str]
    ) -> ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("--output", required=True, help="the job's folder")
        subparser.set_defaults(run=handler)
        return subparser

    add = _add_route_args(
        _add_count_args(add_command("scenario", _run_scenario)), required=False
    ).add_argument
    add(
        "--start",
        required=True,
        help="the first instant, like '2024-10-28 00:00:00'; local time without an offset",
    )
    add("--end", required=True, help="the last instant, included")
    add("--fixed-paths", action="store_true", help=_FIXED_PATHS_HELP)

    add = _add_route_args(
        _add_count_args(add_command("backfill", _run_backfill)), required=True
    ).add_argument
    add(
        "--dates-per-step",
        type=int,
        default=scenarios.DATES_PER_STEP,
        help="the most work that a stop can cost",
    )

    _add_demand_args(_add_study_args(add_command("demand", _run_demand_from_files)))

    add = _add_demand_args(
        _add_table_args(add_command("corridor-demand", _run_demand_from_tables))
    ).add_argument
    add(
        "--kinds",
        nargs="+",
        choices=ALL_KINDS,
        default=ALL_KINDS,
        help="the kinds of observation to meet",
    )

    add = _add_count_args(
        add_command("daily-report", _run_daily_report), UTC
    ).add_argument
    add("--first", required=True, help="the first date")
    add("--last", required=True, help="the last date, included")

    add = _add_count_args(add_command("time-of-day", _run_time_of_day)).add_argument
    add("--code", required=True, help="the intersection")
    add("--days", type=_parse_key_value, nargs="+", required=True, metavar="DATE=LABEL")

    _add_table_args(add_command("refresh", _run_refresh)).add_argument(
        "--snapshot", action="store_true", help=_SNAPSHOT_HELP
    )

    add = _add_table_args(add_command("publish", _run_publish)).add_argument
    add(
        "--name",
        default="scenario",
        help="each day's files are NAME.xml and NAME_trips.xml (%(default)s)",
    )
    add(
        "--zone",
        default=LOCAL_ZONE,
        help="the time zone of dates and clock times (%(default)s)",
    )
    add("--seed", type=int, default=DEFAULT_SEED)

    add = _add_table_args(
        add_command("follow", _run_streaming_job), required=False
    ).add_argument
    add("job", choices=_STREAMING_JOBS)
    add(
        "--landing",
        required=True,
        help="the folder in which Parquet files of counts arrive",
    )
    add(
        "--every",
        help="like '5 minutes'; by default the job ends when no files are left",
    )
    add("--snapshot", action="store_true", help=_SNAPSHOT_HELP)

    add = _add_table_args(add_command("query", _run_query)).add_argument
    add("name", choices=sorted(catalog()), metavar="name", help="one of: %(choices)s")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, exiting with a usage error if the job rejects its settings or inputs."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = spark or build_session()
    try:
        with scratch(spark):
            print(args.run(spark, args))
    except ValueError as error:
        parser.error(str(error))
