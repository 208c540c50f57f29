"""Signal timing plans: active program lookup, cycle validation and green splits per movement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwise.functions import calendar
from turnwise.functions.calendar import DAY_S, LOCAL_ZONE
from turnwise.functions.text import finite_or_null_sql, adjacent_pairs_sql, parse_number
from turnwise.operators.counts import IS_IDENTIFIED, total_vehicles
from turnwise.operators.skew import salted_join
from turnwise.session import materialize

CYCLE_TOLERANCE_S = 0.01


def build_schedule_ranges(schedules: DataFrame) -> DataFrame:
    """Split each schedule's period into ranges `[from_s, to_s)`, each with its active `program_id`.

    The program comes from the latest switch at or before `from_s` (the last listed on ties), falling back
    to `start_program`. A null or non-positive period defaults to one day, and `ref_time_s` defaults to 0.
    """
    indexed_switches = """transform(coalesce(switches, array()),
                            (switch, place) -> struct(switch.time_s, place, switch.program_id))"""
    boundaries = "sort_array(array_union(array(0, period_s), filter(switches.time_s, at -> at > 0 AND at < period_s)))"
    return (
        schedules.withColumns(
            {
                "ref_time_s": F.expr("coalesce(ref_time_s, 0)"),
                "period_s": F.expr(f"if(period_s > 0, period_s, {DAY_S})"),
                "switches": F.expr(indexed_switches),
            }
        )
        .withColumn("cuts", F.expr(boundaries))
        .selectExpr("*", f"inline({adjacent_pairs_sql('cuts')}) AS (from_s, to_s)")
        .withColumn(
            "latest",
            F.expr("array_max(filter(switches, switch -> switch.time_s <= from_s))"),
        )
        .withColumn(
            "program_id", F.expr("if(latest IS NULL, start_program, latest.program_id)")
        )
        .drop("cuts", "latest", "switches", "start_program")
    )


def with_active_program(
    counts: DataFrame,
    intersections: DataFrame,
    schedules: DataFrame,
    time_zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Return counts for the given intersections with the `program_id` active at their local time.

    Each intersection uses its schedule with the lowest `schedule_id`; without one the program is null.
    The as-of lookup is a salted equi-join on the intersection, filtered by the schedule's few time ranges.
    """
    schedule_ids = (
        schedules.filter("code IS NOT NULL")
        .groupBy("code")
        .agg(F.expr("min(schedule_id) AS schedule_id"))
    )
    valid_switches = F.expr("filter(switches, switch -> switch.program_id IS NOT NULL)")
    active_schedules = schedules.join(
        schedule_ids, ["code", "schedule_id"], "left_semi"
    ).withColumn("switches", valid_switches)
    schedule_ranges = intersections.select("intersection_id", "code").join(
        build_schedule_ranges(active_schedules), "code", "left"
    )
    return (
        salted_join(
            counts.filter(IS_IDENTIFIED),
            materialize(schedule_ranges),
            "intersection_id",
            "data_update_time",
        )
        .withColumns(
            {
                "local_date": calendar.to_local_date("data_update_time", time_zone),
                "clock_s": calendar.second_of_day("data_update_time", time_zone),
            }
        )
        .withColumn("at_s", F.expr("pmod(clock_s - ref_time_s, period_s)"))
        .filter("schedule_id IS NULL OR (at_s >= from_s AND at_s < to_s)")
        .select(*counts.columns, "code", "local_date", "program_id")
    )


def compute_program_volumes(counts_with_program: DataFrame) -> DataFrame:
    """Aggregate traffic volume by intersection, day and program."""
    return counts_with_program.groupBy("code", "local_date", "program_id").agg(
        F.expr("count(*) AS n_rows"), total_vehicles()
    )


def _phase_sum_sql(fields: list[str], condition: str = "true") -> str:
    """Build SQL that sums `fields` over the phases matching `condition`, treating missing values as 0."""
    seconds = " + ".join(
        f"coalesce({finite_or_null_sql(f'phase.{field}')}, 0)" for field in fields
    )
    return f"aggregate(coalesce(phases, array()), 0D, (sum, phase) -> sum + if({condition}, {seconds}, 0))"


def _last_param_sql(name: str) -> str:
    """Build SQL that returns the last value of the named parameter."""
    return f"try_element_at(filter(params, param -> param.name = '{name}'), -1).setting"


def audit_cycles(programs: DataFrame, schedules: DataFrame) -> DataFrame:
    """Check whether each program's phases sum to its declared cycle length, and whether any schedule uses it.

    A NEMA controller runs two rings concurrently, so its cycle length is that of the first ring.
    """
    in_first_ring = (
        f"array_contains(split({_last_param_sql('ring1')}, ','), phase.name)"
    )
    ring_s = _phase_sum_sql(["max_dur", "yellow", "red"], in_first_ring)
    scheduled_programs = schedules.selectExpr(
        "code",
        "explode(array_append(coalesce(switches.program_id, array()), start_program)) AS program_id",
    ).distinct()
    return (
        programs.selectExpr(
            "logic_id",
            "code",
            "program_id",
            f"if(controller = 'NEMA', {_last_param_sql('total-cycle-length')}, {_last_param_sql('cycleTime')}) AS declared",
            f"if(controller = 'NEMA', {ring_s}, {_phase_sum_sql(['duration_s'])}) AS cycle_s",
        )
        .withColumn("declared_s", parse_number("declared"))
        .join(
            scheduled_programs.withColumn("in_use", F.lit(True)),
            ["code", "program_id"],
            "left",
        )
        .selectExpr(
            "logic_id",
            "declared_s",
            "cycle_s",
            f"abs(declared_s - cycle_s) < {CYCLE_TOLERANCE_S}D AS agrees",
            "in_use IS NOT NULL AS scheduled",
        )
    )


def compute_green_splits(programs: DataFrame) -> DataFrame:
    """Compute planned green and yellow seconds for each signal link in each actuated program."""
    link_state = "substring(phase.state, link_idx + 1, 1)"
    is_green = f"{link_state} IN ('G', 'g')"
    is_yellow = f"{link_state} = 'y'"
    return (
        programs.filter("controller = 'actuated'")
        .selectExpr(
            "logic_id",
            "phases",
            f"{_phase_sum_sql(['duration_s'])} AS cycle_s",
            "array_max(transform(phases, phase -> length(phase.state))) AS links",
        )
        .filter("links > 0")
        .withColumn("link_idx", F.expr("explode(sequence(0, links - 1))"))
        .withColumn("green_s", F.expr(_phase_sum_sql(["duration_s"], is_green)))
        .selectExpr(
            "logic_id",
            "link_idx",
            "green_s",
            f"{_phase_sum_sql(['duration_s'], is_yellow)} AS yellow_s",
            "if(cycle_s > 0, green_s / cycle_s, NULL) AS green_share",
        )
    )
