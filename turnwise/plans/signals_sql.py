"""DuckDB reference queries for signal plans."""

from turnwise.plans.shared_sql import COUNTS, VEHICLES, number


def _phase_seconds(field: str) -> str:
    return f"if(isfinite(phase.{field}), phase.{field}, 0)"


def _last_param_sql(name: str) -> str:
    return f"[param.setting FOR param IN params IF param.name = '{name}'][-1]"


VOLUME_BY_SIGNAL_PLAN = f"""
WITH {COUNTS},
followed AS (
    SELECT *, if(period_s > 0, period_s, 86400) AS cycle FROM signal_schedules
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY schedule_id) = 1),
switched AS (
    SELECT code, switch.time_s, arg_max(switch.program_id, place) AS program_id
    FROM (SELECT code, unnest(switches) AS switch, generate_subscripts(switches, 1) AS place FROM followed)
    WHERE switch.time_s IS NOT NULL AND switch.program_id IS NOT NULL GROUP BY ALL),
clocked AS (
    SELECT code, local_date, vehicle_count, start_program,
           ((hour(wall) * 3600 + minute(wall) * 60 + second(wall) - coalesce(ref_time_s, 0))
            % cycle + cycle) % cycle AS at_s
    FROM timed JOIN intersections USING (intersection_id) LEFT JOIN followed USING (code))
SELECT clocked.code, local_date, coalesce(switched.program_id, start_program) AS program_id, count(*) AS n_rows,
       {VEHICLES} AS vehicles
FROM clocked ASOF LEFT JOIN switched ON switched.code = clocked.code AND switched.time_s <= at_s GROUP BY ALL"""

SIGNAL_CYCLE_AUDIT = f"""
WITH programs AS (
    SELECT *, if(controller = 'NEMA', {_last_param_sql("total-cycle-length")}, {_last_param_sql("cycleTime")}) AS declared,
           string_split({_last_param_sql("ring1")}, ',') AS ring
    FROM signal_programs),
cycles AS (
    SELECT *, {number("declared")} AS declared_s,
           coalesce(list_sum(if(controller = 'NEMA',
               [{_phase_seconds("max_dur")} + {_phase_seconds("yellow")} + {_phase_seconds("red")} FOR phase IN phases
                IF list_contains(ring, phase.name)],
               [{_phase_seconds("duration_s")} FOR phase IN phases])), 0) AS cycle_s
    FROM programs)
SELECT logic_id, declared_s, cycle_s, abs(declared_s - cycle_s) < 0.01 AS agrees,
       EXISTS (SELECT 1 FROM signal_schedules plan WHERE plan.code = cycles.code AND (
           start_program = cycles.program_id
           OR list_contains([switch.program_id FOR switch IN switches], cycles.program_id))) AS scheduled
FROM cycles"""

SIGNAL_GREEN_SPLITS = f"""
WITH phases AS (SELECT logic_id, unnest(phases) AS phase FROM signal_programs WHERE controller = 'actuated'),
links AS (SELECT logic_id, unnest(range(max(length(phase.state))))::INT AS link_idx FROM phases GROUP BY logic_id),
lights AS (
    SELECT logic_id, link_idx, phase.state[link_idx + 1] AS light, {_phase_seconds("duration_s")} AS length_s
    FROM links JOIN phases USING (logic_id))
SELECT logic_id, link_idx, sum(if(light IN ('G', 'g'), length_s, 0)) AS green_s,
       sum(if(light = 'y', length_s, 0)) AS yellow_s,
       CASE WHEN sum(length_s) > 0 THEN green_s / sum(length_s) END AS green_share
FROM lights GROUP BY logic_id, link_idx"""
