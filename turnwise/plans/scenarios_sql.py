"""DuckDB reference query for the turn count export."""

from turnwise.plans.shared_sql import COUNTS, VEHICLES, local

COUNTS_TO_TURN_XML = f"""
WITH {COUNTS},
summed AS (
    SELECT corridor_id, [intersection_id, entrance_direction, exit_direction] AS movement, from_edge, to_edge,
           epoch(bin)::BIGINT AS start_s, {VEHICLES} AS vehicles
    FROM turns WHERE wall BETWEEN '2024-10-28 00:00:00' AND '2024-11-03 23:59:59' GROUP BY ALL),
spans AS (
    SELECT corridor_id, movement, from_edge, to_edge,
           unnest(generate_series(min(start_s), max(start_s), 900)) AS start_s
    FROM summed GROUP BY corridor_id, movement, from_edge, to_edge),
filled AS (SELECT *, {local("to_timestamp(start_s)")} AS wall FROM spans NATURAL LEFT JOIN summed)
SELECT corridor_id, start_s - min(start_s) OVER (PARTITION BY corridor_id) AS begin_s,
       (row_number() OVER (PARTITION BY corridor_id, start_s ORDER BY movement) - 1)::INT AS position,
       begin_s + 900 AS end_s,
       strftime(wall, '%Y-%m-%d %H:%M:%S') || printf('%+03d00', (epoch(wall)::BIGINT - start_s) // 3600) AS interval_id,
       from_edge, to_edge, coalesce(vehicles, 0) AS vehicles
FROM filled"""
