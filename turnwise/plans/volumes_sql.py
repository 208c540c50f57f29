"""DuckDB SQL for the volume reports and feed data quality checks."""

from turnwise.plans.shared_sql import COUNTS, VEHICLES, floor_to_bin, ids, to_utc

_LEGS = ("N", "E", "S", "W")

DAILY_VOLUME_REPORT = f"""
WITH {COUNTS}
SELECT name, {to_utc("data_update_time")}::DATE AS utc_date, {VEHICLES} AS vehicles
FROM timed JOIN intersections USING (intersection_id)
WHERE name IS NOT NULL AND utc_date BETWEEN '2024-03-10' AND '2024-11-09' GROUP BY ALL"""

TIME_OF_DAY_REPORT = f"""
WITH {COUNTS},
reports AS (
    SELECT data_update_time, wall, local_date, day_type, {VEHICLES} AS total
    FROM timed JOIN intersections USING (intersection_id) JOIN day_types USING (local_date)
    WHERE code = 'J101' GROUP BY ALL)
SELECT local_date, epoch_us(wall) - epoch_us(local_date) AS time_us, hour(wall) + minute(wall) / 60 AS hour_of_day,
       local_date || ' (' || day_type || ')' AS label, avg(total) AS vehicles
FROM reports GROUP BY ALL"""

INSTANT_VOLUMES = f"""
WITH {COUNTS}
SELECT intersection_id, data_update_time, local_date, hour(wall) + minute(wall) / 60 AS hour_of_day,
       (epoch(wall) - epoch(data_update_time))::INT AS utc_offset_s, {VEHICLES} AS vehicles
FROM timed GROUP BY ALL"""

DAY_TYPE_PROFILES = f"""
WITH {COUNTS}
SELECT intersection_id, day_type, slot, count(*) AS n_bins, avg(vehicles) AS mean_volume,
       stddev_samp(vehicles) AS stddev_volume
FROM bins JOIN day_types USING (local_date) GROUP BY ALL"""

PEAK_HOUR_VOLUMES = f"""
WITH {COUNTS},
hours AS (
    SELECT intersection_id, local_date, if(slot < 48, 'AM', 'PM') AS half, bin,
           sum(vehicles) OVER ahead AS total, max(vehicles) OVER ahead AS busiest
    FROM bins
    WINDOW ahead AS (PARTITION BY intersection_id ORDER BY epoch(bin) RANGE BETWEEN CURRENT ROW AND 2700 FOLLOWING))
SELECT intersection_id, local_date, half, bin AS peak_start, total::BIGINT AS vehicles,
       CASE WHEN busiest > 0 THEN total / (4 * busiest) END AS peak_factor
FROM hours QUALIFY row_number() OVER (PARTITION BY intersection_id, local_date, half ORDER BY total DESC, bin) = 1"""

VOLUME_ROLLUP = f"""
WITH {COUNTS},
moves AS (
    SELECT date_trunc('week', local_date)::DATE AS week_start, corridor_id, code, entrance_direction AS entrance,
           entrance_direction || exit_direction AS move, coalesce(vehicle_count, 0) AS n
    FROM turns WHERE entrance_direction IN {_LEGS} AND exit_direction IN {_LEGS})
SELECT week_start,
       CASE grouping(corridor_id, code, entrance)
           WHEN 0 THEN 'approach' WHEN 1 THEN 'intersection' WHEN 3 THEN 'corridor' ELSE 'network' END AS grain,
       corridor_id, code, entrance,
       sum(if(move IN ('NE', 'ES', 'SW', 'WN'), n, 0))::BIGINT AS left_turns,
       sum(if(move IN ('NS', 'EW', 'SN', 'WE'), n, 0))::BIGINT AS through,
       sum(if(move IN ('NW', 'EN', 'SE', 'WS'), n, 0))::BIGINT AS right_turns,
       sum(if(move IN ('NN', 'EE', 'SS', 'WW'), n, 0))::BIGINT AS u_turns,
       sum(n)::BIGINT AS vehicles
FROM moves GROUP BY week_start, ROLLUP (corridor_id, code, entrance)"""

WEEKLY_VOLUME_TREND = f"""
WITH {COUNTS},
days AS (SELECT intersection_id, local_date, {VEHICLES} AS vehicles FROM timed GROUP BY ALL)
SELECT today.intersection_id, today.local_date, today.vehicles, count(*)::INT AS days_7, avg(recent.vehicles) AS mean_7,
       100 * (today.vehicles - earlier.vehicles) / nullif(earlier.vehicles, 0) AS change_pct
FROM days today
JOIN days recent ON recent.intersection_id = today.intersection_id
                AND today.local_date - recent.local_date BETWEEN 0 AND 6
LEFT JOIN days earlier ON earlier.intersection_id = today.intersection_id AND earlier.local_date = today.local_date - 7
GROUP BY ALL"""

REPRESENTATIVE_DAY = f"""
WITH {COUNTS},
counted AS (
    SELECT corridor_id, day_type, local_date, intersection_id, hour(wall) AS local_hour, {VEHICLES} AS vehicles
    FROM timed JOIN intersections USING (intersection_id) JOIN day_types USING (local_date) GROUP BY ALL),
cells AS (
    SELECT corridor_id, day_type, local_date, coalesce(vehicles, 0) AS value,
           sum(vehicles) OVER cell AS total, count(*) OVER cell AS n_days
    FROM (SELECT DISTINCT corridor_id, day_type, local_date FROM counted)
    JOIN (SELECT DISTINCT corridor_id, day_type, intersection_id, local_hour FROM counted) USING (corridor_id, day_type)
    LEFT JOIN counted USING (corridor_id, day_type, local_date, intersection_id, local_hour)
    WINDOW cell AS (PARTITION BY corridor_id, day_type, intersection_id, local_hour))
SELECT corridor_id, day_type, local_date, sum(abs(value * n_days - total)) / n_days AS distance,
       row_number() OVER (PARTITION BY corridor_id, day_type ORDER BY distance, local_date)::INT AS closeness_rank
FROM cells GROUP BY corridor_id, day_type, local_date, n_days"""

TURN_RATIOS_FROM_COUNTS = f"""
WITH {COUNTS},
hourly AS (
    SELECT corridor_id, from_edge, to_edge, hour(wall)::INT AS local_hour, {VEHICLES} AS vehicles
    FROM turns GROUP BY ALL),
approaches AS (SELECT from_edge, local_hour, sum(vehicles) AS total FROM hourly GROUP BY ALL)
SELECT hourly.*, CASE WHEN total > 0 THEN vehicles / total END AS ratio
FROM hourly JOIN approaches USING (from_edge, local_hour)"""

EDGE_COUNTS_FROM_TURNS = f"""
WITH {COUNTS}
SELECT corridor_id, edge, {floor_to_bin("data_update_time", 3600)} AS hour_start, {VEHICLES} AS entered
FROM (SELECT *, from_edge AS edge FROM turns UNION ALL SELECT *, to_edge FROM turns) GROUP BY ALL"""

COUNT_COVERAGE = f"""
SELECT intersection_id, code, name, count(received_at) AS n_rows, min(utc_date) AS first_date,
       max(utc_date) AS last_date,
       count(DISTINCT utc_date) AS n_dates,
       count(DISTINCT (entrance_direction, exit_direction)) FILTER (entrance_direction || exit_direction IS NOT NULL)
           AS n_movements,
       {VEHICLES} AS vehicles
FROM (SELECT *, {to_utc("data_update_time")}::DATE AS utc_date FROM turn_counts WHERE intersection_id IS NOT NULL)
FULL JOIN intersections USING (intersection_id) GROUP BY ALL"""

FEED_QUALITY_AUDIT = f"""
SELECT intersection_id, {to_utc("received_at")}::DATE AS received_date, code IS NOT NULL AS listed, count(*) AS n_rows,
       count(*) FILTER (intersection_id || entrance_direction || exit_direction IS NULL OR data_update_time IS NULL)
           AS incomplete,
       count(*) FILTER (vehicle_count IS NULL) AS no_count,
       count(*) FILTER (vehicle_count < 0) AS negative,
       count(*) FILTER (entrance_direction NOT IN {_LEGS} OR exit_direction NOT IN {_LEGS}) AS odd_direction,
       count(*) FILTER (epoch_us(received_at) - epoch_us(data_update_time) > 3600000000) AS late,
       count(*) - count(DISTINCT (data_update_time, entrance_direction, exit_direction, vehicle_count)) AS repeats
FROM turn_counts LEFT JOIN intersections USING (intersection_id) GROUP BY ALL"""

DETECTOR_OUTAGES = f"""
WITH {COUNTS},
steps AS (SELECT *, lag(epoch(bin)) OVER (PARTITION BY intersection_id ORDER BY bin) + 900 AS silent_from FROM bins)
SELECT intersection_id, to_timestamp(silent_from) AS gap_start, bin AS gap_end,
       ((epoch(bin) - silent_from) / 900)::BIGINT AS silent_bins
FROM steps WHERE silent_bins >= 4"""

LINK_FLOW_BALANCE = f"""
WITH {COUNTS},
counted AS (
    SELECT corridor_id, code, side, code || '-' || leg || '-' || side AS edge
    FROM intersections, unnest(['N', 'E', 'S', 'W']) legs(leg), unnest(['in', 'out']) sides(side)),
steps AS (
    SELECT corridor_id, element_id, unnest({ids("edges")}) AS edge, generate_subscripts({ids("edges")}, 1) AS place
    FROM candidate_routes),
visits AS (
    SELECT *, rank() OVER (PARTITION BY element_id ORDER BY place) AS turn
    FROM steps JOIN counted USING (corridor_id, edge)),
links AS (
    SELECT DISTINCT here.corridor_id, here.edge AS from_edge, there.edge AS to_edge
    FROM visits here JOIN visits there ON there.element_id = here.element_id AND there.turn = here.turn + 1
    WHERE here.side = 'out' AND there.side = 'in' AND here.code <> there.code)
SELECT corridor_id, from_edge, to_edge, local_date, sent, arrived,
       CASE WHEN greatest(sent, arrived) > 0 THEN (arrived - sent) / greatest(sent, arrived) END AS imbalance
FROM links
JOIN (SELECT to_edge AS from_edge, local_date, {VEHICLES} AS sent FROM turns GROUP BY ALL) USING (from_edge)
JOIN (SELECT from_edge AS to_edge, local_date, {VEHICLES} AS arrived FROM turns GROUP BY ALL)
    USING (to_edge, local_date)"""

VOLUME_ANOMALIES = f"""
WITH {COUNTS},
labelled AS (SELECT * FROM bins JOIN day_types USING (local_date)),
peers AS (
    SELECT intersection_id, day_type, slot, median(vehicles::DOUBLE) AS usual, mad(vehicles::DOUBLE) AS spread
    FROM labelled GROUP BY ALL HAVING count(*) >= 5)
SELECT intersection_id, bin AS bin_start, day_type, vehicles, usual, spread
FROM labelled JOIN peers USING (intersection_id, day_type, slot)
WHERE abs(vehicles - usual) > 6 * greatest(spread, 1)"""

EXPAND_SHORT_COUNTS = f"""
WITH {COUNTS},
cells AS (SELECT intersection_id, local_date, isodow(local_date) AS day, hour(wall) AS clock, {VEHICLES} AS volume
          FROM timed GROUP BY ALL),
whole AS (SELECT intersection_id, local_date, sum(volume) AS total FROM cells GROUP BY ALL HAVING count(*) = 24),
means AS (SELECT intersection_id, count(*) AS n, avg(total) AS daily FROM whole GROUP BY ALL),
factors AS (
    SELECT day, clock, sum(volume) / sum(daily) AS factor
    FROM cells JOIN whole USING (intersection_id, local_date) JOIN means USING (intersection_id)
    GROUP BY ALL HAVING sum(daily) > 0)
SELECT intersection_id, count(*) AS hours, sum(volume)::BIGINT AS vehicles, coalesce(n, 0) AS full_days,
       daily AS measured_daily,
       if(sum(factor) > 0, sum(volume) FILTER (factor IS NOT NULL) / sum(factor), NULL) AS estimated_daily
FROM cells LEFT JOIN factors USING (day, clock) LEFT JOIN means USING (intersection_id) GROUP BY ALL"""
