"""DuckDB batch queries over the full input that give the expected final state of incremental and streaming tables."""

from turnwise.plans.shared_sql import COUNTS, VEHICLES, floor_to_bin, geh, to_utc

INCREMENTAL_DAILY_VOLUME = f"""
WITH {COUNTS}
SELECT intersection_id, {to_utc("data_update_time")}::DATE AS utc_date, {VEHICLES} AS vehicles, count(*) AS n_rows,
       max(received_at) AS last_received_at
FROM timed GROUP BY ALL"""

STREAM_BIN_COUNTS = f"""
WITH {COUNTS}
SELECT intersection_id, entrance_direction, exit_direction, bin AS bin_start, {VEHICLES} AS vehicles, count(*) AS n_rows
FROM complete GROUP BY ALL"""

STREAM_DEDUPED_DAILY_TOTALS = f"""
WITH {COUNTS}
SELECT code, local_date, count(*) AS readings, {VEHICLES} AS vehicles
FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM turns) GROUP BY ALL"""

STREAM_ROLLING_HOUR = f"""
WITH {COUNTS}
SELECT intersection_id, to_timestamp(epoch(bin) - 900 * back) AS window_start, {VEHICLES} AS vehicles,
       count(*) AS n_rows
FROM timed, range(4) steps(back)
WHERE epoch_us(received_at) - epoch_us(data_update_time) <= 3600000000 GROUP BY ALL"""

STREAM_REPORTING_SESSIONS = f"""
WITH {COUNTS},
gaps AS (
    SELECT *, epoch_us(data_update_time) - lag(epoch_us(data_update_time)) OVER detector > 1800000000 AS starts_session
    FROM timed WINDOW detector AS (PARTITION BY intersection_id ORDER BY data_update_time)),
numbered AS (
    SELECT *, count(*) FILTER (starts_session) OVER (PARTITION BY intersection_id ORDER BY data_update_time) AS spell
    FROM gaps)
SELECT intersection_id, min(data_update_time) AS first_time, max(data_update_time) AS last_time, count(*) AS n_rows,
       {VEHICLES} AS vehicles
FROM numbered GROUP BY intersection_id, spell"""

STREAM_PROFILE_ALERTS = f"""
WITH {COUNTS},
hours AS (
    SELECT intersection_id, {floor_to_bin("data_update_time", 3600)} AS hour_start, hour(wall) AS local_hour,
           isodow(wall) > 5 AS weekend, local_date >= '2024-11-04' AS live, {VEHICLES} AS vehicles
    FROM timed GROUP BY ALL),
history AS (
    SELECT intersection_id, local_hour, weekend, avg(vehicles) AS expected
    FROM hours WHERE NOT live GROUP BY ALL)
SELECT intersection_id, hour_start, vehicles, expected, {geh("vehicles", "expected")} AS geh
FROM hours JOIN history USING (intersection_id, local_hour, weekend) WHERE live AND geh >= 5"""

STREAM_DETECTOR_STATUS = f"""
WITH {COUNTS}
SELECT intersection_id, count(*) AS n_rows,
       count(*) FILTER (epoch_us(received_at) - epoch_us(data_update_time) > 3600000000) AS late_rows,
       max(data_update_time) AS last_report, max(received_at) AS last_received_at,
       ((SELECT floor(epoch(max(received_at))) FROM timed) - floor(epoch(max(received_at))))::BIGINT AS silent_s
FROM timed GROUP BY intersection_id"""
