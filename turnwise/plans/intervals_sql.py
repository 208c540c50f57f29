"""DuckDB reference queries for interval grids, count targets and totals."""

from turnwise.plans.shared_sql import (
    parse_clock_seconds,
    network,
    share,
    join_with_spaces,
)

_GRID = f"""{network()},
extents AS (
    SELECT corridor_id, min(begin_s) AS earliest, max(end_s) AS latest, min(end_s - begin_s) AS shortest
    FROM observations WHERE isfinite(end_s - begin_s) AND end_s > begin_s GROUP BY ALL),
settings AS (
    SELECT corridor_id, total_count, if(begin_time IS NULL, earliest, {parse_clock_seconds("begin_time")}) AS b,
           if(end_time IS NULL, latest, {parse_clock_seconds("end_time")}) AS e,
           if(interval_length IS NULL, shortest, {parse_clock_seconds("interval_length")}) AS w
    FROM corridors LEFT JOIN extents USING (corridor_id)),
grid AS (
    SELECT corridor_id, total_count, interval_idx, b + interval_idx * w AS begin_s, b + (interval_idx + 1) * w AS end_s
    FROM (SELECT *, unnest(range(ceil((e - b) / w)::BIGINT + 1)) AS interval_idx FROM settings WHERE w > 0)
    WHERE b + interval_idx * w < e)"""

_OVERLAP = "(least(usable.end_s, grid.end_s) - greatest(usable.begin_s, grid.begin_s))"
_SHARE = share("grid.begin_s", "grid.end_s")

INTERVAL_GRID = f"WITH {_GRID} SELECT * EXCLUDE (total_count) FROM grid"

PRORATE_COUNTS = f"""
WITH {_GRID}
SELECT corridor_id, interval_idx, kind, {join_with_spaces("loc")} AS loc, sum({_SHARE})::BIGINT AS target, count(*) AS n_sources
FROM grid JOIN usable USING (corridor_id) WHERE kind <> 'ratio' AND {_OVERLAP} > 0 GROUP BY ALL"""

INTERVAL_TURN_RATIOS = f"""
WITH {_GRID}
SELECT corridor_id, interval_idx, {join_with_spaces("loc")} AS loc, sum(measured) AS ratio,
       sum(measured * {_OVERLAP}) FILTER ({_OVERLAP} > 0) / sum({_OVERLAP}) FILTER ({_OVERLAP} > 0) AS timely_ratio
FROM grid JOIN usable USING (corridor_id) WHERE kind = 'ratio' GROUP BY ALL"""

SPLIT_TOTAL_COUNT = f"""
WITH {_GRID},
sums AS (
    SELECT corridor_id, interval_idx, total_count,
           sum(CASE WHEN kind = 'ratio' THEN measured WHEN kind IS NOT NULL AND {_OVERLAP} > 0 THEN {_SHARE} ELSE 0 END)
               AS count_sum
    FROM grid LEFT JOIN usable USING (corridor_id) WHERE regexp_full_match(total_count, '[0-9]+') GROUP BY ALL),
quotients AS (
    SELECT *, total_count::DOUBLE * count_sum / nullif(sum(count_sum) OVER (PARTITION BY corridor_id), 0) AS quotient
    FROM sums)
SELECT corridor_id, interval_idx, count_sum, ceil(quotient - 1e-9)::BIGINT AS total FROM quotients"""

LISTED_INTERVAL_TOTALS = f"""
WITH {_GRID},
lists AS (
    SELECT *, regexp_full_match(total_count, '[0-9]+(,[0-9]+)+')
              AND len(string_split(total_count, ',')) = count(*) OVER (PARTITION BY corridor_id) AS accepted
    FROM grid WHERE contains(total_count, ','))
SELECT corridor_id, interval_idx, begin_s, accepted,
       CASE WHEN accepted THEN string_split(total_count, ',')[interval_idx + 1]::BIGINT END AS total
FROM lists"""

DEPARTURES_PER_INTERVAL = f"""
WITH {_GRID},
marked AS (SELECT *, max(end_s) OVER (PARTITION BY corridor_id) AS last_end_s FROM grid),
inside AS (
    SELECT corridor_id, interval_idx, trip_id, traveller FROM marked JOIN input_trips USING (corridor_id)
    WHERE depart_s >= begin_s AND (depart_s < end_s OR (depart_s = end_s AND end_s = last_end_s))),
outside AS (SELECT corridor_id, count(*) AS n FROM input_trips ANTI JOIN inside USING (trip_id) GROUP BY ALL)
SELECT corridor_id, interval_idx, count(*) FILTER (traveller = 'vehicle') AS vehicles,
       count(*) FILTER (traveller = 'person') AS persons, coalesce(any_value(n), 0) AS excluded
FROM grid LEFT JOIN inside USING (corridor_id, interval_idx) LEFT JOIN outside USING (corridor_id) GROUP BY ALL"""
