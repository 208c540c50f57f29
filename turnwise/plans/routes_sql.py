"""DuckDB reference queries for routes."""

from turnwise.keys import COUNT_KINDS, ENDPOINT_KINDS, PATH_KINDS
from turnwise.plans.shared_sql import TARGETS, network, passes, join_with_spaces

_LOC = f"{join_with_spaces('loc')} AS loc"
_EDGES = f"{join_with_spaces('path')} AS edges"

DEDUPE_ROUTES = f"""
WITH {network()}
SELECT corridor_id, row_number() OVER (PARTITION BY corridor_id ORDER BY path) - 1 AS route_idx, {_EDGES},
       arg_max(route_id, element_id) AS route_id,
       sum(if(isfinite(probability), greatest(probability, 0), 1)) AS weight,
       count(*) AS occurrences, count(*) FILTER (len(stops) > 0) AS stop_lists
FROM elements GROUP BY corridor_id, path"""

MATCH_ROUTES_PATH = f"""
WITH {network(PATH_KINDS)}, {passes()}
SELECT corridor_id, kind, {_LOC}, {_EDGES}, list_position(path, passes.loc[1]) - 1 AS position FROM passes"""

MATCH_ROUTES_GAP = f"""
WITH RECURSIVE {network(("turn", "ratio"))},
walks AS (
    SELECT corridor_id, kind, loc, path, 1 AS found, list_position(path, loc[1]) AS place, 0 AS gap
    FROM locations JOIN routes USING (corridor_id) WHERE list_contains(path, loc[1])
    UNION ALL
    SELECT corridor_id, kind, loc, path, found + 1, place + move, greatest(gap, move - 1)
    FROM (SELECT *, list_position(path[place:], loc[found + 1]) - 1 AS move FROM walks WHERE found < len(loc))
    WHERE move - 1 <= 2)
SELECT corridor_id, kind, {_LOC}, {_EDGES}, gap FROM walks WHERE found = len(walks.loc)"""

MATCH_ROUTES_ENDPOINTS = f"""
WITH {network(ENDPOINT_KINDS)}, {passes()} SELECT corridor_id, kind, {_LOC}, {_EDGES} FROM passes"""

MATCH_ROUTES_ZONES = f"""
WITH {network(["zone_od"])}, {passes()} SELECT corridor_id, {_LOC}, {_EDGES} FROM passes"""

UNCOVERED_LOCATIONS = f"""
WITH {network()}, {passes()}
SELECT corridor_id, kind, {_LOC}, sum(if(kind = 'ratio', measured, trunc(measured))) AS total
FROM usable ANTI JOIN passes USING (corridor_id, kind, loc) GROUP BY ALL HAVING total > 0"""

ROUTE_ELIGIBILITY = f"""
WITH {network(COUNT_KINDS)}, {passes()}, {TARGETS},
met AS (SELECT * FROM passes JOIN targets USING (corridor_id, kind, loc))
SELECT corridor_id, begin_s, {_EDGES}, count(target) AS n_locations, min(target) AS capacity,
       CASE WHEN n_locations < 1 THEN 'uncounted' WHEN capacity <= 0 THEN 'blocked'
            WHEN corridor_id IN (SELECT corridor_id FROM locations WHERE kind IN ('od', 'zone_od'))
                 AND NOT bool_or(kind IN ('od', 'zone_od')) THEN 'no_od'
            ELSE 'open' END AS status
FROM (SELECT DISTINCT corridor_id, begin_s FROM targets) JOIN routes USING (corridor_id)
LEFT JOIN met USING (corridor_id, begin_s, path) GROUP BY corridor_id, begin_s, path"""

OPEN_LOCATIONS = f"""
WITH {network(COUNT_KINDS)}, {passes()}, {TARGETS},
blocked AS (
    SELECT DISTINCT corridor_id, begin_s, path, true AS is_blocked
    FROM passes JOIN targets USING (corridor_id, kind, loc) WHERE target <= 0)
SELECT corridor_id, begin_s, kind, {_LOC}, target, count(path) AS n_routes, count(path) - count(is_blocked) AS n_open,
       count(path) > count(is_blocked) AS is_open
FROM targets LEFT JOIN passes USING (corridor_id, kind, loc) LEFT JOIN blocked USING (corridor_id, begin_s, path)
GROUP BY ALL"""

ROUTE_HISTOGRAMS = f"""
WITH {network()},
members AS (
    SELECT corridor_id, path, 'routes' AS population FROM routes
    UNION ALL SELECT corridor_id, path, 'trips' FROM trips),
{passes("members")},
sized AS (
    SELECT corridor_id, population, len(path) AS edges, coalesce(n, 0) AS locations
    FROM members LEFT JOIN (SELECT corridor_id, path, count(*) AS n FROM passes GROUP BY ALL) USING (corridor_id, path))
SELECT corridor_id, population, metric, size::INT AS size, count(*) AS frequency
FROM sized UNPIVOT (size FOR metric IN (edges, locations)) GROUP BY ALL"""

ROUTE_INVENTORY = f"""
WITH {network()}, {passes()}
SELECT corridor_id, count(*) AS elements, count(*) FILTER (isfinite(probability)) AS weighted,
       count(DISTINCT path) AS routes, count(DISTINCT path) FILTER (counted IS NULL) AS uncounted
FROM elements LEFT JOIN (SELECT DISTINCT corridor_id, path, true AS counted FROM passes) USING (corridor_id, path)
GROUP BY ALL"""
