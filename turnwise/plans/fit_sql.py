"""DuckDB reference queries for the input demand's fit metrics."""

from turnwise.keys import COUNT_KINDS
from turnwise.plans.shared_sql import TARGETS, geh, network, passes, join_with_spaces

_LOADS = f"""{passes("vehicles")},
loads AS (
    SELECT corridor_id, begin_s, kind, loc, count(*) AS n
    FROM vehicles JOIN passes USING (corridor_id, path) GROUP BY ALL)"""

_COUNT_FIT = f"""{network(COUNT_KINDS)}, {TARGETS}, {_LOADS},
scored AS (
    SELECT targets.*, coalesce(n, 0) AS assigned, target - assigned AS deficit,
           {geh("4 * target", "4 * assigned")} AS geh
    FROM targets LEFT JOIN loads USING (corridor_id, begin_s, kind, loc)),
driven AS (
    SELECT corridor_id, begin_s, count(*) AS n_trips, count(DISTINCT path) AS n_routes
    FROM vehicles GROUP BY ALL),
fitted AS (
    SELECT corridor_id, begin_s, coalesce(n_trips, 0) AS trips, coalesce(n_routes, 0) AS routes,
           count(target) AS locations,
           coalesce(sum(target), 0)::BIGINT AS measured, coalesce(sum(assigned), 0)::BIGINT AS achieved,
           sum(if(deficit > 0, deficit, 0))::BIGINT AS underflow, sum(if(deficit < 0, deficit, 0))::BIGINT AS overflow,
           100 * sum(assigned) / nullif(sum(target), 0) AS achieved_pct,
           coalesce(100 * count(*) FILTER (geh < 5) / nullif(count(target), 0), 100) AS geh_ok_pct
    FROM scored FULL JOIN driven USING (corridor_id, begin_s) GROUP BY ALL)"""

_SHARE_FIT = f"""{network(["ratio"])}, {_LOADS},
turning AS (
    SELECT corridor_id, begin_s, loc, ratio, coalesce(n, 0) AS assigned,
           sum(coalesce(n, 0)) OVER (PARTITION BY corridor_id, begin_s, loc[1])::BIGINT AS from_total
    FROM (SELECT corridor_id, loc, sum(measured) AS ratio FROM usable GROUP BY ALL)
    JOIN (SELECT DISTINCT corridor_id, begin_s FROM vehicles) USING (corridor_id)
    LEFT JOIN loads USING (corridor_id, begin_s, loc)),
shares AS (SELECT *, if(from_total = 0, 0, assigned / from_total) AS share FROM turning)"""

WRITE_MISMATCH_XML = (
    f"WITH {_COUNT_FIT} SELECT * REPLACE ({join_with_spaces('loc')} AS loc) FROM scored"
)

INTERVAL_FIT = f"WITH {_COUNT_FIT} SELECT * FROM fitted"

INTERVAL_MISMATCH_STATISTICS = f"""
WITH {_COUNT_FIT},
valued AS (
    SELECT *, 'geh' AS metric, geh AS value FROM scored
    UNION ALL SELECT *, if(deficit > 0, 'underflow', 'overflow'), deficit FROM scored WHERE deficit <> 0)
SELECT corridor_id, begin_s, metric, count(*) AS locations, min(value) AS lowest, max(value) AS highest,
       avg(value) AS mean, median(value) AS median, first(kind ORDER BY value, kind, loc) AS lowest_kind,
       first({join_with_spaces("loc")} ORDER BY value, kind, loc) AS lowest_loc,
       first(kind ORDER BY value DESC, kind, loc) AS highest_kind,
       first({join_with_spaces("loc")} ORDER BY value DESC, kind, loc) AS highest_loc
FROM valued GROUP BY ALL"""

INTERVAL_TRIP_HISTOGRAMS = f"""
WITH {network()}, {TARGETS}, {passes("vehicles")},
sized AS (
    SELECT trip_id, corridor_id, begin_s, len(path) AS edges,
           count(*) FILTER (kind = 'ratio' OR target IS NOT NULL) AS locations
    FROM vehicles LEFT JOIN passes USING (corridor_id, path) LEFT JOIN targets USING (corridor_id, begin_s, kind, loc)
    GROUP BY ALL)
SELECT corridor_id, begin_s, metric, size::INT AS size, count(*) AS frequency
FROM sized UNPIVOT (size FOR metric IN (edges, locations)) GROUP BY ALL"""

RUN_SUMMARY = f"""
WITH {_COUNT_FIT}
SELECT corridor_id, metric, count(*) AS intervals, min(value) AS lowest, max(value) AS highest, avg(value) AS mean,
       median(value) AS median, first(begin_s ORDER BY value, begin_s) AS lowest_at_s,
       first(begin_s ORDER BY value DESC, begin_s) AS highest_at_s
FROM fitted UNPIVOT (value FOR metric IN (measured, trips, underflow, overflow, geh_ok_pct))
WHERE locations > 0 GROUP BY ALL"""

LOCATION_FIT_SUMMARY = f"""
WITH {_COUNT_FIT}
SELECT corridor_id, kind, {join_with_spaces("loc")} AS loc, count(*) AS intervals,
       sum(target)::BIGINT AS measured, sum(assigned)::BIGINT AS achieved,
       sum(if(deficit > 0, deficit, 0))::BIGINT AS underflow, sum(if(deficit < 0, deficit, 0))::BIGINT AS overflow,
       count(*) FILTER (geh >= 5) AS failing, max(geh) AS worst_geh,
       first(begin_s ORDER BY geh DESC, begin_s) AS worst_at_s
FROM scored GROUP BY ALL"""

TURN_SHARE_FIT = (
    f"WITH {_SHARE_FIT} SELECT * REPLACE ({join_with_spaces('loc')} AS loc) FROM shares"
)

RATIO_FIT = f"""
WITH {_SHARE_FIT}
SELECT corridor_id, begin_s, count(*) AS locations, sum(assigned)::BIGINT AS vehicles,
       100 * avg(abs(share - ratio)) AS error_pct
FROM shares GROUP BY ALL"""

DEMAND_ZONE_MATRIX = f"""
WITH {network()}
SELECT vehicles.corridor_id, (floor(depart_s / 3600) * 3600)::BIGINT AS begin_s, origin.zone_id AS from_zone,
       destination.zone_id AS to_zone, count(*) AS trips
FROM vehicles
LEFT JOIN zones origin ON origin.corridor_id = vehicles.corridor_id AND list_contains(origin.sources, path[1])
LEFT JOIN zones destination
    ON destination.corridor_id = vehicles.corridor_id AND list_contains(destination.sinks, path[-1])
GROUP BY ALL"""

DEMAND_EDGE_COUNTS = f"""
WITH {network()}
SELECT corridor_id, (floor(depart_s / 3600) * 3600)::BIGINT AS begin_s, edge, count(*) AS entered,
       count(*) FILTER (edge = path[1]) AS departed, count(*) FILTER (edge = path[-1]) AS arrived
FROM (SELECT corridor_id, depart_s, path, unnest(list_distinct(path)) AS edge FROM vehicles)
GROUP BY ALL"""
