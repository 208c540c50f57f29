"""DuckDB reference queries for the expected contents of the exported demand files."""

from turnwise.plans.shared_sql import network, join_with_spaces

_RATE = "printf('%.4f', n / 900)"
_BOUNDS = "begin_s || '.00' AS flow_begin, (begin_s + 900) || '.00' AS flow_end"


def _demand_ctes(traveller: str) -> str:
    return f"""{network()},
numbered AS (
    SELECT corridor_id, begin_s, {join_with_spaces("path")} AS edges, depart_s::VARCHAR::DECIMAL(38, 2)::VARCHAR AS depart,
           row_number() OVER (PARTITION BY corridor_id ORDER BY depart_s, trip_id) - 1 AS position,
           row_number() OVER (PARTITION BY corridor_id, begin_s ORDER BY depart_s, trip_id) - 1 AS k,
           dense_rank() OVER (PARTITION BY corridor_id ORDER BY path) - 1 AS idx
    FROM trips WHERE traveller = '{traveller}'),
used AS (SELECT corridor_id, begin_s, idx, edges, count(*) AS n FROM numbered GROUP BY ALL)"""


WRITE_VEHICLES_XML = f"""
WITH {_demand_ctes("vehicle")}
SELECT corridor_id, position, 'v' || begin_s || '_' || k AS vehicle_id, depart, 'best' AS depart_lane, edges
FROM numbered"""

WRITE_PERSONS_XML = f"""
WITH {_demand_ctes("person")} SELECT corridor_id, position, begin_s || '_' || k AS person_id, depart, edges FROM numbered"""

WRITE_NAMED_ROUTES_XML = f"""
WITH {_demand_ctes("vehicle")},
written AS (
    SELECT corridor_id, begin_s, 'route' AS element, idx AS place, edges, NULL AS route_ref, NULL AS depart FROM used
    UNION ALL SELECT corridor_id, begin_s, 'vehicle', k, NULL, begin_s || '_' || idx, depart FROM numbered)
SELECT corridor_id, row_number() OVER (PARTITION BY corridor_id ORDER BY begin_s, element, place) - 1 AS position,
       element, begin_s || '_' || place AS xml_id, edges, route_ref, depart
FROM written"""

WRITE_ROUTE_DISTRIBUTION_XML = f"""
WITH {_demand_ctes("vehicle")}
SELECT corridor_id, begin_s || '_mix' AS distribution_id,
       (row_number() OVER (PARTITION BY corridor_id, begin_s ORDER BY idx) - 1)::INT AS position,
       begin_s || '_' || idx AS route_id, edges, n AS probability
FROM used"""

WRITE_PERSON_FLOWS_XML = f"""
WITH {_demand_ctes("person")}
SELECT corridor_id, row_number() OVER (PARTITION BY corridor_id ORDER BY begin_s, idx) - 1 AS position,
       begin_s || '_' || idx AS flow_id, {_BOUNDS}, 'exp(' || {_RATE} || ')' AS period, edges
FROM used"""

WRITE_DISTRIBUTION_FLOWS_XML = f"""
WITH {_demand_ctes("vehicle")},
flows AS (SELECT corridor_id, begin_s, count(*) AS n, count(DISTINCT idx)::INT AS n_routes FROM numbered GROUP BY ALL)
SELECT corridor_id, begin_s || '_mix' AS flow_id, flow_id AS route_ref, {_BOUNDS},
       if(n / 900 > 1.00004, 'number', 'probability') AS attribute,
       if(n / 900 > 1.00004, n::VARCHAR, {_RATE}) AS amount, n_routes
FROM flows"""
