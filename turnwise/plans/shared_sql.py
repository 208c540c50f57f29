"""Common table expressions shared by the DuckDB reference queries.

Each definition is implemented as literally as possible, ignoring scalability, so that it shares no
optimizations with the Spark code it validates.
"""

from collections.abc import Sequence

from turnwise.keys import ALL_KINDS


def local(timestamp: str) -> str:
    return f"timezone('America/Chicago', {timestamp})"


def to_utc(timestamp: str) -> str:
    return f"timezone('UTC', {timestamp})"


def floor_to_bin(timestamp: str, width_s: int = 900) -> str:
    return f"to_timestamp(floor(epoch({timestamp}) / {width_s}) * {width_s})"


def ids(text: str) -> str:
    return rf"regexp_extract_all(coalesce({text}, ''), '[^ \t\n\v\f\r]+')"


def join_with_spaces(id_list: str) -> str:
    return f"array_to_string({id_list}, ' ')"


def number(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN {text}::DOUBLE END"


def parse_clock_seconds(text: str) -> str:
    hours, minutes, seconds = (
        f"split_part({text}, ':', {part})::DOUBLE" for part in (1, 2, 3)
    )
    return rf"""CASE WHEN regexp_full_match({text}, '\d+:\d+:\d+(\.\d+)?')
                     THEN {hours} * 3600 + {minutes} * 60 + {seconds} ELSE {number(text)} END"""


def geh(measured: str, modelled: str) -> str:
    total = f"({measured} + {modelled})"
    return f"CASE WHEN {total} > 0 THEN sqrt(2 * ({measured} - {modelled}) ** 2 / {total}) ELSE 0 END"


VEHICLES = "coalesce(sum(vehicle_count), 0)::BIGINT"

COUNTS = f"""
timed AS (
    SELECT *, {local("data_update_time")} AS wall, {local("data_update_time")}::DATE AS local_date,
           {floor_to_bin("data_update_time")} AS bin
    FROM turn_counts WHERE intersection_id IS NOT NULL AND data_update_time IS NOT NULL),
complete AS (SELECT * FROM timed WHERE entrance_direction IS NOT NULL AND exit_direction IS NOT NULL),
turns AS (
    SELECT *, code || '-' || entrance_direction || '-in' AS from_edge,
           code || '-' || exit_direction || '-out' AS to_edge
    FROM complete JOIN intersections USING (intersection_id)),
bins AS (
    SELECT intersection_id, bin, local_date, (hour(wall) * 4 + minute(wall) // 15)::INT AS slot, {VEHICLES} AS vehicles
    FROM timed GROUP BY ALL)"""


def network(kinds: Sequence[str] = ALL_KINDS) -> str:
    """Build CTEs for `usable` observations of `kinds`, their `locations`, candidate `routes`, valid `trips` and `zones`."""
    return f"""
usable AS (
    SELECT * REPLACE ({ids("loc")} AS loc) FROM observations
    WHERE kind IN {list(kinds)} AND len({ids("loc")}) > 0 AND isfinite(measured)
      AND isfinite(begin_s) AND isfinite(end_s) AND end_s > begin_s),
locations AS (SELECT DISTINCT corridor_id, kind, loc FROM usable),
elements AS (SELECT *, {ids("edges")} AS path FROM candidate_routes WHERE len({ids("edges")}) > 0),
routes AS (SELECT DISTINCT corridor_id, path FROM elements),
trips AS (
    SELECT *, {ids("edges")} AS path, (floor(depart_s / 900) * 900)::BIGINT AS begin_s
    FROM input_trips WHERE isfinite(depart_s) AND len({ids("edges")}) > 0),
vehicles AS (SELECT * FROM trips WHERE traveller = 'vehicle'),
standing AS (
    SELECT * FROM zone_definitions own WHERE NOT EXISTS (
        SELECT 1 FROM zone_definitions later
        WHERE (later.corridor_id, later.zone_id) = (own.corridor_id, own.zone_id)
          AND later.definition_id > own.definition_id AND len({ids("later.edges")}) > 0)),
zones AS (
    SELECT corridor_id, zone_id, flatten(list(list_concat({ids("edges")}, sources))) AS sources,
           flatten(list(list_concat({ids("edges")}, sinks))) AS sinks
    FROM standing GROUP BY ALL)"""


def passes(paths_table: str = "routes") -> str:
    """Build CTEs that match each path in `paths_table` against every location in its corridor."""
    return f"""
described AS (
    SELECT locations.*, list_filter(loc, lambda id, place: place = 1 OR id <> loc[place - 1]) AS steps,
           origin.sources, destination.sinks
    FROM locations
    LEFT JOIN zones origin ON origin.corridor_id = locations.corridor_id AND origin.zone_id = loc[1]
    LEFT JOIN zones destination ON destination.corridor_id = locations.corridor_id AND destination.zone_id = loc[-1]),
passes AS (
    SELECT corridor_id, kind, loc, path
    FROM described JOIN (SELECT DISTINCT corridor_id, path FROM {paths_table}) USING (corridor_id)
    WHERE CASE kind
        WHEN 'depart' THEN path[1] = loc[1]
        WHEN 'arrival' THEN path[-1] = loc[-1]
        WHEN 'od' THEN path[1] = loc[1] AND path[-1] = loc[-1]
        WHEN 'zone_od' THEN list_contains(sources, path[1]) AND list_contains(sinks, path[-1])
        ELSE path[list_position(path, loc[1]):list_position(path, loc[1]) + len(steps) - 1] = steps END)"""


def share(begin: str, end: str) -> str:
    """Return SQL that prorates a `usable` row's count by its overlap with an interval, truncated to whole vehicles."""
    overlap = f"least(usable.end_s, {end}) - greatest(usable.begin_s, {begin})"
    return f"trunc(measured * (({overlap}) / (usable.end_s - usable.begin_s)))"


TARGETS = f"""
targets AS (
    SELECT corridor_id, step * 900 AS begin_s,
           kind, loc, sum({share("step * 900", "step * 900 + 900")})::BIGINT AS target
    FROM usable, range(floor(usable.begin_s / 900)::BIGINT, ceil(usable.end_s / 900)::BIGINT) steps(step)
    WHERE kind <> 'ratio' GROUP BY ALL)"""
