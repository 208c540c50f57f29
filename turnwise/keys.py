"""Key columns and the kinds of count location."""

MOVEMENT_KEY = ["intersection_id", "entrance_direction", "exit_direction"]
INTERSECTION_BIN_KEY = ["intersection_id", "bin_start"]
ROUTE_KEY = ["corridor_id", "edges"]
LOCATION_KEY = ["corridor_id", "kind", "loc"]
INTERVAL_KEY = ["corridor_id", "interval_idx"]
TARGET_KEY = [*INTERVAL_KEY, "kind", "loc"]
VOLUME_KEY = [*INTERVAL_KEY, "edges"]

# The same keys, reordered so that sorting keeps the intervals of each location or route contiguous.
TARGET_BY_LOCATION_KEY = [*LOCATION_KEY, "interval_idx"]
VOLUME_BY_ROUTE_KEY = [*ROUTE_KEY, "interval_idx"]

PATH_KINDS = ("turn", "ratio", "edge")
ENDPOINT_KINDS = ("depart", "arrival", "od")
OD_KINDS = ("od", "zone_od")
COUNT_KINDS = ("turn", "edge", "depart", "arrival", "od", "zone_od")
ALL_KINDS = (*COUNT_KINDS, "ratio")

# Name of the pseudo-location that holds an interval's total. Every route passes it.
TOTAL = "total"

# Name of the limit that sets how many trips to draw for one part of a split interval.
DRAWS = "draws"
