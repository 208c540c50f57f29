"""Match routes to the counting locations they pass.

Distinct routes are matched to distinct locations once, regardless of the number of intervals. Each
route generates a few candidate id pairs, such as its turns and its endpoints, and each location has
one lookup pair to match against them.

A corridor's lookup pairs are collected into one index, which its routes probe within their partition.
Each route is therefore shuffled once, and its candidates and matches are never shuffled. Large route
sets are sharded, with the index replicated to each shard. A corridor whose index would be too large
falls back to an equi-join, which yields very few false positives, even on an edge that most routes share.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwise.functions.text import is_in_sql
from turnwise.keys import ALL_KINDS, ENDPOINT_KINDS, LOCATION_KEY, PATH_KINDS, ROUTE_KEY
from turnwise.operators.ranges import join_by_ranges
from turnwise.operators.sieve import split_by_bloom_filter
from turnwise.operators.sizing import dispatch_by_group_size, find_oversized_groups
from turnwise.operators.zones import with_endpoints, with_zones
from turnwise.session import materialize_all, get_target_partition_count

_PAIR_KEYS = ["family", "from_id", "to_id"]
_SHARD_KEYS = ["corridor_id", "share"]

# Compact hash of a pair, used as the index lookup key.
_PAIR_HASH = "hash(family, from_id, to_id)"

# Row-equivalent weights of a route and an index entry, used to estimate a corridor's size.
_ROWS_PER_ROUTE = 20
_ROWS_PER_ENTRY = 500


def _build_path_candidates(routes: DataFrame, max_gap: int) -> DataFrame:
    """Pair each edge, at the `position` of its first occurrence, with itself and the next `max_gap + 1` edges.

    The outer explode and null-safe comparison stop Spark inferring a filter on the routes, so all candidates reuse one shuffle.
    """
    return (
        routes.selectExpr("*", "split(edges, ' ') AS path")
        .selectExpr("*", "posexplode_outer(path) AS (position, from_id)")
        .filter("array_position(path, from_id) <=> position + 1")
        .selectExpr(
            *routes.columns,
            "position",
            "from_id",
            f"slice(path, position + 1, {max_gap + 2}) AS reach",
        )
        .selectExpr("*", "posexplode(reach) AS (step, to_id)")
        .filter("array_position(reach, to_id) = step + 1")
        .selectExpr(
            *routes.columns,
            "'path' AS family",
            "from_id",
            "to_id",
            "position",
            "greatest(step - 1, 0) AS gap",
        )
    )


def _build_endpoint_candidates(routes: DataFrame) -> DataFrame:
    pairs_sql = "stack(3, 'depart', origin, '', 'arrival', '', destination, 'od', origin, destination)"
    return with_endpoints(routes).selectExpr(
        *routes.columns, f"{pairs_sql} AS (family, from_id, to_id)"
    )


def _build_candidates(
    routes: DataFrame, families: Sequence[Callable], zoned_routes: DataFrame | None
) -> list[DataFrame]:
    """Build the candidate pairs for each family, plus zone pairs if `zoned_routes` is provided."""
    candidate_dfs = [build_family(routes) for build_family in families]
    if zoned_routes is not None:
        pair_exprs = "'zone_od' AS family", "from_zone AS from_id", "to_zone AS to_id"
        candidate_dfs.append(zoned_routes.selectExpr(*routes.columns, *pair_exprs))
    return candidate_dfs


def _build_lookup_pairs(locations: DataFrame) -> DataFrame:
    """Build each location's lookup pair: the first two ids for a path, otherwise its endpoints."""
    family_sql = f"if({is_in_sql('kind', PATH_KINDS)}, 'path', kind) AS family"
    return locations.selectExpr("*", family_sql, "split(loc, ' ') AS ids").selectExpr(
        *locations.columns,
        "family",
        "if(family = 'arrival', '', ids[0]) AS from_id",
        """CASE family WHEN 'depart' THEN '' WHEN 'path' THEN coalesce(get(ids, 1), ids[0])
                       ELSE element_at(ids, -1) END AS to_id""",
        "family = 'path' AND size(ids) > 2 AS goes_on",
    )


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _match_by_index(
    families: Sequence[Callable],
    shares: int,
    routes: DataFrame,
    locations: DataFrame,
    zones: DataFrame | None = None,
) -> DataFrame:
    """Match routes within their partition, using a per-corridor index from pair hashes (`marks`) to lookup pairs."""

    def partition_by_shard(
        df: DataFrame, shard_sql: str = f"explode(sequence(0L, {shares - 1}))"
    ) -> DataFrame:
        """Repartition by shard. Aliasing the columns gives every family the same plan, so they reuse one shuffle."""
        df = df.selectExpr("*", f"{shard_sql} AS share").drop("route_no")
        renamed = df.toDF(*(f"_{column}" for column in df.columns))
        return renamed.repartition(
            get_target_partition_count(df), *(f"_{key}" for key in _SHARD_KEYS)
        ).toDF(*df.columns)

    routes = partition_by_shard(routes, f"route_no % {shares}")
    index = (
        _build_lookup_pairs(partition_by_shard(locations))
        .groupBy(*_SHARD_KEYS, F.expr(f"{_PAIR_HASH} AS mark"))
        .agg(
            F.expr(
                f"collect_list(struct(struct({', '.join(_PAIR_KEYS)}) AS pair, kind, loc, goes_on)) AS asked"
            )
        )
        .groupBy(*_SHARD_KEYS)
        .agg(F.expr("collect_list(struct(mark, asked)) AS entries"))
        .selectExpr(*_SHARD_KEYS, "entries.mark AS marks", "entries.asked AS asked")
    )
    indexed_routes, zoned_routes = (
        routes.join(index.hint("shuffle_hash"), _SHARD_KEYS),
        None,
    )
    if zones is not None:
        zone_members = (
            partition_by_shard(zones)
            .groupBy(*_SHARD_KEYS)
            .agg(F.expr("collect_list(struct(side, edge, zone_id)) AS members"))
        )
        zone_ids_sql = "filter(members, member -> member.edge = {} AND member.side = '{}').zone_id".format
        zoned_routes = (
            with_endpoints(routes.join(zone_members.hint("shuffle_hash"), _SHARD_KEYS))
            .withColumn("from_zones", F.expr(zone_ids_sql("origin", "source")))
            .withColumn("to_zones", F.expr(zone_ids_sql("destination", "sink")))
            .join(index.hint("shuffle_hash"), _SHARD_KEYS)
            .withColumn("from_zone", F.explode_outer("from_zones"))
            .withColumn("to_zone", F.explode_outer("to_zones"))
        )
    lookup_sql = f"inline(get(asked, int(array_position(marks, {_PAIR_HASH})) - 1))"
    hash_matches = [
        df.selectExpr("* EXCEPT (share, marks, asked)", lookup_sql)
        for df in _build_candidates(indexed_routes, families, zoned_routes)
    ]
    return (
        _union_all(hash_matches)
        .filter(" AND ".join(f"pair.{key} = {key}" for key in _PAIR_KEYS))
        .drop("pair")
    )


def _match_by_join(
    families: Sequence[Callable],
    routes: DataFrame,
    locations: DataFrame,
    zones: DataFrame | None = None,
) -> DataFrame:
    """Match routes with a shuffle join, where candidates carry a numeric route id instead of the route text.

    Most candidates match no location, so a Bloom filter drops them before the shuffle. It hashes corridor ids
    as strings because their type may differ between the two tables. Spark estimates exploded rows at the size
    of their source and would broadcast all candidates without the hint. Partitioning by route id range keeps
    matches for the same and adjacent routes together, so their text compresses well.
    """
    zoned_routes = None if zones is None else with_zones(with_endpoints(routes), zones)
    route_details = routes.drop("corridor_id")
    candidates = _union_all(_build_candidates(routes, families, zoned_routes)).drop(
        *route_details.drop("route_no").columns
    )
    lookup_pairs = _build_lookup_pairs(locations)
    probable_matches, _ = split_by_bloom_filter(
        candidates, lookup_pairs, ["string(corridor_id)", *_PAIR_KEYS]
    )
    matches = probable_matches.join(
        lookup_pairs.hint("shuffle_hash"), ["corridor_id", *_PAIR_KEYS]
    )
    return join_by_ranges(matches, route_details, ["route_no"]).drop("route_no")


def _match_candidates(
    families: Sequence[Callable],
    routes: DataFrame,
    locations: DataFrame,
    zones: DataFrame | None = None,
) -> DataFrame:
    """Return the candidates that match a location's lookup pair, along with their route columns.

    The generated route ids are nondeterministic, so they are materialized before use.
    """
    numbered = routes.withColumn("route_no", F.monotonically_increasing_id())
    materialized = [
        df
        for df in materialize_all(numbered, locations.select(*LOCATION_KEY), zones)
        if df is not None
    ]
    sizes = [
        df.selectExpr("corridor_id", f"{_ROWS_PER_ENTRY} AS rows", "true AS in_index")
        for df in materialized[1:]
    ]
    sizes.append(
        materialized[0].selectExpr(
            "corridor_id", f"{_ROWS_PER_ROUTE} AS rows", "false AS in_index"
        )
    )
    match_unsharded, match_sharded = (
        partial(_match_by_index, families, n_shards)
        for n_shards in (1, get_target_partition_count(routes))
    )
    if (
        oversized := find_oversized_groups(
            _union_all(sizes), ["corridor_id", "in_index"], "rows"
        )
    ) is None:
        return match_unsharded(*materialized)

    def match_oversized(*dfs: DataFrame) -> DataFrame:
        return dispatch_by_group_size(
            oversized.filter("in_index").drop("in_index"),
            dfs,
            match_sharded,
            partial(_match_by_join, families),
        )

    return dispatch_by_group_size(
        oversized.drop("in_index"), materialized, match_unsharded, match_oversized
    )


def _filter_long_path_matches(matches: DataFrame, max_gap: int) -> DataFrame:
    """For locations with more than two ids, keep only matches whose route also passes the remaining ids."""
    path_gap_sql = f"""aggregate(
        split(loc, ' '),
        named_struct('place', position + 1, 'gap', 0),
        (at, id) -> transform(
            array(nullif(int(array_position(slice(split(edges, ' '), at.place, {max_gap + 2}), id)), 0)),
            found -> named_struct('place', at.place + found - 1, 'gap', greatest(at.gap, found - 2)))[0],
        at -> if(at.place IS NULL, NULL, at.gap))"""
    return matches.withColumn(
        "gap", F.expr(f"if(goes_on, {path_gap_sql}, gap)")
    ).filter("NOT goes_on OR gap IS NOT NULL")


def match_paths(routes: DataFrame, locations: DataFrame, max_gap: int = 0) -> DataFrame:
    """Match routes that pass a turn or edge location's ids in order, with at most `max_gap` edges between consecutive ids.

    `position` is the first occurrence of the first id in the route; later occurrences are not tried. `gap` is
    the largest number of consecutive edges skipped. Consecutive duplicate ids in a location count once.
    """
    matches = _match_candidates(
        [partial(_build_path_candidates, max_gap=max_gap)],
        routes.select(*ROUTE_KEY),
        locations,
    )
    return _filter_long_path_matches(matches, max_gap).select(
        *LOCATION_KEY, "edges", "position", "gap"
    )


def match_routes(
    routes: DataFrame,
    locations: DataFrame,
    kinds: Sequence[str] = ALL_KINDS,
    zones: DataFrame | None = None,
    max_gap: int = 0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per location and route that passes it. `kinds` lists the location kinds that can occur.

    Turns, ratios and edges match as in `match_paths`. A route matches a 'depart' location on its origin,
    an 'arrival' on its destination and an 'od' on both. It matches a 'zone_od' if it runs from a source
    of the first zone to a sink of the last. Route columns listed in `keep` are included in the output.
    """
    families = []
    zones = zones if "zone_od" in kinds else None
    if path_kinds := set(kinds) & set(PATH_KINDS):
        families.append(partial(_build_path_candidates, max_gap=max_gap))
    if set(kinds) & set(ENDPOINT_KINDS):
        families.append(_build_endpoint_candidates)
    if not families and zones is None:
        raise ValueError(
            f"no route can be matched to {tuple(kinds)}; zone counts need zones"
        )
    matches = _match_candidates(
        families, routes.select(*ROUTE_KEY, *keep), locations, zones
    )
    return (
        _filter_long_path_matches(matches, max_gap) if path_kinds else matches
    ).select(*LOCATION_KEY, "edges", *keep)


def find_uncovered_locations(totals: DataFrame, passes: DataFrame) -> DataFrame:
    """Return locations with a positive `total` that no route passes."""
    return totals.filter("total > 0").join(
        passes.select(*LOCATION_KEY).distinct(), LOCATION_KEY, "left_anti"
    )
