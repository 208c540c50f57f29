"""Sample route volumes that together reproduce the observed counts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwise.functions.draws import uniform
from turnwise.kernels.drawing import (
    SAMPLE_SCHEMA,
    TIMELINE_SCHEMA,
    SamplingRules,
    sample_by_route,
    time_draws,
)
from turnwise.keys import (
    DRAWS,
    INTERVAL_KEY,
    LOCATION_KEY,
    ROUTE_KEY,
    TOTAL,
    VOLUME_KEY,
)
from turnwise.operators.components import find_connected_components
from turnwise.operators.eligibility import with_od_rule
from turnwise.operators.grids import (
    BLOCK_KEYS,
    BLOCK_INTERVALS,
    replicate_across_intervals,
    with_block,
)
from turnwise.operators.limits import (
    LOCATION_NAME,
    cogroup_in_tasks,
    build_interval_limits,
)
from turnwise.operators.ordering import explode_range, with_prefix_sum
from turnwise.operators.routes import apply_with_surrogate_keys
from turnwise.operators.sizing import (
    dispatch_by_group_size,
    group_limit,
    find_oversized_groups,
)
from turnwise.session import materialize, get_target_partition_count

DEFAULT_SEED = 42

# Interval size estimates: vehicles that cost as much as one row, and vehicles assumed per turn ratio.
_VEHICLES_PER_ROW = 10
_VEHICLES_PER_RATIO = 300
_WEIGHT_SCALE = 2**30

_PARTITION_KEYS = [*INTERVAL_KEY, "part"]
_FIRST_DRAWS, _DRAWS_GROWTH = 512, 8

# A location with no target, so that routes passing no locations still have a row in the network.
_PLACEHOLDER_LOCATION = "nowhere"


def _estimate_interval_sizes(limits: DataFrame, passes: DataFrame) -> DataFrame:
    """Estimate each interval's sampling workload in `rows` from its limits, its draws and its corridor's passes."""
    vehicles = f"if(startswith(location, 'ratio '), {_VEHICLES_PER_RATIO}, greatest(target, 0))"
    return (
        limits.groupBy(*INTERVAL_KEY)
        .agg(F.expr(f"sum(1 + {vehicles} / {_VEHICLES_PER_ROW}) AS own_rows"))
        .join(
            passes.groupBy("corridor_id").agg(F.expr("count(*) AS network_rows")),
            "corridor_id",
            "left",
        )
        .selectExpr(*INTERVAL_KEY, "own_rows + coalesce(network_rows, 0) AS rows")
    )


def _sample_in_tasks(
    limits: DataFrame,
    network: DataFrame,
    keys: Sequence[str],
    rules: SamplingRules,
    seeds: Sequence[int],
) -> DataFrame:
    return cogroup_in_tasks(
        limits,
        network,
        keys,
        partial(sample_by_route, rules, tuple(seeds)),
        SAMPLE_SCHEMA,
    )


def _sample_in_blocks(
    limits: DataFrame, network: DataFrame, rules: SamplingRules, seeds: Sequence[int]
) -> DataFrame:
    """Sample intervals in blocks, with one copy of the corridor's network per block.

    Spark estimates the small `blocks` table at the size of `limits`, and without the hint may broadcast the network.
    """
    limits = with_block(limits)
    blocks = limits.select(*BLOCK_KEYS).distinct().hint("shuffle_hash")
    return _sample_in_tasks(
        limits, network.join(blocks, "corridor_id"), BLOCK_KEYS, rules, seeds
    )


def _partition_network(network: DataFrame) -> DataFrame:
    """Add a partition ID, `part`, that co-locates routes sharing a location or a turn ratio's approach.

    Connected components are hashed into partitions of about a quarter of the group size limit.
    """
    link_key = f"""CASE WHEN startswith(location, 'ratio ') THEN substring_index(location, ' ', 2)
                   WHEN location = '{_PLACEHOLDER_LOCATION}' THEN edges ELSE location END AS tie"""
    components = find_connected_components(
        network.selectExpr("corridor_id", "edges AS member", link_key), ["corridor_id"]
    )
    partition_counts = network.groupBy("corridor_id").agg(
        F.expr(f"ceil(4 * count(*) / {group_limit(network)}) AS n_parts")
    )
    route_partitions = components.join(partition_counts, "corridor_id").selectExpr(
        "corridor_id", "member AS edges", "pmod(xxhash64(component), n_parts) AS part"
    )
    return materialize(network.join(route_partitions, ROUTE_KEY))


def _count_draws_per_partition(
    limits: DataFrame, network: DataFrame, rules: SamplingRules, seed: int
) -> DataFrame:
    """Count each partition's draws until its interval reaches its total or no partition needs more trips.

    Partition timelines are merged in draw-time order. A partition whose timeline is truncated before
    that cutoff is rerun with a larger draw budget.
    """
    totals = limits.filter(F.col("location") == TOTAL).selectExpr(
        *_PARTITION_KEYS, "target AS total"
    )
    budgets = network.selectExpr(
        *_PARTITION_KEYS, f"'{DRAWS}' AS location", f"{_FIRST_DRAWS}D AS target"
    ).distinct()
    order_cols = ["resort", "moment", "draw", "part"]
    kernel = partial(time_draws, rules, seed)
    while True:
        timeline = materialize(
            cogroup_in_tasks(
                limits.unionByName(budgets),
                network,
                _PARTITION_KEYS,
                kernel,
                TIMELINE_SCHEMA,
            )
        )
        timeline = materialize(
            with_prefix_sum(
                timeline, INTERVAL_KEY, order_cols, "int(draw > 0)", "drawn"
            )
        )
        timeline = materialize(
            with_prefix_sum(
                timeline, INTERVAL_KEY, order_cols, "change", "wanting"
            ).filter("draw > 0")
        )
        excess_draws = timeline.join(totals, _PARTITION_KEYS, "left").filter(
            "wanting = 0 OR drawn >= total"
        )
        cutoffs = budgets.join(
            excess_draws.groupBy(*INTERVAL_KEY).agg(F.expr("min(drawn) AS trips")),
            INTERVAL_KEY,
            "left",
        )
        draw_counts = materialize(
            cutoffs.join(timeline, _PARTITION_KEYS, "left")
            .withColumn("in_time", F.expr("drawn < coalesce(trips, drawn + 1)"))
            .groupBy(*budgets.columns)
            .agg(
                F.expr("double(count_if(in_time)) AS kept"),
                F.expr("count_if(in_time AND cut_short) > 0 AS short"),
            )
        )
        if draw_counts.filter("short").isEmpty():
            return draw_counts.selectExpr(
                *_PARTITION_KEYS, "location", "kept AS target"
            )
        budgets = draw_counts.selectExpr(
            *_PARTITION_KEYS,
            "location",
            f"if(short, {_DRAWS_GROWTH}, 1) * target AS target",
        )


def _sample_in_partitions(
    network: DataFrame, limits: DataFrame, rules: SamplingRules, seeds: Sequence[int]
) -> DataFrame:
    """Sample network partitions in parallel.

    Partitions are independent, except that a total or turn ratios give them a shared stopping point.
    """
    network = _partition_network(network)
    location_partitions = network.selectExpr(
        "corridor_id", f"explode(array(location, '{TOTAL}')) AS location", "part"
    ).distinct()
    coupled_intervals = (
        limits.filter(f"location = '{TOTAL}' OR startswith(location, 'ratio ')")
        .select(*INTERVAL_KEY)
        .distinct()
    )
    network = replicate_across_intervals(
        network, limits.select(*INTERVAL_KEY).distinct()
    )
    limits = materialize(limits.join(location_partitions, ["corridor_id", "location"]))
    coupled_partitions = materialize(
        limits.select(*_PARTITION_KEYS).distinct().join(coupled_intervals, INTERVAL_KEY)
    )

    def sample_with_seed(seed: int) -> DataFrame:
        draw_limits = _count_draws_per_partition(
            limits.join(coupled_partitions, _PARTITION_KEYS),
            network.join(coupled_partitions, _PARTITION_KEYS),
            rules,
            seed,
        )
        return _sample_in_tasks(
            limits.unionByName(draw_limits), network, _PARTITION_KEYS, rules, [seed]
        )

    if coupled_partitions.isEmpty():
        return _sample_in_tasks(limits, network, _PARTITION_KEYS, rules, seeds)
    return reduce(DataFrame.union, map(sample_with_seed, seeds))


def _sample_oversized_intervals(
    limits: DataFrame, network: DataFrame, rules: SamplingRules, seeds: Sequence[int]
) -> DataFrame:
    limits = materialize(limits)
    network = network.join(limits.select("corridor_id").distinct(), "corridor_id")
    return apply_with_surrogate_keys(
        network, partial(_sample_in_partitions, limits=limits, rules=rules, seeds=seeds)
    )


def sample_routes(
    targets: DataFrame,
    passes: DataFrame,
    rules: SamplingRules = SamplingRules(),
    *,
    totals: DataFrame | None = None,
    od_corridors: DataFrame | None = None,
    routes: DataFrame | None = None,
    seeds: Sequence[int] = (DEFAULT_SEED,),
) -> DataFrame:
    """Sample trips in each interval until no route can take another without exceeding a target.

    `targets` may include turn ratios (kind 'ratio'), which act as quotas that grow with their
    approach's traffic. `totals` caps an interval's trips. In `od_corridors`, a route must serve a
    counted origin-destination pair. Weighted sampling requires a `weight` column in `passes`, and
    `min_locations=0` also requires `totals` and all `routes` with their weights.

    Returns `uses` and `n_locations` per seed, interval and route, for routes initially eligible or used.

    Interval sizes are estimated in an extra pass, so the inputs should be materialized. Small intervals
    are batched into blocks, each with one copy of the corridor's passes, to avoid shuffling the cross
    product of intervals and routes. A large interval's network is split into partitions that share no
    location. Both strategies produce the same rows.
    """
    limits = build_interval_limits(targets, totals)
    network = passes.selectExpr(
        *ROUTE_KEY,
        f"{LOCATION_NAME} AS location",
        "weight" if rules.weighted else "1D AS weight",
    )
    if rules.min_locations == 0:
        if routes is None or totals is None:
            raise ValueError(
                "a minimum of 0 locations needs all routes and the intervals' totals"
            )
        network = materialize(
            network.union(
                routes.selectExpr(*ROUTE_KEY, f"'{_PLACEHOLDER_LOCATION}'", "weight")
            )
        )
    interval_sizes = _estimate_interval_sizes(limits, network)
    urn_id = F.xxhash64("edges" if rules.weighted else "location")
    network = with_od_rule(network, od_corridors).withColumn("urn", urn_id)
    return dispatch_by_group_size(
        find_oversized_groups(
            interval_sizes, INTERVAL_KEY, f"rows * {BLOCK_INTERVALS}"
        ),
        [limits],
        partial(_sample_in_blocks, network=network, rules=rules, seeds=seeds),
        partial(_sample_oversized_intervals, network=network, rules=rules, seeds=seeds),
    )


def expand_routes_by_interval(
    routes: DataFrame,
    intervals: DataFrame,
    targets: DataFrame,
    passes: DataFrame,
    volumes: DataFrame | None = None,
) -> DataFrame:
    """Return one row per route and interval, flagged `counted` if the route passes a target in that interval.

    If `volumes` is given (at most one row per route and interval), also add `uses`, defaulting to 0.

    Each chunk of 64 intervals is packed into one row with a bitmask of the counted ones. Chunks are
    exploded after the last join to avoid shuffling the cross product of routes and intervals.
    """
    chunk_id = F.expr("shiftright(interval_idx, 6) AS run")
    interval_bit = "shiftleft(1L, int(interval_idx & 63))"
    interval_cols = [column for column in intervals.columns if column != "corridor_id"]
    join_keys = [*ROUTE_KEY, "run"]
    chunks = intervals.groupBy("corridor_id", chunk_id).agg(
        F.collect_list(F.struct(*interval_cols)).alias("series")
    )
    location_masks = targets.groupBy(*LOCATION_KEY, chunk_id).agg(
        F.expr(f"bit_or({interval_bit}) AS bits")
    )
    route_masks = (
        passes.join(location_masks, LOCATION_KEY)
        .groupBy(*join_keys)
        .agg(F.expr("bit_or(bits) AS bits"))
    )
    route_chunks = (
        routes.join(chunks, "corridor_id")
        .repartition(get_target_partition_count(routes), *join_keys)
        .join(route_masks, join_keys, "left")
    )
    derived_cols = [f"(coalesce(bits, 0) & {interval_bit}) <> 0 AS counted"]
    if volumes is not None:
        uses_by_interval = F.expr(
            "map_from_entries(collect_list(struct(interval_idx, uses))) AS driven"
        )
        route_chunks = route_chunks.join(
            volumes.filter("uses <> 0")
            .groupBy(*ROUTE_KEY, chunk_id)
            .agg(uses_by_interval),
            join_keys,
            "left",
        )
        derived_cols.append("coalesce(try_element_at(driven, interval_idx), 0) AS uses")
    output_cols = dict.fromkeys([*VOLUME_KEY, *routes.columns, *interval_cols])
    return route_chunks.selectExpr("* EXCEPT (series)", "inline(series)").selectExpr(
        *output_cols, *derived_cols
    )


def find_shortfalls(volumes: DataFrame, totals: DataFrame) -> DataFrame:
    """Return intervals with fewer `trips` than their `total`, with the difference as `missing`."""
    trip_counts = volumes.groupBy(*INTERVAL_KEY).agg(F.expr("sum(uses) AS trips"))
    return (
        totals.join(trip_counts, INTERVAL_KEY, "left")
        .fillna({"trips": 0})
        .withColumn("missing", F.expr("total - trips"))
        .filter("missing > 0")
    )


def top_up(
    shortfalls: DataFrame,
    candidates: DataFrame,
    weighted: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample each interval's `missing` trips from its candidate routes, uniformly or by `weight`.

    Each route covers a range of the cumulative integer weights (`tickets`), and each trip draws one value.
    Values are binned into about as many buckets as there are routes, turning the range join into an equi-join.
    """
    candidates = candidates.join(
        shortfalls.select(*INTERVAL_KEY, "missing"), INTERVAL_KEY
    )
    if weighted:
        max_weights = candidates.groupBy(*INTERVAL_KEY).agg(
            F.expr("max(weight) AS heaviest")
        )
        scaled_weight = F.expr(
            f"if(heaviest > 0, ceil(weight / heaviest * {_WEIGHT_SCALE}), 1)"
        )
        candidates = (
            candidates.join(max_weights, INTERVAL_KEY)
            .withColumn("tickets", scaled_weight)
            .filter("tickets > 0")
        )
    else:
        candidates = candidates.withColumn("tickets", F.lit(1))
    candidates = materialize(candidates.select(*VOLUME_KEY, "missing", "tickets"))
    weight_totals = candidates.groupBy(*INTERVAL_KEY, "missing").agg(
        F.expr("sum(tickets) AS all_tickets"),
        F.expr("sum(tickets) div count(*) AS cell_size"),
    )
    weight_ranges = with_prefix_sum(
        candidates, INTERVAL_KEY, ["edges"], "tickets", "first_ticket"
    ).join(weight_totals.drop("missing"), INTERVAL_KEY)
    route_buckets = explode_range(
        weight_ranges,
        "first_ticket div cell_size",
        "(first_ticket + tickets - 1) div cell_size",
        "cell",
    )
    draws = (
        explode_range(weight_totals, "1", "missing", "trip", spread=True)
        .withColumn("draw", uniform(seed, "top-up", [*INTERVAL_KEY, "trip"]))
        .withColumn(
            "ticket", F.expr("least(floor(draw * all_tickets), all_tickets - 1)")
        )
        .selectExpr(*INTERVAL_KEY, "ticket", "ticket div cell_size AS cell")
    )
    return (
        draws.join(route_buckets, [*INTERVAL_KEY, "cell"])
        .filter("ticket >= first_ticket AND ticket < first_ticket + tickets")
        .groupBy(*VOLUME_KEY)
        .agg(F.expr("count(*) AS uses"))
    )
