"""Mix a corpus to target weights: allocate a token budget over a tree, then sample each leaf up to its quota."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import isfinite

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnwise.operators.skew import broadcast_or_salted_join
from turnwise.session import materialize, scratch

WILDCARD = "*"


@dataclass(frozen=True)
class Mixture:
    """Weights and token budget for sampling a corpus.

    `weights` maps a path from the root, such as `("web", "en")`, to that node's weight among its
    siblings. `WILDCARD` matches any value, the path with the fewest wildcards takes precedence, and
    unmatched nodes default to weight 1. The budget is `tokens` if set, otherwise `share` times the
    corpus size. No leaf contributes more than `max_epochs` times its token count.
    """

    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 42

    def __post_init__(self):
        values = [*self.weights.values(), self.tokens or 0, self.share, self.max_epochs]
        if not all(isfinite(value) and value >= 0 for value in values):
            raise ValueError(
                "weights, budget and epochs must be finite and not negative"
            )

    def weight(self, path: Column, depth: int) -> Column:
        """Return the weight of the node at `depth` along `path`."""
        patterns = sorted(
            (key for key in self.weights if len(key) == depth),
            key=lambda key: key.count(WILDCARD),
        )
        cases = []
        for pattern in patterns:
            matches = F.lit(True)
            for level, name in enumerate(pattern):
                matches &= F.lit(name == WILDCARD) | path[level].eqNullSafe(name)
            cases.append(F.when(matches, float(self.weights[pattern])))
        return F.coalesce(*cases, F.lit(1.0))


def count_words(text: str) -> Column:
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def _allocate_sibling_quotas(nodes: DataFrame) -> DataFrame:
    """Split `parent_quota` among siblings by water-filling: in proportion to `weight`, capped at `capacity`."""
    siblings = Window.partitionBy("parent")
    fill_order = siblings.orderBy(F.col("capacity") / F.col("weight"), "path")
    preceding = fill_order.rowsBetween(Window.unboundedPreceding, -1)
    remaining = F.col("parent_quota") - F.coalesce(
        F.sum("capacity").over(preceding), F.lit(0)
    )
    # Compute each sibling's water level assuming only the preceding ones are full. The true level is the maximum.
    levels = nodes.withColumn(
        "level",
        remaining
        / F.sum("weight").over(fill_order.rowsBetween(0, Window.unboundedFollowing)),
    )
    shares = levels.withColumn(
        "share", F.least("capacity", F.max("level").over(siblings) * F.col("weight"))
    )
    preceding_total = F.coalesce(F.sum("share").over(preceding), F.lit(0.0))
    return shares.select(
        "path",
        (
            F.col("parent_target") * F.col("weight") / F.sum("weight").over(siblings)
        ).alias("target"),
        (F.round(preceding_total + F.col("share")) - F.round(preceding_total))
        .cast("bigint")
        .alias("quota"),
    )


def plan_quotas(leaves: DataFrame, depth: int, mixture: Mixture) -> DataFrame:
    """Return the leaves (`path`, `tokens`) that have positive capacity, with `target` and `quota` added.

    The target is the budget times the normalized weights along the path. Any excess over a node's
    capacity is redistributed to its siblings by weight, and to its parent's siblings only once those
    are full. Quotas are integers and sum to the budget or the total capacity, whichever is smaller.
    """
    min_weight = F.array_min(
        F.array(*(mixture.weight(F.col("path"), level + 1) for level in range(depth)))
    )
    capacity = F.when(
        min_weight > 0, F.floor(F.col("tokens") * float(mixture.max_epochs))
    ).otherwise(0)
    with_capacity = leaves.withColumn("capacity", capacity)
    budget = (
        F.floor(F.sum("tokens") * float(mixture.share))
        if mixture.tokens is None
        else F.lit(mixture.tokens)
    )
    quotas = with_capacity.groupBy(F.slice("path", 1, 0)).agg(
        budget, F.least(budget, F.sum("capacity"))
    )
    for level in range(1, depth + 1):
        nodes = (
            with_capacity.filter("capacity > 0")
            .groupBy(F.slice("path", 1, level).alias("path"))
            .agg(F.sum("capacity").alias("capacity"))
            .withColumns(
                {
                    "weight": mixture.weight(F.col("path"), level),
                    "parent": F.slice("path", 1, level - 1),
                }
            )
        )
        quotas = _allocate_sibling_quotas(
            nodes.join(quotas.toDF("parent", "parent_target", "parent_quota"), "parent")
        )
    return leaves.join(quotas, "path")


def _draw(seed: int, epoch_col: str) -> Column:
    """Return a document's pseudo-random sort key within an epoch."""
    return F.xxhash64(
        F.lit(seed).cast("bigint"), F.col(epoch_col).cast("bigint"), "identity"
    )


def _find_token_cutoff(candidates: DataFrame, order: str) -> DataFrame:
    """Per leaf, find the `order` value where the running token total reaches `missing`, and the shortfall before it."""
    totals = candidates.groupBy("path", "missing", order).agg(
        F.sum("n_tokens").alias("tokens")
    )
    preceding_total = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(order)
    ) - F.col("tokens")
    cutoffs = totals.withColumn("missing", F.col("missing") - preceding_total).filter(
        "missing BETWEEN 1 AND tokens"
    )
    return materialize(cutoffs.selectExpr("path", "missing", f"{order} AS crossing"))


def _plan_epochs(doc_sizes: DataFrame, depth: int, mixture: Mixture) -> DataFrame:
    """Return each leaf's `whole_epochs` and the sort key cutoff (`crossing`) for its final partial epoch.

    To avoid sorting a whole leaf, the cutoff is located first among about sqrt(n) key ranges, then within one.
    """
    leaves = materialize(
        doc_sizes.groupBy("path").agg(
            F.expr("sum(n_tokens) AS tokens"), F.expr("count(*) AS size")
        )
    )
    epochs = materialize(
        plan_quotas(leaves, depth, mixture).selectExpr(
            "path",
            "quota DIV tokens AS whole_epochs",
            "quota % tokens AS missing",
            "63 - int(log2(size) / 2) AS fine_bits",
        )
    )
    candidates = (
        broadcast_or_salted_join(
            doc_sizes, epochs.filter("missing > 0"), "path", "identity"
        )
        .withColumn("draw", _draw(mixture.seed, "whole_epochs"))
        .withColumn("draw_range", F.expr("shiftright(draw, fine_bits)"))
    )
    with_range_cutoff = broadcast_or_salted_join(
        candidates.drop("missing"),
        _find_token_cutoff(candidates, "draw_range"),
        "path",
        "identity",
    )
    cutoffs = _find_token_cutoff(
        with_range_cutoff.filter("draw_range = crossing"), "draw"
    )
    return epochs.join(cutoffs, "path", "left").select(
        "path", "whole_epochs", "crossing"
    )


def mix_sources(
    documents: DataFrame,
    mixture: Mixture,
    levels: Sequence[str | Column] = ("domain", "lang", "source"),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    tokens: Column | None = None,
) -> DataFrame:
    """Return one row per document and epoch in which it is sampled, with `n_tokens`, `epoch` (0-based) and `draw`.

    `levels` define the tree, and `plan_quotas` assigns each leaf a quota. A leaf is sampled epoch by
    epoch, in the seeded order of `draw`, up to and including the document that meets the quota.
    Documents are never truncated. `tokens` gives their size, by default in words. The result does not
    depend on partitioning, and texts are not shuffled unless there are too many leaves to broadcast.

    A null level value forms its own node. A null text, or a null or negative size, counts as zero
    tokens: such a row is still sampled with its leaf, but a leaf without tokens yields no rows. Rows
    with the same id and text share a sort key and are sampled together. Other columns pass through,
    except that the three new ones overwrite columns of the same name.
    """
    if not levels:
        raise ValueError("the tree needs at least one level")
    token_count = count_words(text) if tokens is None else tokens
    level_cols = (F.col(level) if isinstance(level, str) else level for level in levels)
    keyed = documents.select(
        F.array(*(column.cast("string") for column in level_cols)).alias("path"),
        F.xxhash64(doc_id, text).alias("identity"),
        F.greatest(token_count.cast("bigint"), F.lit(0)).alias("n_tokens"),
        F.struct("*").alias("row"),
    )
    with scratch(documents.sparkSession) as keep:
        plan = keep(_plan_epochs(materialize(keyed.drop("row")), len(levels), mixture))

    in_partial_epoch = F.when(
        _draw(mixture.seed, "whole_epochs") <= F.col("crossing"), 1
    ).otherwise(0)
    n_epochs = (F.col("whole_epochs") + in_partial_epoch).cast("int")
    exploded = broadcast_or_salted_join(keyed, plan, "path", "identity").withColumn(
        "epoch", F.explode(F.when(n_epochs > 0, F.sequence(F.lit(0), n_epochs - 1)))
    )
    row = (
        F.col("row")
        .withField("n_tokens", F.col("n_tokens"))
        .withField("epoch", F.col("epoch"))
        .withField("draw", _draw(mixture.seed, "epoch"))
    )
    return exploded.select(row.alias("row")).select("row.*")
