"""Cross-validation of sampled demand, to estimate its accuracy at uncounted locations."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwise.functions.traffic import GEH_THRESHOLD
from turnwise.keys import LOCATION_KEY
from turnwise.operators.fit import location_fit
from turnwise.operators.ordering import with_row_index
from turnwise.operators.routes import with_surrogate_keys
from turnwise.operators.sampling import DEFAULT_SEED, sample_routes
from turnwise.session import run_concurrently, materialize


def cross_validate(
    targets: DataFrame, passes: DataFrame, folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the `location_fit` of all targets per `fold`, sampling demand without the held-out (`hidden`) targets.

    Each corridor's locations are sorted and assigned to folds round-robin, so each is held out exactly once.
    `targets` must include the interval bounds, and both input DataFrames should be materialized.
    """
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    ranked = with_row_index(
        targets.select(*LOCATION_KEY).distinct(),
        ["corridor_id"],
        ["kind", "split(loc, ' ')"],
        "rank",
    )
    ranked_targets = materialize(targets.join(ranked, LOCATION_KEY))
    # Surrogate keys are safe here: the output has no route column, and sampling depends only on route order.
    passes, _ = with_surrogate_keys(passes)

    def evaluate_fold(fold: int) -> DataFrame:
        fold_targets = ranked_targets.selectExpr(
            "* EXCEPT (rank)", f"{fold} AS fold", f"rank % {folds} = {fold} AS hidden"
        )
        volumes = sample_routes(fold_targets.filter("NOT hidden"), passes, seeds=[seed])
        return location_fit(
            fold_targets, materialize(volumes.filter("uses > 0")), passes
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            targets.sparkSession, *(partial(evaluate_fold, n) for n in range(folds))
        ),
    )


def summarize_validation(
    fold_scores: DataFrame, geh_ok: float = GEH_THRESHOLD
) -> DataFrame:
    """Return the percentage of held-out and of training targets that pass the GEH test, per corridor."""
    return fold_scores.groupBy("corridor_id", "hidden").agg(
        F.expr("count(*) AS targets"),
        F.expr(f"100 * avg(int(geh < double({geh_ok}))) AS geh_ok_pct"),
    )
