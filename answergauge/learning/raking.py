"""Weight ratings to match the marginal distributions of all answers (raking; Deville and Särndal 1992).

Response rates vary widely across users and answers, so the unweighted positive rate suffers from
selection bias. A rating's weight is the product of one factor per raking variable level.

The log factors minimise a convex function whose gradient is each level's excess weight. Newton's
method converges in a few iterations, even when two variables are nearly collinear and iterative
proportional fitting would be slow. Each iteration runs one Spark aggregation of the weights per
pair of levels; the full contingency table is never collected to the driver.
"""

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answergauge.definitions import SLO_MS
from answergauge.plans.tallies import roll_up, tally
from answergauge.scratch import checkpoint

RAKING_VARIABLES = {
    "module_level": "module_tag",
    "role_level": "user_role",
    "plan_level": "plan",
    "speed_level": f"response_latency_ms > {SLO_MS}",
}

# Relative tolerance between each level's total weight and its event count. Once met, one final step ends the fit.
MARGIN_TOLERANCE = 1e-10

# Factors of different variables can cancel out. Damping the Hessian makes the Newton step unique.
_DAMPING = 1e-12


def raked_positive_rate(enriched: DataFrame) -> DataFrame:
    """Return the unweighted and weighted positive rate per week, using one set of weights for all weeks.

    Null is treated as a separate level of each variable. Cells with no ratings cannot be
    represented, so their events are excluded from the target margins.
    """
    level_cols = [
        F.expr(f"xxhash64('{name}', isnull({expr}), {expr}) as {name}")
        for name, expr in RAKING_VARIABLES.items()
    ]
    count_cols = ["event_count", "valid_feedback_count", "positive_feedback_count"]
    weekly_counts = checkpoint(tally(enriched, ["week_start", *level_cols], count_cols))
    cells = checkpoint(
        roll_up(weekly_counts, list(RAKING_VARIABLES)).where("valid_feedback_count > 0")
    )
    return (
        _with_weights(weekly_counts, *_fit_raking_factors(cells))
        .groupBy("week_start")
        .agg(
            F.expr("sum(valid_feedback_count) as valid"),
            F.expr("sum(positive_feedback_count) as positive"),
            F.expr("coalesce(sum(weight * valid_feedback_count), 0) as weight_sum"),
            F.expr("sum(weight * positive_feedback_count) as weighted_positive"),
        )
        .selectExpr(
            "week_start",
            "valid as valid_feedback_count",
            "try_divide(positive, valid) as positive_feedback_rate",
            "weight_sum",
            "try_divide(weighted_positive, weight_sum) as weighted_positive_rate",
        )
    )


def _fit_raking_factors(cells: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the levels in ascending order and the fitted log factor for each."""
    per_level = cells.select(
        F.explode(F.array(*RAKING_VARIABLES)).alias("level"),
        "event_count",
        "valid_feedback_count",
    )
    levels, event_counts, rating_counts = (
        c.to_numpy()
        for c in roll_up(per_level, ["level"]).toArrow().sort_by("level").columns
    )
    log_factors = np.log(event_counts / rating_counts) / len(RAKING_VARIABLES)
    pairs = F.array(
        *[F.array(*pair) for pair in combinations_with_replacement(RAKING_VARIABLES, 2)]
    )

    error = np.inf
    while error > MARGIN_TOLERANCE:
        pairs_df = _with_weights(cells, levels, log_factors).withColumn(
            "pair", F.explode(pairs)
        )
        pair_sums = pairs_df.groupBy(F.col("pair")[0], F.col("pair")[1]).agg(
            F.expr("sum(weight * valid_feedback_count)")
        )
        first, second, weights = (
            column.to_numpy() for column in pair_sums.toArrow().columns
        )
        step, error = _newton_step(
            np.searchsorted(levels, first),
            np.searchsorted(levels, second),
            weights,
            event_counts,
        )
        # Curvature changes by at most e ** step_norm along the step, so this step size guarantees descent.
        step_norm = max(
            np.sort(np.abs(step))[-len(RAKING_VARIABLES) :].sum(), np.finfo(float).tiny
        )
        log_factors = log_factors + step * np.log1p(step_norm) / step_norm
    return levels, log_factors


def _with_weights(
    cells: DataFrame, levels: np.ndarray, log_factors: np.ndarray
) -> DataFrame:
    """Add a ``weight`` column. Spark knows the factor table's size and broadcasts it when it is small enough."""
    factors = cells.sparkSession.createDataFrame(
        pa.table({"level": levels, "log_factor": log_factors})
    )
    for name in RAKING_VARIABLES:
        cells = cells.join(factors.toDF(name, f"log_{name}"), name, "left")
    return cells.withColumn(
        "weight", F.exp(sum(F.col(f"log_{name}") for name in RAKING_VARIABLES))
    )


def _newton_step(
    row_idx: np.ndarray, col_idx: np.ndarray, weights: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the Newton step, solved by conjugate gradients on the pairwise weights, and the pre-step margin error."""
    margins = np.bincount(row_idx, weights * (row_idx == col_idx), len(targets))

    def hessian_vector_product(direction: np.ndarray) -> np.ndarray:
        products = (
            np.bincount(i, weights * direction[j], len(margins))
            for i, j in ((row_idx, col_idx), (col_idx, row_idx))
        )
        return sum(products) - (1 - _DAMPING) * margins * direction

    def max_relative_error(residual: np.ndarray) -> float:
        return np.abs(residual / targets).max(initial=0)

    residual = targets - margins
    error, step, direction = (
        max_relative_error(residual),
        np.zeros(len(margins)),
        residual / margins,
    )
    while max_relative_error(residual) > max(1e-6 * error, 1e-14):
        hvp = hessian_vector_product(direction)
        residual_norm_sq = residual @ (residual / margins)
        step_size = residual_norm_sq / (direction @ hvp)
        step, residual = step + step_size * direction, residual - step_size * hvp
        direction = (
            residual / margins
            + residual @ (residual / margins) / residual_norm_sq * direction
        )
    return step, error
