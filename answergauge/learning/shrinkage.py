"""Empirical Bayes shrinkage of each workspace's positive rate towards the platform rate.

A beta prior is fitted to all workspaces by maximum likelihood. The likelihood depends only on
three histograms: positive, negative and total ratings per workspace. R ratings produce at most
sqrt(2R) + 1 distinct counts, so the histograms stay small regardless of the number of workspaces.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answergauge.plans.tallies import tally
from answergauge.scratch import checkpoint

PRIOR_LIMITS = (0.01, 1000.0)

_GRID_POINTS = 33
_GRID_REFINEMENTS = 8
_BISECTIONS = 50
_log_gamma = np.vectorize(math.lgamma, otypes=[float])


class Histogram:
    """Number of workspaces per rating count, built from ``(count, workspaces)`` pairs."""

    def __init__(self, bins: Sequence[Sequence[int]]):
        self.counts, self.workspaces = (
            np.array(sorted(bins), dtype=float).reshape(-1, 2).T
        )

    def log_rising(self, priors: np.ndarray) -> np.ndarray:
        """For each prior, sum the log rising factorial log(Gamma(prior + count) / Gamma(prior)) over workspaces."""
        priors = priors[:, None]
        return (_log_gamma(priors + self.counts) - _log_gamma(priors)) @ self.workspaces

    def slope(self, priors: np.ndarray) -> np.ndarray:
        """Return the derivative of :meth:`log_rising`."""
        priors = priors[:, None]
        return (_digamma(priors + self.counts) - _digamma(priors)) @ self.workspaces


def compute_shrunk_rates(facts: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Return the feedback counts, fitted prior and shrunk positive rate for each known workspace."""
    count_cols = ["valid_feedback_count", "positive_feedback_count"]
    workspace_ids = workspaces.select("workspace_id")
    feedback_counts = tally(facts, ["workspace_id"], count_cols)
    counts = checkpoint(
        workspace_ids.join(feedback_counts, "workspace_id", "left").fillna(
            0, count_cols
        )
    )

    outcomes = counts.selectExpr(
        "positive_feedback_count as ups",
        "valid_feedback_count - positive_feedback_count as downs",
        "valid_feedback_count as votes",
    )
    bins = (
        outcomes.unpivot([], None, "outcome", "size")
        .groupBy("outcome", "size")
        .count()
        .collect()
    )
    alpha, beta = fit_beta_prior(
        *[
            Histogram([row[1:] for row in bins if row.outcome == name])
            for name in outcomes.columns
        ]
    )
    shrunk_rate_sql = "(positive_feedback_count + prior_alpha) / (valid_feedback_count + prior_alpha + prior_beta)"
    with_prior = counts.withColumns(
        {"prior_alpha": F.lit(alpha), "prior_beta": F.lit(beta)}
    )
    return with_prior.withColumn("shrunk_positive_rate", F.expr(shrunk_rate_sql))


def fit_beta_prior(
    positives: Histogram, negatives: Histogram, totals: Histogram
) -> tuple[float, float]:
    """Return the alpha and beta within ``PRIOR_LIMITS`` that maximise the beta-binomial likelihood.

    A grid search over alpha, with beta optimised at each point, brackets the global maximum. The bracket is
    then refined on the derivative's sign change, which stays precise where the likelihood is nearly flat.
    """

    def solve_beta(alphas: np.ndarray) -> np.ndarray:
        low, high = (np.full_like(alphas, limit) for limit in PRIOR_LIMITS)
        for _ in range(_BISECTIONS):
            mid = np.sqrt(low * high)
            is_increasing = negatives.slope(mid) > totals.slope(alphas + mid)
            low = np.where(is_increasing, mid, low)
            high = np.where(is_increasing, high, mid)
        return np.where(high == PRIOR_LIMITS[1], high, low)

    alphas = np.geomspace(*PRIOR_LIMITS, 4 * _GRID_POINTS)
    betas = solve_beta(alphas)
    log_likelihood = (
        positives.log_rising(alphas)
        + negatives.log_rising(betas)
        - totals.log_rising(alphas + betas)
    )
    best_idx = log_likelihood.argmax()
    bracket = alphas.take([best_idx - 1, best_idx + 1], mode="clip")

    for _ in range(_GRID_REFINEMENTS):
        alphas = np.geomspace(*bracket, _GRID_POINTS)
        is_increasing = positives.slope(alphas) > totals.slope(
            alphas + solve_beta(alphas)
        )
        sign_change_idx = np.append(is_increasing, False).argmin()
        bracket = alphas.take([sign_change_idx - 1, sign_change_idx], mode="clip")
    alpha = bracket[:1].clip(*PRIOR_LIMITS)
    return float(alpha[0]), float(solve_beta(alpha)[0])


def _digamma(x: np.ndarray) -> np.ndarray:
    """Compute the derivative of log Gamma from its asymptotic series at x + 16 and the recurrence down to x."""
    steps = np.arange(16)
    y = x + len(steps)
    series = np.polyval([1 / 132, -1 / 240, 1 / 252, -1 / 120, 1 / 12, 0], 1 / y**2)
    return np.log(y) - 0.5 / y - series - (1 / (x[..., None] + steps)).sum(axis=-1)
