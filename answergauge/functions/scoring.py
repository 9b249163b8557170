"""Expressions for scores and their components. Null inputs propagate and are never treated as zero."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from answergauge.definitions import CONFIDENCE_TIERS


def weighted_score_sql(weights: Mapping[str, float]) -> str:
    """Build SQL for 100 times the weighted sum of the named columns."""
    terms = " + ".join(f"{weight}D * {column}" for column, weight in weights.items())
    return f"100 * ({terms})"


def weighted_score(weights: Mapping[str, float]) -> Column:
    """Return a score from 0 to 100, or null if any component is null. Weights are never rescaled."""
    return F.expr(weighted_score_sql(weights))


def deterioration(previous: str, recent: str) -> Column:
    """Return the absolute decrease in a rate, or 0 if it increased."""
    return F.expr(f"if({recent} > {previous}, 0D, {previous} - {recent})")


def relative_deterioration(previous: str, recent: str) -> Column:
    """Return the relative decrease in a share: 0 if it increased, null if ``previous`` is 0."""
    return deterioration("1", f"try_divide({recent}, {previous})")


def count_non_null(columns: Iterable[str]) -> Column:
    """Count the non-null values across the given columns in each row."""
    return F.expr(" + ".join(f"int({column} is not null)" for column in columns))


def confidence_tier(
    events: str, ratings: str, tiers: Mapping[str, tuple[int, int]] = CONFIDENCE_TIERS
) -> Column:
    """Return the first tier whose minimum event and rating counts are both met."""
    when_clauses = " ".join(
        f"when {events} >= {min_events} and {ratings} >= {min_ratings} then '{tier}'"
        for tier, (min_events, min_ratings) in tiers.items()
    )
    return F.expr(f"case {when_clauses} end")
