"""Confidence intervals and tests for proportions. A sample is a (successes, trials) column pair."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from answergauge.definitions import Z_95

Sample = tuple[str, str]


def wilson_interval(sample: Sample, z: float = Z_95) -> tuple[Column, Column]:
    """Return the score interval for a proportion (Wilson 1927), or nulls if there are no trials."""
    _, lower, upper = _rate_and_bounds(sample, z)
    return F.expr(lower), F.expr(upper)


def newcombe_interval(
    first: Sample, second: Sample, z: float = Z_95
) -> tuple[Column, Column]:
    """Return the hybrid score interval for the first proportion minus the second (Newcombe 1998)."""
    p, p_lower, p_upper = _rate_and_bounds(first, z)
    q, q_lower, q_upper = _rate_and_bounds(second, z)
    lower = f"{p} - {q} - hypot({p} - {p_lower}, {q_upper} - {q})"
    upper = f"{p} - {q} + hypot({p_upper} - {p}, {q} - {q_lower})"
    both_have_trials = f"{first[1]} > 0 and {second[1]} > 0"
    return (
        F.expr(f"if({both_have_trials}, greatest(-1D, {lower}), null)"),
        F.expr(f"if({both_have_trials}, least(1D, {upper}), null)"),
    )


def pooled_z_score(first: Sample, second: Sample) -> Column:
    """Return the pooled z-score for the first proportion minus the second, or 0 if the variance is 0."""
    (x1, n1), (x2, n2) = first, second
    pooled_rate = f"try_divide({x1} + {x2}, {n1} + {n2})"
    variance = f"{pooled_rate} * (1 - {pooled_rate}) * (try_divide(1, {n1}) + try_divide(1, {n2}))"
    difference = f"try_divide({x1}, {n1}) - try_divide({x2}, {n2})"
    return F.expr(f"if({variance} = 0, 0D, try_divide({difference}, sqrt({variance})))")


def two_sided_p_value(z_score: str) -> Column:
    """Return the two-sided p-value for ``z_score``, accurate far into the tails.

    Spark SQL has no error function, so this calls ``erfc`` from Commons Math, which ships with Spark.
    """
    erfc = "java_method('org.apache.commons.math3.special.Erf', 'erfc', {})"
    return F.expr(
        f"nvl2({z_score}, double({erfc.format(f'abs({z_score}) / sqrt(2)')}), null)"
    )


def _rate_and_bounds(sample: Sample, z: float) -> tuple[str, str, str]:
    """Build SQL for the rate and its Wilson bounds, which are exactly 0 and 1 at the extremes."""
    x, n = sample
    centre = f"2D * {x} + {z * z}D"
    margin = f"{z}D * sqrt({z * z}D + try_divide(4D * {x} * ({n} - {x}), {n}))"
    denominator = f"(2 * ({n} + {z * z}D))"
    lower = f"if({x} = 0, 0D, greatest(0D, ({centre} - {margin}) / {denominator}))"
    upper = f"if({x} = {n}, 1D, least(1D, ({centre} + {margin}) / {denominator}))"
    return (
        f"try_divide({x}, {n})",
        f"if({n} > 0, {lower}, null)",
        f"if({n} > 0, {upper}, null)",
    )
