"""Exact percentiles for groups of any size.

Spark's ``percentile`` keeps every distinct value of a group in the memory of one task. This module
passes it a histogram instead of raw rows. Large histograms are first coarsened everywhere except
around the target ranks, which preserves those ranks and keeps the results exact.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from answergauge.operators.joins import join_null_safe
from answergauge.scratch import checkpoint

# Up to this many total histogram rows, every group fits in one task without coarsening.
MAX_DIRECT_ROWS = 500_000


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value: str,
    frequency: str,
    fractions: Mapping[str, float],
    maxima: Sequence[str] = (),
    max_direct_rows: int = MAX_DIRECT_ROWS,
) -> DataFrame:
    """Aggregate a histogram by ``keys``, computing linearly interpolated percentiles of ``value``.

    ``histogram`` has one row per key and value. Values must be non-negative integers; nulls are excluded
    from the percentiles. ``fractions`` maps output column names to quantiles, e.g. ``{"p95": 0.95}``.
    Columns in ``maxima`` are aggregated with ``max``. All others, including ``frequency``, are summed.
    """
    histogram = checkpoint(histogram)
    metric_cols = [name for name in histogram.columns if name not in (*keys, value)]
    if histogram.count() > max_direct_rows:
        histogram = _coarsen_histogram(
            histogram, keys, value, frequency, fractions.values()
        )
    return histogram.groupBy(*keys).agg(
        *[
            F.expr(f"{'max' if name in maxima else 'sum'}({name}) as {name}")
            for name in metric_cols
        ],
        *[
            F.expr(f"percentile({value}, {fraction}D, {frequency}) as {name}")
            for name, fraction in fractions.items()
        ],
    )


def _coarsen_histogram(
    histogram: DataFrame,
    keys: Sequence[str],
    value: str,
    frequency: str,
    fractions: Iterable[float],
) -> DataFrame:
    """Round each value down to its bin's lower bound, unless the bin contains a target rank.

    Bin edges are consecutive perfect squares. For a maximum value M there are sqrt(M) bins of at most
    2 sqrt(M) + 1 values, which bounds the size of both the window here and the downstream percentile.
    """
    binned = histogram.withColumn("_band", F.floor(F.sqrt(value)))
    bin_counts = (
        binned.dropna(subset="_band")
        .groupBy(*keys, "_band")
        .agg(F.sum(frequency).alias("_n"))
    )
    window = Window.partitionBy(*keys)
    cumulative_counts = bin_counts.withColumns(
        {
            "_through": F.sum("_n").over(window.orderBy("_band")),
            "_total": F.sum("_n").over(window),
        }
    )
    contains_target_rank = " or ".join(
        f"{fraction}D * (_total - 1) between _through - _n - 1 and _through"
        for fraction in fractions
    )
    target_bins = cumulative_counts.where(contains_target_rank).selectExpr(
        *keys, "_band", "true as _wanted"
    )
    joined = join_null_safe(binned, target_bins, [*keys, "_band"], "left")
    return joined.withColumn(value, F.expr(f"if(_wanted, {value}, _band * _band)"))
