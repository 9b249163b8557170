"""Bootstrap confidence intervals (Efron 1979) for the weekly quality scores.

Events that contribute the same counts to the score are interchangeable. Sampling n events with
replacement therefore reduces to one multinomial draw over a few event categories, regardless of n.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answergauge.plans.marts import with_quality_score
from answergauge.plans.tallies import MEASURES, SCORE_COUNTS

RESAMPLES = 4_000
INTERVAL_QUANTILES = {"score_lower": 0.025, "score_upper": 0.975}


def bootstrap_score_intervals(
    facts: DataFrame, seed: int, num_resamples: int = RESAMPLES
) -> DataFrame:
    """Return each week's score with its 95% percentile interval. Events are resampled with all their feedback."""

    def resample(week_table: pa.Table) -> pa.Table:
        """Return the week's observed totals as sample 0, followed by the totals of each resample."""
        week_table = week_table.sort_by([(name, "ascending") for name in SCORE_COUNTS])
        week_start = week_table["week_start"][0].as_py()
        category_sizes = week_table["event_count"].to_numpy()
        score_counts = np.column_stack(
            [week_table[name].to_numpy() for name in SCORE_COUNTS]
        )
        rng = np.random.default_rng([seed, week_start.toordinal()])
        event_count = category_sizes.sum()
        probabilities = category_sizes / category_sizes.sum()
        resampled_totals = [
            rng.multinomial(event_count, probabilities) @ score_counts
            for _ in range(num_resamples)
        ]
        totals = np.array([category_sizes @ score_counts, *resampled_totals])
        return pa.table(
            {
                "week_start": [week_start] * len(totals),
                "sample_no": np.arange(len(totals)),
                "event_count": np.full(len(totals), event_count),
                **dict(zip(SCORE_COUNTS, totals.T)),
            }
        )

    category_columns = [F.expr(f"{MEASURES[name]} as {name}") for name in SCORE_COUNTS]
    categories = facts.groupBy("week_start", *category_columns).agg(
        F.expr("count(*) as event_count")
    )
    numeric_ddl = ", ".join(
        f"{name} bigint" for name in ("sample_no", "event_count", *SCORE_COUNTS)
    )
    samples = categories.groupBy("week_start").applyInArrow(
        resample, f"week_start date, {numeric_ddl}"
    )
    intervals = (
        with_quality_score(samples)
        .groupBy("week_start", "event_count")
        .agg(
            F.expr("max(quality_score) filter (where sample_no = 0) as quality_score"),
            *[
                F.percentile("quality_score", quantile).alias(name)
                for name, quantile in INTERVAL_QUANTILES.items()
            ],
        )
    )
    return intervals.withColumns(
        {name: F.expr(f"if({name} > 100, 100D, {name})") for name in INTERVAL_QUANTILES}
    )
