"""Additive event measures and the rates derived from them.

Every mart is derived from a *tally*: these measures aggregated at a given grain. Tallies can be added,
subtracted and rolled up, so one mart definition serves full refreshes, incremental updates,
streaming and backfills. Partial aggregation before the shuffle also mitigates skew from hot keys.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answergauge.definitions import SLO_MS

# Optional weight column on events: how many times the row is counted. -1 retracts an event.
COPIES_COLUMN = "copies"

# SQL for one event's contribution to each measure.
MEASURES = {
    "event_count": "1",
    "rated_event_count": "if(valid_feedback_count > 0, 1, 0)",
    "valid_feedback_count": "valid_feedback_count",
    "positive_feedback_count": "positive_feedback_count",
    "negative_feedback_count": "negative_feedback_count",
    "critical_issue_count": "critical_issue_count",
    "wrong_answer_count": "wrong_answer_count",
    "hallucination_count": "hallucination_count",
    "valid_latency_count": "if(response_latency_ms is not null, 1, 0)",
    "latency_slo_event_count": f"if(response_latency_ms <= {SLO_MS}, 1, 0)",
    "retrieval_event_count": "if(retrieved_chunks > 0, 1, 0)",
    "cached_event_count": "if(is_cached, 1, 0)",
    "known_chunks_count": "if(retrieved_chunks is not null, 1, 0)",
    "chunk_total": "cast(coalesce(retrieved_chunks, 0) as decimal(20, 0))",
}

# Measures used to compute the quality score.
SCORE_COUNTS = (
    "valid_feedback_count",
    "positive_feedback_count",
    "critical_issue_count",
    "valid_latency_count",
    "latency_slo_event_count",
)

# A rate is null when its denominator is zero.
RATES = {
    "feedback_coverage": "try_divide(rated_event_count, event_count)",
    "positive_feedback_rate": "try_divide(positive_feedback_count, valid_feedback_count)",
    "negative_feedback_rate": "try_divide(negative_feedback_count, valid_feedback_count)",
    "critical_issue_rate": "try_divide(critical_issue_count, valid_feedback_count)",
    "critical_issue_avoidance_rate": "1 - try_divide(critical_issue_count, valid_feedback_count)",
    "wrong_answer_rate": "try_divide(wrong_answer_count, valid_feedback_count)",
    "hallucination_rate": "try_divide(hallucination_count, valid_feedback_count)",
    "latency_slo_rate": "try_divide(latency_slo_event_count, valid_latency_count)",
    "avg_retrieved_chunks": "try_divide(double(chunk_total), known_chunks_count)",
    "retrieval_coverage": "try_divide(retrieval_event_count, event_count)",
    "cached_share": "try_divide(cached_event_count, event_count)",
}


def tally(
    events: DataFrame, keys: Sequence[str | Column], measures: Iterable[str]
) -> DataFrame:
    """Sum the named measures by key. ``events`` is expected to include feedback counts."""
    weight = f" * {COPIES_COLUMN}" if COPIES_COLUMN in events.columns else ""
    sums = [F.expr(f"sum({MEASURES[name]}{weight}) as {name}") for name in measures]
    return events.groupBy(*keys).agg(*sums)


def roll_up(tallies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Re-aggregate tallies by key, dropping groups whose events were all retracted."""
    sums = [
        F.expr(f"sum({name}) as {name}") for name in tallies.columns if name in MEASURES
    ]
    return tallies.groupBy(*keys).agg(*sums).where("event_count > 0")


def pivot_periods(tallies: DataFrame, keys: Sequence[str], is_recent: str) -> DataFrame:
    """Pivot each measure into ``previous_*`` and ``recent_*`` columns, with one row per key."""
    sums = [
        F.expr(f"sum(if({in_period}, {name}, 0)) as {period}_{name}")
        for name in tallies.columns
        if name in MEASURES
        for period, in_period in (
            ("previous", f"not ({is_recent})"),
            ("recent", is_recent),
        )
    ]
    return tallies.groupBy(*keys).agg(*sums)


def metric_expressions(*names: str) -> list[str]:
    """Return SQL that selects the named metrics from a tally, computing those that are rates."""
    return [f"{RATES[name]} as {name}" if name in RATES else name for name in names]
