"""Build the three marts from aggregated event counts in the reporting window."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answergauge.definitions import QUALITY_WEIGHTS, RISK_WEIGHTS
from answergauge.functions import scoring
from answergauge.operators.percentiles import exact_percentiles
from answergauge.plans.enrichment import WORKSPACE_CONTEXT
from answergauge.plans.periods import ReportingWindow
from answergauge.plans.tallies import MEASURES, metric_expressions, pivot_periods, tally
from answergauge.scratch import checkpoint


@dataclass(frozen=True)
class Mart:
    """A mart's primary key, and the grain and measures of its input aggregate."""

    key: tuple[str, ...]
    grain: tuple[str, ...]
    measures: tuple[str, ...]

    def tally(self, events: DataFrame) -> DataFrame:
        """Aggregate events using this mart's grain and measures."""
        return tally(events, self.grain, self.measures)


_CORE_MEASURES = (
    "event_count",
    "valid_feedback_count",
    "positive_feedback_count",
    "valid_latency_count",
    "latency_slo_event_count",
)

MARTS = {
    # Latency is part of the grain, so the aggregate also serves as the histogram for the exact p95.
    "module_weekly": Mart(
        key=("week_start", "module_tag"),
        grain=("week_start", "module_tag", "response_latency_ms"),
        measures=tuple(MEASURES),
    ),
    "quality_weekly": Mart(
        key=("week_start",),
        grain=("week_start",),
        measures=(
            *_CORE_MEASURES,
            "rated_event_count",
            "critical_issue_count",
            "retrieval_event_count",
        ),
    ),
    "workspace_health": Mart(
        key=("workspace_id",),
        grain=("week_start", "workspace_id"),
        measures=_CORE_MEASURES,
    ),
}

# SQL templates that derive per-period workspace metrics from counts; {0} is the period name.
_PERIOD_METRIC_TEMPLATES = {
    "event_count": "coalesce({0}_event_count, 0)",
    "valid_feedback_count": "coalesce({0}_valid_feedback_count, 0)",
    "positive_feedback_rate": "try_divide({0}_positive_feedback_count, {0}_valid_feedback_count)",
    "latency_slo_rate": "try_divide({0}_latency_slo_event_count, {0}_valid_latency_count)",
    "platform_activity_share": "try_divide(coalesce({0}_event_count, 0), {0}_platform_events)",
}
PERIOD_METRICS = {
    f"{period}_{metric}": template.format(period)
    for metric, template in _PERIOD_METRIC_TEMPLATES.items()
    for period in ("recent", "previous")
}


def build_mart(
    name: str,
    counts: DataFrame,
    window: ReportingWindow,
    get_workspaces: Callable[[], DataFrame],
) -> DataFrame:
    """Build the named mart. Staged workspaces are loaded only if the mart needs them."""
    if name == "workspace_health":
        return workspace_health(counts, window, get_workspaces())
    return {"module_weekly": module_weekly, "quality_weekly": quality_weekly}[name](
        counts, window
    )


def module_weekly(counts: DataFrame, window: ReportingWindow) -> DataFrame:
    """Build the Product mart: usage, feedback quality, latency and retrieval per week and module."""
    weekly_df = exact_percentiles(
        counts,
        keys=MARTS["module_weekly"].key,
        value="response_latency_ms",
        frequency="event_count",
        fractions={"p95_latency_ms": 0.95},
    )
    columns = metric_expressions(
        "module_tag",
        "event_count",
        "valid_feedback_count",
        "positive_feedback_count",
        "negative_feedback_count",
        "critical_issue_count",
        "wrong_answer_count",
        "hallucination_count",
        "valid_latency_count",
        "latency_slo_event_count",
        "feedback_coverage",
        "positive_feedback_rate",
        "negative_feedback_rate",
        "critical_issue_rate",
        "wrong_answer_rate",
        "hallucination_rate",
        "p95_latency_ms",
        "latency_slo_rate",
        "avg_retrieved_chunks",
        "retrieval_coverage",
        "cached_share",
    )
    return weekly_df.selectExpr(*window.week_columns(), *columns)


def with_quality_score(counts: DataFrame) -> DataFrame:
    """Add ``quality_score`` and its three components to aggregated counts of any grain."""
    components_df = counts.selectExpr("*", *metric_expressions(*QUALITY_WEIGHTS))
    return components_df.withColumn(
        "quality_score", scoring.weighted_score(QUALITY_WEIGHTS)
    )


def quality_weekly(counts: DataFrame, window: ReportingWindow) -> DataFrame:
    """Build the Leadership mart: the weekly quality score with its components and sample sizes."""
    return with_quality_score(counts).selectExpr(
        *window.week_columns(),
        "event_count",
        "valid_feedback_count",
        "positive_feedback_count",
        "critical_issue_count",
        "valid_latency_count",
        "latency_slo_event_count",
        *metric_expressions("feedback_coverage"),
        *QUALITY_WEIGHTS,
        *metric_expressions("retrieval_coverage"),
        "quality_score",
    )


def workspace_periods(
    counts: DataFrame, window: ReportingWindow, workspaces: DataFrame
) -> DataFrame:
    """Add the ``PERIOD_METRICS`` for both periods to every workspace row, including inactive workspaces.

    Platform totals include events with no matching workspace, so shares may sum to less than 1.
    """
    activity_df = checkpoint(
        pivot_periods(counts, ["workspace_id"], window.is_recent("week_start"))
    )
    totals = activity_df.selectExpr(
        "sum(previous_event_count) as previous_platform_events",
        "sum(recent_event_count) as recent_platform_events",
    ).collect()[0]
    platform_totals = {
        name: F.lit(total or 0) for name, total in totals.asDict().items()
    }
    return with_period_metrics(
        workspaces.withColumns(platform_totals).join(
            activity_df, "workspace_id", "left"
        )
    )


def with_period_metrics(activity_df: DataFrame) -> DataFrame:
    """Add the ``PERIOD_METRICS`` to counts pivoted by period. Input counts are null for inactive workspaces."""
    return activity_df.withColumns(
        {name: F.expr(expr) for name, expr in PERIOD_METRICS.items()}
    )


def with_risk(period_metrics_df: DataFrame) -> DataFrame:
    """Add period-over-period deterioration, the risk score and its confidence tier.

    Engagement is the workspace's share of platform activity, so a platform-wide drop in usage does
    not increase risk. A workspace with no recent events has no recent rates and therefore no score.
    """
    components = {
        "satisfaction_deterioration": scoring.deterioration(
            "previous_positive_feedback_rate", "recent_positive_feedback_rate"
        ),
        "performance_deterioration": scoring.deterioration(
            "previous_latency_slo_rate", "recent_latency_slo_rate"
        ),
        "relative_engagement_deterioration": scoring.relative_deterioration(
            "previous_platform_activity_share", "recent_platform_activity_share"
        ),
    }
    risk_columns = {
        "risk_score": scoring.weighted_score(RISK_WEIGHTS),
        "risk_confidence": scoring.confidence_tier(
            events="least(previous_event_count, recent_event_count)",
            ratings="least(previous_valid_feedback_count, recent_valid_feedback_count)",
        ),
        "available_risk_components": scoring.count_non_null(RISK_WEIGHTS),
    }
    return period_metrics_df.withColumns(components).withColumns(risk_columns)


def workspace_health(
    counts: DataFrame, window: ReportingWindow, workspaces: DataFrame
) -> DataFrame:
    """Build the Customer Success mart: deterioration metrics and a risk score per workspace."""
    return with_risk(workspace_periods(counts, window, workspaces)).selectExpr(
        "workspace_id",
        *WORKSPACE_CONTEXT,
        f"{window.anchor} as dataset_anchor_date",
        *window.bound_columns(),
        *PERIOD_METRICS,
        *RISK_WEIGHTS,
        "risk_score",
        "risk_confidence",
        "available_risk_components",
    )
