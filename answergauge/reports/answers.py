"""Business reports and dashboard tables, each derived from a single mart."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answergauge.definitions import (
    CONFIDENCE_TIERS,
    PERIOD_WEEKS,
    QUALITY_WEIGHTS,
    RISK_WEIGHTS,
    SLO_MS,
    TOP_RISK_COUNT,
)
from answergauge.frames import create_small_dataframe, union_by_name
from answergauge.operators.ranking import top_rows, with_position
from answergauge.scratch import checkpoint

COMPONENT_LABELS = {
    "positive_feedback_rate": "Positive feedback",
    "critical_issue_avoidance_rate": "Critical issue avoidance",
    "latency_slo_rate": f"Latency within {SLO_MS / 1000:g}s",
}

# Values equal to this many decimal places are tied, so floating-point error does not affect rankings.
TIE_DECIMALS = 9


@dataclass(frozen=True)
class Selection:
    """Filter criteria for workspaces. ``None`` matches any non-null value; an empty list matches nothing."""

    risk_confidence: Sequence[str] | None = None
    plan: Sequence[str] | None = None
    country: Sequence[str] | None = None

    def matches(self) -> Column:
        """Return the filter predicate for the workspace health mart. Null values never match."""
        predicate = F.lit(True)
        for facet, values in asdict(self).items():
            predicate &= (
                F.isnotnull(facet)
                if values is None
                else F.col(facet).isin(list(values))
            )
        return predicate


WORKSPACE_FILTERS = {
    "default": Selection(),
    "priority": Selection(("high", "medium"), ("pro", "enterprise"), ("IT", "DE")),
}


def product_quality(modules: DataFrame) -> DataFrame:
    """Return the module mart with row positions ordered by module, then week."""
    return with_position(modules, [F.asc_nulls_last("module_tag"), "week_start"])


def latest_week_evidence(modules: DataFrame) -> DataFrame:
    """Return module metrics for the latest week, even if incomplete, ranked by lowest positive rate."""
    modules = checkpoint(modules)
    latest_week = modules.agg(F.max("week_start")).scalar()
    latest_metrics = modules.where(F.col("week_start") == latest_week).selectExpr(
        "module_tag",
        "event_count",
        "valid_feedback_count",
        "feedback_coverage",
        "positive_feedback_rate",
        "critical_issue_rate",
        "p95_latency_ms",
    )
    positive_rate_asc = F.asc_nulls_last("positive_feedback_rate")
    return with_position(
        latest_metrics,
        [positive_rate_asc, F.desc("event_count"), F.asc_nulls_last("module_tag")],
    )


def north_star(quality: DataFrame) -> DataFrame:
    """Return the weekly quality score with its required context: components, sample size and coverage."""
    weekly_scores = quality.selectExpr(
        "week_start",
        "quality_score",
        "event_count",
        "valid_feedback_count",
        "feedback_coverage",
        *QUALITY_WEIGHTS,
    )
    return top_rows(weekly_scores, ["week_start"], 2 * PERIOD_WEEKS)


def headline_metrics(quality: DataFrame) -> DataFrame:
    """Return the snapshot date range and the latest week's metrics, with no fallback to earlier weeks."""

    def latest_value_sql(column: str) -> str:
        return f"max_by({column}, week_start) as {column}"

    headline = quality.selectExpr(
        "max(dataset_anchor_date) as dataset_anchor_date",
        "min(week_start) as first_week_start",
        "max(week_end) as last_week_end",
        "bool_and(is_calendar_complete_week) as all_weeks_complete",
        latest_value_sql("quality_score"),
        "max_by(quality_score, week_start) - min_by(quality_score, week_start) as score_change",
        latest_value_sql("positive_feedback_rate"),
        latest_value_sql("critical_issue_avoidance_rate"),
        latest_value_sql("feedback_coverage"),
        latest_value_sql("valid_feedback_count"),
    )
    return headline.where("first_week_start is not null")


def score_components(quality: DataFrame) -> DataFrame:
    """Unpivot the three score components into labelled series, keeping rows with null rates."""
    component_cols = [
        F.col(column).alias(label) for column, label in COMPONENT_LABELS.items()
    ]
    return quality.unpivot("week_start", component_cols, "component", "rate")


def workspace_risk(health: DataFrame) -> DataFrame:
    """Rank all scored workspaces by descending risk score, with confidence tier, plan and country."""
    scored = _filter_scored(health).selectExpr(
        "workspace_id",
        "risk_score",
        "risk_confidence",
        *RISK_WEIGHTS,
        "plan",
        "country",
    )
    return with_position(
        scored, [_risk_score_desc(), "risk_confidence", "workspace_id"]
    )


def top_risk_signals(health: DataFrame, limit: int = TOP_RISK_COUNT) -> DataFrame:
    """Return the highest risk scores and their supporting metrics, regardless of confidence tier."""
    scored = _filter_scored(health).selectExpr(
        "workspace_id",
        "risk_score",
        "risk_confidence",
        "recent_event_count",
        "previous_event_count",
        "recent_valid_feedback_count",
        "previous_valid_feedback_count",
        *RISK_WEIGHTS,
    )
    return top_rows(scored, [_risk_score_desc(), "workspace_id"], limit)


def risk_queue(
    health: DataFrame, selections: Mapping[str, Selection] = WORKSPACE_FILTERS
) -> DataFrame:
    """Build a ranked outreach queue for each named filter, flagging the workspaces shown in the chart."""
    matched_filters = F.array(
        *[F.when(criteria.matches(), name) for name, criteria in selections.items()]
    )
    columns = [
        "workspace_id",
        "risk_score",
        "risk_confidence",
        "plan",
        "country",
        "firm_size_bucket",
        "recent_event_count",
        "previous_event_count",
        "recent_valid_feedback_count",
        *RISK_WEIGHTS,
    ]
    exploded = (
        _filter_scored(health)
        .selectExpr(*columns)
        .withColumn("selection", F.explode(matched_filters))
    )
    ranked = with_position(
        exploded.where("selection is not null"),
        [_risk_score_desc(), "workspace_id"],
        within="selection",
    )
    is_charted = f"position <= {TOP_RISK_COUNT} as is_charted"
    return ranked.selectExpr("selection", "position", *columns, is_charted)


def workspace_facets(health: DataFrame) -> DataFrame:
    """Count workspaces for each risk queue filter value, including empty confidence tiers."""
    tiers = create_small_dataframe(
        health.sparkSession,
        [
            ("risk_confidence", tier, 0, tier_no)
            for tier_no, tier in enumerate(CONFIDENCE_TIERS)
        ],
        "facet string, value string, workspace_count bigint, tier_no int",
    )
    facet_values = health.unpivot(
        [], ["risk_confidence", "plan", "country"], "facet", "value"
    ).dropna()
    counts = (
        union_by_name([facet_values.selectExpr("*", "1L as workspace_count"), tiers])
        .groupBy("facet", "value")
        .agg(
            F.expr("sum(workspace_count) as workspace_count"),
            F.expr("max(tier_no) as tier_no"),
        )
    )
    ranked = with_position(counts, ["tier_no", "value"], within="facet")
    return ranked.select("facet", "value", "position", "workspace_count")


def _filter_scored(health: DataFrame) -> DataFrame:
    return health.where("risk_score is not null")


def _risk_score_desc() -> Column:
    return F.round("risk_score", TIE_DECIMALS).desc()
