"""Report queries computed directly from the snapshot in a data directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from answergauge.plans.models import Models
from answergauge.plans.periods import PREVIOUS_START, RECENT_END, RECENT_START
from answergauge.plans.staging import event_users
from answergauge.plans.tallies import tally
from answergauge.reports import (
    adoption,
    answers,
    comparisons,
    diagnostics,
    sharing,
    sketches,
)
from answergauge.sources.store import publish_table
from answergauge.sources.tables import read_snapshot


def product_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Product report: quality metrics by module and week."""
    return answers.product_quality(_mart(spark, data_dir, "module_weekly"))


def latest_week_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return module metrics for the latest week, ranked by lowest positive feedback rate."""
    return answers.latest_week_evidence(_mart(spark, data_dir, "module_weekly"))


def north_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Leadership report: the weekly quality score with components, sample size and coverage."""
    return answers.north_star(_mart(spark, data_dir, "quality_weekly"))


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot date range and the latest week's headline metrics."""
    return answers.headline_metrics(_mart(spark, data_dir, "quality_weekly"))


def score_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly score components as labelled series for charts."""
    return answers.score_components(_mart(spark, data_dir, "quality_weekly"))


def workspace_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Customer Success report: all scored workspaces, ranked by risk score."""
    return answers.workspace_risk(_mart(spark, data_dir, "workspace_health"))


def top_risk_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve highest risk scores and their supporting metrics."""
    return answers.top_risk_signals(_mart(spark, data_dir, "workspace_health"))


def risk_queue(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, answers.Selection] = answers.WORKSPACE_FILTERS,
) -> DataFrame:
    """Build an outreach queue per named filter, by default for all scored workspaces and for priority accounts."""
    return answers.risk_queue(_mart(spark, data_dir, "workspace_health"), selections)


def workspace_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count workspaces per confidence tier, plan and country."""
    return answers.workspace_facets(_mart(spark, data_dir, "workspace_health"))


def module_period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each module's decline in positive feedback is supported by its 95% confidence interval."""
    models = Models.of(spark, data_dir)
    weekly = tally(
        models.window_facts, ["week_start", "module_tag"], comparisons.COMPARED_MEASURES
    )
    return comparisons.compare_modules(weekly, models.window)


def module_country_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the recent and previous periods for each module within each country."""
    models = Models.of(spark, data_dir)
    return comparisons.compare_countries(
        models.window_facts, models.workspaces, models.window
    )


def positive_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive feedback rate per workspace and period, with a 95% Wilson interval."""
    models = Models.of(spark, data_dir)
    return comparisons.positive_rate_intervals(models.window_facts, models.window)


def workspace_change_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag workspaces with a significant decline in positive feedback after multiple-testing correction."""
    models = Models.of(spark, data_dir)
    return comparisons.change_significance(
        models.window_facts, models.workspaces, models.window
    )


def reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feedback by period, module and reason."""
    models = Models.of(spark, data_dir)
    events = models.events_since(PREVIOUS_START)
    return diagnostics.reason_breakdown(events, models.ratings, models.window)


def retrieval_cache_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feedback and latency by retrieval depth and cache use, per module and period."""
    models = Models.of(spark, data_dir)
    return diagnostics.retrieval_cache_diagnostics(models.window_facts, models.window)


def slo_threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the weekly quality score for latency SLOs from two to ten seconds."""
    return diagnostics.slo_sensitivity(Models.of(spark, data_dir).window_facts)


def exclusion_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the weekly quality score excluding each category of questionable event that the marts retain."""
    models = Models.of(spark, data_dir)
    return diagnostics.exclusion_sensitivity(models.with_context(models.window_facts))


def score_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the score change between periods into rate and mix effects per module."""
    models = Models.of(spark, data_dir)
    return diagnostics.score_change_attribution(models.window_facts, models.window)


def feedback_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag between answers and their ratings for each week."""
    models = Models.of(spark, data_dir)
    return diagnostics.feedback_maturity(
        models.events_since(PREVIOUS_START), models.ratings, models.much_rated
    )


def segment_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report adoption in the recent period by country, plan and firm size, with subtotals."""
    models = Models.of(spark, data_dir)
    return adoption.segment_adoption(
        models.events_since(RECENT_START), models.workspaces, models.busy
    )


def adoption_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention over the full history, grouping users by first active week."""
    models = Models.of(spark, data_dir)
    return adoption.adoption_cohorts(event_users(models.raw["events"]), models.window)


def silent_workspaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return workspaces that became inactive and therefore have no risk score."""
    models = Models.of(spark, data_dir)
    return adoption.silent_workspaces(
        models.window_facts, models.workspaces, models.window
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per module and week over the full history."""
    return sketches.latency_percentiles(Models.of(spark, data_dir).events)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and four-week active users and workspaces per module."""
    return sketches.active_users(Models.of(spark, data_dir).events)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls and approximate distinct counts for every raw column."""
    return sketches.column_profile(read_snapshot(spark, data_dir))


def review_sample(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 1
) -> DataFrame:
    """Publish a weighted sample of recent answers, stratified by country and module, for legal expert review."""
    models = Models.of(spark, data_dir)
    events = models.with_workspace(models.events_since(RECENT_START))
    sample = sharing.stratified_sample(events, seed)
    sample_with_metadata = sample.selectExpr(
        "*",
        f"{seed}L as seed",
        f"{models.window.day(RECENT_START)} as period_start",
        f"{models.window.day(RECENT_END)} as period_end",
    )
    return publish_table(sample_with_metadata, "review_sample", output).select(
        *sample.columns
    )


def pseudonymized_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Publish all events with stable pseudonyms for users and workspaces, and no free text."""
    secret = secret or sharing.read_secret_from_env()
    models = Models.of(spark, data_dir)
    export = sharing.pseudonymize(models.with_workspace(models.facts), secret)
    return publish_table(export, "pseudonymized_events", output)


def _mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Models.of(spark, data_dir).marts[name]
