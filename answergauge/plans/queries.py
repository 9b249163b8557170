"""Entry points that build models from the snapshot in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from answergauge.plans import marts, periods
from answergauge.plans.models import Models
from answergauge.sources.store import publish_table


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated answer events with both raw and cleaned values."""
    return Models.of(spark, data_dir).events


def stage_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, deduplicated ratings, including invalid and orphaned ones."""
    return Models.of(spark, data_dir).feedback


def stage_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned users, including deleted ones."""
    return Models.of(spark, data_dir).users


def stage_workspaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned workspaces, with missing countries set to UNKNOWN."""
    return Models.of(spark, data_dir).workspaces


def feedback_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, positive, negative and critical feedback counts per rated event."""
    return Models.of(spark, data_dir).feedback_counts


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events enriched with feedback counts, user and workspace context, and integrity flags."""
    return Models.of(spark, data_dir).enriched


def reporting_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anchor date and the bounds and event counts of both four-week periods."""
    models = Models.of(spark, data_dir)
    return periods.reporting_periods(models.raw["events"], models.window)


def workspace_period_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per known workspace with metrics for the previous and recent four-week periods."""
    models = Models.of(spark, data_dir)
    counts = marts.MARTS["workspace_health"].tally(models.window_facts)
    metrics = marts.workspace_periods(counts, models.window, models.workspaces)
    return metrics.selectExpr("workspace_id", *marts.PERIOD_METRICS)


def module_weekly(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the Product mart: quality, latency and retrieval metrics per module and week."""
    return _publish_mart(spark, data_dir, "module_weekly", output)


def quality_weekly(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the Leadership mart: the weekly quality score and its components."""
    return _publish_mart(spark, data_dir, "quality_weekly", output)


def workspace_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the Customer Success mart: each workspace's risk score and confidence tier."""
    return _publish_mart(spark, data_dir, "workspace_health", output)


def _publish_mart(
    spark: SparkSession, data_dir: str, name: str, output: str | None
) -> DataFrame:
    return publish_table(Models.of(spark, data_dir).marts[name], name, output)
