"""Data quality checks, profiles and monitors that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from answergauge.plans.deliveries import appended
from answergauge.plans.models import Models, WindowModels
from answergauge.quality import monitors, profile, quarantine
from answergauge.quality.checks import find_violations
from answergauge.sources.store import Store
from answergauge.sources.tables import read_deliveries, read_snapshot


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate model keys that would exist if deliveries were appended without validation."""
    return find_violations(
        "check_unique_keys", _load_unvalidated_models(spark, data_dir).for_checks()
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in required columns that would exist if deliveries were appended without validation."""
    return find_violations(
        "check_not_null", _load_unvalidated_models(spark, data_dir).for_checks()
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find disallowed values that would exist if deliveries were appended without validation."""
    return find_violations(
        "check_accepted_values", _load_unvalidated_models(spark, data_dir).for_checks()
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that would reference a missing user if deliveries were appended without validation."""
    models = _load_unvalidated_models(spark, data_dir)
    models_without_feedback = {
        "stage_events": models.events,
        "stage_users": models.users,
        "enrich_events": models.with_copies(models.events),
    }
    return find_violations("check_relationships", models_without_feedback, models.busy)


def warn_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event and feedback IDs in the source data."""
    return _find_warnings(spark, data_dir, "warn_duplicate_ids")


def warn_invalid_thumbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feedback whose rating is neither thumbs up nor thumbs down."""
    return _find_warnings(spark, data_dir, "warn_invalid_thumbs")


def warn_missing_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source workspaces with a null or empty country."""
    return _find_warnings(spark, data_dir, "warn_missing_country")


def warn_missing_workspace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and events with no matching workspace."""
    models = Models.of(spark, data_dir)
    return find_violations("warn_missing_workspace", models.for_checks(), models.busy)


def warn_negative_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events whose source latency is negative."""
    return _find_warnings(spark, data_dir, "warn_negative_latency")


def warn_orphan_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feedback that has no matching event and is therefore excluded from all metrics."""
    models = Models.of(spark, data_dir)
    return find_violations(
        "warn_orphan_feedback", models.for_checks(), models.much_rated
    )


def warn_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events dated before their user was created or their workspace signed up."""
    return _find_warnings(spark, data_dir, "warn_temporal")


def warn_reason_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feedback whose reason tag is not one of the five accepted values."""
    return _find_warnings(spark, data_dir, "warn_reason_tags")


def quarantine_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split deliveries into accepted and quarantined sets, and return the rule violations."""
    snapshot = read_snapshot(spark, data_dir)
    deliveries = read_deliveries(spark, data_dir)
    return quarantine.quarantine_deliveries(snapshot, deliveries, Store(spark, output))


def profile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct IDs, excess rows and conflicting duplicates in each raw table."""
    return profile.profile_keys(read_snapshot(spark, data_dir))


def profile_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid and notable source values."""
    return profile.profile_values(Models.of(spark, data_dir))


def profile_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count referential integrity violations and unusual relationships between source tables."""
    return profile.profile_relationships(Models.of(spark, data_dir))


def profile_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events that predate their user or workspace, and report the event time range."""
    return profile.profile_temporal(Models.of(spark, data_dir))


def profile_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timeout count and the median latency of cached and uncached answers."""
    return profile.profile_latency(Models.of(spark, data_dir).events)


def profile_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each spelling variant of modules, ratings and reason tags."""
    return profile.ranked_value_counts(Models.of(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report freshness, late arrivals and redeliveries for each delivery date."""
    return monitors.late_arrivals(
        read_snapshot(spark, data_dir), read_deliveries(spark, data_dir)
    )


def daily_volume_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily event volume and flag anomalies relative to earlier weeks."""
    models = Models.of(spark, data_dir)
    return monitors.daily_volume(models.raw["events"], models.window)


def _find_warnings(spark: SparkSession, data_dir: str, check: str) -> DataFrame:
    return find_violations(check, Models.of(spark, data_dir).for_checks())


def _load_unvalidated_models(spark: SparkSession, data_dir: str) -> Models:
    raw_tables = appended(
        read_snapshot(spark, data_dir), read_deliveries(spark, data_dir)
    )
    return WindowModels(raw_tables, repeated_keys=True)
