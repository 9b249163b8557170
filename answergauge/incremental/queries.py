"""Jobs that initialize tables from a data directory's snapshot and apply its deliveries incrementally.

When given the ``output`` of a previous run, each job processes only new or changed ingestion days.
"""

from pyspark.sql import DataFrame, SparkSession

from answergauge.incremental import restatements
from answergauge.incremental.batches import (
    BatchSchedule,
    apply_deliveries,
    backlog_then_latest,
    day_by_day,
)
from answergauge.incremental.tables import (
    CurrentMart,
    EnrichedEvents,
    Maintained,
    StagedSource,
)
from answergauge.sources.store import Store
from answergauge.sources.tables import read_deliveries, read_snapshot


def merge_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge daily batches of late, corrected and redelivered events into the staged events."""
    return _update_table(
        StagedSource(Store(spark, output), "events"), data_dir, day_by_day
    )


def merge_feedback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge daily batches of new, changed and redelivered ratings into the staged feedback."""
    return _update_table(
        StagedSource(Store(spark, output), "feedback"), data_dir, day_by_day
    )


def upsert_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply daily batches of new, changed and deleted accounts to the staged users."""
    return _update_table(
        StagedSource(Store(spark, output), "users"), data_dir, day_by_day
    )


def upsert_workspaces(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert daily batches of signups and plan or country changes into the staged workspaces."""
    return _update_table(
        StagedSource(Store(spark, output), "workspaces"), data_dir, day_by_day
    )


def incremental_enriched_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the enriched events, partitioned by week, from all four sources."""
    return _update_table(
        EnrichedEvents(Store(spark, output)), data_dir, backlog_then_latest
    )


def incremental_module_weekly(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the weekly module mart, including its exact p95."""
    return _update_table(
        CurrentMart(Store(spark, output), "module_weekly"),
        data_dir,
        backlog_then_latest,
    )


def incremental_workspace_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update workspace risk scores as both reporting periods advance."""
    return _update_table(
        CurrentMart(Store(spark, output), "workspace_health"),
        data_dir,
        backlog_then_latest,
    )


def quality_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly quality scores as of each ingestion day, alongside their previous values."""
    snapshot = read_snapshot(spark, data_dir)
    incoming = read_deliveries(spark, data_dir)
    return restatements.quality_restatements(snapshot, incoming)


def _update_table(
    table: Maintained, data_dir: str, schedule: BatchSchedule
) -> DataFrame:
    spark = table.store.spark
    return apply_deliveries(
        table,
        read_snapshot(spark, data_dir),
        read_deliveries(spark, data_dir),
        schedule,
    )
