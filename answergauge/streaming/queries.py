"""Streaming jobs that replay the tables in a data directory and run to completion.

Given the ``output`` of a previous run, each job resumes from that run's checkpoint.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from answergauge.incremental.tables import (
    CurrentMart,
    EnrichedEvents,
    Maintained,
    StagedSource,
)
from answergauge.plans.deliveries import DIMENSIONS
from answergauge.plans.enrichment import busy_parents
from answergauge.plans.models import Models
from answergauge.scratch import new_scratch_path
from answergauge.session import run_in_parallel
from answergauge.sources.store import Store
from answergauge.sources.tables import read_deliveries, read_snapshot
from answergauge.streaming import alerts
from answergauge.streaming.feeds import replay
from answergauge.streaming.latency import HourlyLatency
from answergauge.streaming.sinks import process_available


def stream_stage_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean and deduplicate the event stream, keeping the latest version of each event."""
    return _replay_into(StagedSource(Store(spark, output), "events"), data_dir)


def stream_enriched_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the event and feedback streams regardless of arrival order, and enrich them with dimension data."""
    return _replay_into(EnrichedEvents(Store(spark, output)), data_dir)


def stream_quality_weekly(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the weekly quality score from the event and feedback streams."""
    return _replay_into(CurrentMart(Store(spark, output), "quality_weekly"), data_dir)


def stream_hourly_latency(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute latency SLO metrics per module and hour from the event stream."""
    return _replay_into(HourlyLatency(Store(spark, output)), data_dir)


def stream_source_warnings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Log data quality warnings for each delivered event as it arrives."""
    models = Models.of(spark, data_dir)
    output_dir = output or new_scratch_path(spark, "warnings")
    deliveries = replay(spark, data_dir, "incoming_events", output_dir)
    hot_keys = busy_parents(read_deliveries(spark, data_dir)["events"])
    warnings = alerts.source_warnings(
        deliveries, models.users, models.workspaces, hot_keys
    )
    alerts.log_warnings(warnings, output_dir).awaitTermination()
    return alerts.read_warning_log(spark, output_dir)


def _replay_into(table: Maintained, data_dir: str) -> DataFrame:
    spark, root = table.store.spark, table.store.root
    stream_sources = [source for source in table.sources if source not in DIMENSIONS]
    dimensions = {
        source: read_snapshot(spark, data_dir)[source]
        for source in table.sources
        if source in DIMENSIONS
    }
    streams = run_in_parallel(
        *[
            partial(replay, spark, data_dir, f"raw_{source}", root)
            for source in stream_sources
        ]
    )
    return process_available(table, dict(zip(stream_sources, streams)), dimensions)
