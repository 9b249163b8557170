"""Merge incremental deliveries into a snapshot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answergauge.definitions import MAX_HOURS_AHEAD
from answergauge.frames import union_by_name
from answergauge.operators.dedup import keep_first
from answergauge.sources.schemas import DELIVERY_COLUMNS
from answergauge.sources.tables import Tables, lazy_source_tables

# Sources delivered as full records and upserted, keeping the most recently ingested record per key.
DIMENSIONS = ("users", "workspaces")

# A single future-dated event would shift the anchor date, and therefore the reporting window, into the future.
IS_FUTURE_DATED = (
    f"(created_at > ingested_at + interval {MAX_HOURS_AHEAD} hours) is true"
)


def arrival_order() -> list[Column]:
    """Return sort columns that put the latest delivery first. Snapshot rows have no ingestion time and sort last."""
    return [F.desc_nulls_last("ingested_at"), F.desc_nulls_last("delivery_id")]


def drop_future_events(incoming: Tables) -> Tables:
    """Filter out incoming events dated more than ``MAX_HOURS_AHEAD`` hours after their ingestion time."""

    def filter_source(source: str) -> DataFrame:
        df = incoming[source]
        return df.where(f"not {IS_FUTURE_DATED}") if source == "events" else df

    return lazy_source_tables(filter_source)


def split_backlog_and_latest(incoming: Tables) -> tuple[Tables, Tables]:
    """Split deliveries into those before and those on the latest ingestion date across all sources."""
    ingestion_day = F.expr("unix_date(date(ingested_at))")
    last_day = (
        union_by_name(df.select("ingested_at") for df in incoming.values())
        .agg(F.max(ingestion_day))
        .first()[0]
    )
    return (
        lazy_source_tables(
            lambda source: incoming[source].where(ingestion_day < F.lit(last_day))
        ),
        lazy_source_tables(
            lambda source: incoming[source].where(ingestion_day == F.lit(last_day))
        ),
    )


def appended(raw: Tables, incoming: Tables) -> Tables:
    """Append all deliveries to the snapshot. Updated users and workspaces end up with duplicate keys."""
    return lazy_source_tables(
        lambda source: union_by_name(
            [raw[source], incoming[source].drop(*DELIVERY_COLUMNS)]
        )
    )


def build_next_snapshot(raw: Tables, incoming: Tables) -> Tables:
    """Append events and feedback to the snapshot, and upsert users and workspaces."""

    def merge_source(source: str) -> DataFrame:
        df = union_by_name([raw[source], incoming[source]])
        if source in DIMENSIONS:
            df = keep_first(df, df.columns[:1], arrival_order())
        return df.drop(*DELIVERY_COLUMNS)

    return lazy_source_tables(merge_source)
