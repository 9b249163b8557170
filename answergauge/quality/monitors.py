"""Completeness and freshness monitors: daily event volume and late arrivals per ingestion date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answergauge.frames import union_by_name
from answergauge.functions.times import microseconds_between
from answergauge.operators.percentiles import exact_percentiles
from answergauge.operators.skew import find_hot_keys, salted_lookup
from answergauge.plans.periods import PREVIOUS_START, RECENT_END, ReportingWindow
from answergauge.plans.staging import event_dates
from answergauge.sources.schemas import SOURCE_KEYS
from answergauge.sources.tables import Tables

# Number of preceding weeks in the same-weekday baseline.
BASELINE_WEEKS = 4
LOW_VOLUME_RATIO = 0.5
HIGH_VOLUME_RATIO = 2

LATE_AFTER_SECONDS = 86_400
MICROSECONDS_PER_SECOND = 1_000_000


def daily_volume(raw_events: DataFrame, window: ReportingWindow) -> DataFrame:
    """Compare each day's event count in the window with the median for the same weekday in preceding weeks.

    Days with no events are included, because a complete calendar week does not guarantee complete source data.
    """
    start_offset = PREVIOUS_START - 7 * BASELINE_WEEKS
    date_spine = raw_events.sparkSession.range(
        start_offset, RECENT_END + 1, numPartitions=1
    ).selectExpr(f"date_add({window.day(0)}, int(id)) as event_date", "0L as events")
    events = event_dates(window.since(raw_events, start_offset)).selectExpr(
        "event_date", "1L as events"
    )
    daily_counts = (
        union_by_name([date_spine, events])
        .groupBy("event_date")
        .agg(F.expr("sum(events) as events"))
    )

    with_baseline = (
        daily_counts.selectExpr(
            "*", f"explode(sequence(0, {BASELINE_WEEKS})) as weeks_later"
        )
        .groupBy(F.expr("date_add(event_date, 7 * weeks_later) as event_date"))
        .agg(
            F.expr("sum(events) filter (where weeks_later = 0) as event_count"),
            F.expr("median(events) filter (where weeks_later > 0) as baseline_count"),
        )
        .where(f"event_date between {window.day(PREVIOUS_START)} and {window.anchor}")
        .selectExpr("*", "try_divide(event_count, baseline_count) as volume_ratio")
    )
    status = f"""case
        when volume_ratio is null then 'no_baseline'
        when volume_ratio < {LOW_VOLUME_RATIO} then 'low'
        when volume_ratio > {HIGH_VOLUME_RATIO} then 'high'
        else 'normal'
    end"""
    return with_baseline.withColumn("status", F.expr(status))


def late_arrivals(raw: Tables, incoming: Tables) -> DataFrame:
    """Compute freshness, lateness and redelivery metrics for events and feedback per ingestion date."""
    keys = ["source_name", "ingested_date"]
    deliveries = union_by_name(
        _with_lag(source, raw, incoming) for source in ("events", "feedback")
    )
    count_exprs = {
        "delivery_count": "count(*)",
        "undated_count": "count_if(lag is null)",
        "ahead_count": "count_if(lag < 0)",
        "late_count": f"count_if(lag > {LATE_AFTER_SECONDS * MICROSECONDS_PER_SECOND})",
        "known_id_count": "count(is_known)",
    }
    histogram = deliveries.groupBy(
        *keys, F.expr("if(lag >= 0, lag, null) as wait")
    ).agg(
        *[F.expr(f"{sql} as {name}") for name, sql in count_exprs.items()],
        F.expr("max(created_at) filter (where lag >= 0) as newest_created_at"),
    )
    daily_stats = exact_percentiles(
        histogram,
        keys,
        "wait",
        "delivery_count",
        {"p50": 0.5, "p95": 0.95},
        maxima=["newest_created_at"],
    )
    return daily_stats.selectExpr(
        *keys,
        *count_exprs,
        f"p50 / {MICROSECONDS_PER_SECOND} as median_lag_seconds",
        f"p95 / {MICROSECONDS_PER_SECOND} as p95_lag_seconds",
        "newest_created_at",
    )


def _with_lag(source: str, raw: Tables, incoming: Tables) -> DataFrame:
    key = SOURCE_KEYS[source]
    deliveries = incoming[source]
    redelivered_keys = (
        raw[source].select(key).distinct().join(deliveries.select(key).distinct(), key)
    )
    key_lookup = redelivered_keys.selectExpr(key, "true as is_known")
    return salted_lookup(
        deliveries, key_lookup, key, "delivery_id", find_hot_keys(deliveries, [key])
    ).select(
        F.lit(source).alias("source_name"),
        F.expr("date(ingested_at) as ingested_date"),
        microseconds_between("created_at", "ingested_at").alias("lag"),
        "created_at",
        "is_known",
    )
