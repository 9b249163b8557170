"""Approximate metrics over the full history, computed from fixed-size, mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answergauge.frames import union_by_name
from answergauge.functions.times import week_start
from answergauge.sources.tables import Tables

# The relative rank error of a percentile is about 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5_000
# HyperLogLog sketches of 2^14 registers: 8 KB each, with a standard error of 0.8%.
HLL_PRECISION = 14

LATENCY_PERCENTILES = {
    "p50_latency_ms": 0.5,
    "p95_latency_ms": 0.95,
    "p99_latency_ms": 0.99,
}
# Metric name -> (id column to count, rolling window length in days).
ACTIVITY_WINDOWS = {
    "users_1d": ("user_id", 1),
    "users_7d": ("user_id", 7),
    "users_28d": ("user_id", 28),
    "workspaces_28d": ("workspace_id", 28),
}


def latency_percentiles(events: DataFrame) -> DataFrame:
    """Compute approximate latency percentiles per week and module."""
    quantiles = list(LATENCY_PERCENTILES.values())
    weekly_stats = (
        events.where("event_date is not null and is_valid_latency")
        .groupBy(week_start("event_date").alias("week_start"), "module_tag")
        .agg(
            F.expr("count(*) as valid_latency_count"),
            F.percentile_approx(
                "response_latency_ms", quantiles, PERCENTILE_ACCURACY
            ).alias("ms"),
        )
    )
    estimates = [
        f"double(ms[{index}]) as {name}"
        for index, name in enumerate(LATENCY_PERCENTILES)
    ]
    return weekly_stats.selectExpr(
        "week_start", "module_tag", "valid_latency_count", *estimates
    )


def active_users(events: DataFrame) -> DataFrame:
    """Estimate distinct users and workspaces per module over rolling windows ending on each date.

    Events are pre-aggregated into daily sketches, so only the sketches are exploded across the
    windows they contribute to.
    """
    id_columns = dict.fromkeys(column for column, _ in ACTIVITY_WINDOWS.values())
    max_window_days = max(days for _, days in ACTIVITY_WINDOWS.values())
    daily_sketches = (
        events.where("event_date is not null")
        .groupBy("event_date", "module_tag")
        .agg(
            F.expr("count(*) as events"),
            *[F.expr(f"{_hll_sketch_sql(c)} as {c}") for c in id_columns],
        )
    )
    estimates = [
        F.expr(
            f"hll_sketch_estimate(hll_union_agg({column}) filter (where age < {days})) as {name}"
        )
        for name, (column, days) in ACTIVITY_WINDOWS.items()
    ]
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {max_window_days - 1})) as age"
        )
        .groupBy(F.expr("date_add(event_date, age) as event_date"), "module_tag")
        .agg(F.expr("sum(events) filter (where age = 0) as event_count"), *estimates)
        .where("event_count is not null")
    )


def column_profile(raw: Tables) -> DataFrame:
    """Compute exact null counts and approximate distinct counts per column, scanning each source once."""

    def profile_source(source: str) -> DataFrame:
        stats_sql = ", ".join(f"""struct(
                '{column}' as column_name,
                count(*) as row_count,
                count_if({column} is null) as null_count,
                hll_sketch_estimate({_hll_sketch_sql(column)}) as distinct_estimate
            )""" for column in raw[source].columns)
        summary = raw[source].selectExpr(f"array({stats_sql}) as summaries")
        return summary.selectExpr(f"'{source}' as source_name", "inline(summaries)")

    return union_by_name(map(profile_source, raw))


def _hll_sketch_sql(column: str) -> str:
    """Build SQL for an HLL sketch of non-null values. Values are hashed to support any type and empty strings."""
    return f"hll_sketch_agg(nvl2({column}, xxhash64({column}), null), {HLL_PRECISION})"
