"""Track how late-arriving events and updated ratings restate the weekly score on each ingestion day.

Instead of rebuilding the mart for each day, each record version is assigned a validity interval.
Its counts are added at the start of the interval and retracted at the end. The cumulative sum of
these deltas yields every version of the mart in a single pass over the data.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from answergauge.frames import create_small_dataframe, union_by_name
from answergauge.functions.times import week_start
from answergauge.operators.dedup import keep_first
from answergauge.plans.deliveries import drop_future_events
from answergauge.plans.enrichment import FEEDBACK_COUNTS
from answergauge.plans.marts import with_quality_score
from answergauge.plans.periods import PREVIOUS_START, ReportingWindow
from answergauge.plans.staging import clean_events, clean_feedback, version_order
from answergauge.plans.tallies import MEASURES, roll_up
from answergauge.sources.schemas import DELIVERY_COLUMNS, SOURCE_KEYS
from answergauge.sources.tables import Tables

_EVENT_COUNTS = ("event_count", "valid_latency_count", "latency_slo_event_count")
_FEEDBACK_COUNTS = (
    "valid_feedback_count",
    "positive_feedback_count",
    "critical_issue_count",
)


def quality_restatements(snapshot: Tables, incoming: Tables) -> DataFrame:
    """Return weekly quality scores as of each ingestion day, alongside their previous values.

    Versions are numbered by ``step``: 0 is the snapshot, 1 is the first ingestion day, and so on.
    """
    ingestion_df = union_by_name(
        incoming[source].select("ingested_at") for source in ("events", "feedback")
    )
    days = sorted(
        row[0]
        for row in ingestion_df.selectExpr("date(ingested_at)").distinct().collect()
    )
    steps_df = create_small_dataframe(
        ingestion_df.sparkSession, list(enumerate(days, 1)), "step int, as_of_date date"
    )

    def build_history(source: str) -> DataFrame:
        deliveries_df = drop_future_events(incoming)[source]
        with_step_df = deliveries_df.join(
            F.broadcast(steps_df), F.expr("date(ingested_at) = as_of_date")
        )
        history_df = union_by_name(
            [snapshot[source].withColumn("step", F.lit(0)), with_step_df]
        )
        return history_df.drop("free_text", "as_of_date", *DELIVERY_COLUMNS)

    # The reporting window only advances, so events before the snapshot's window can be filtered out.
    window = ReportingWindow.of(snapshot["events"])
    events_df = (
        window.since(build_history("events"))
        if window.anchor_date
        else build_history("events")
    )
    deltas_df = _compute_weekly_deltas(
        _build_validity_intervals(events_df, "events"),
        _build_validity_intervals(build_history("feedback"), "feedback"),
    )

    carried_forward_df = deltas_df.withColumn(
        "step", F.explode(F.sequence("step", F.lit(len(days))))
    )
    versions_df = (
        with_quality_score(roll_up(carried_forward_df, ["step", "week_start"]))
        .selectExpr("*", "max(week_start) over (partition by step) as anchor_week")
        .where(f"week_start >= date_add(anchor_week, {PREVIOUS_START})")
    )
    prior_step_window = "(partition by week_start order by step range between 1 preceding and 1 preceding)"
    comparison_df = versions_df.selectExpr(
        "step",
        "week_start",
        "event_count",
        "valid_feedback_count",
        "quality_score",
        f"max(event_count) over {prior_step_window} as prior_event_count",
        f"max(quality_score) over {prior_step_window} as prior_quality_score",
    )
    return F.broadcast(steps_df).join(comparison_df, "step").drop("step")


def _build_validity_intervals(df: DataFrame, source: str) -> DataFrame:
    """Assign each version a validity interval ``[step, until)``, dropping those that are never current.

    Rows are first deduplicated by key and step, so each window partition has at most one row per step.
    """
    key = SOURCE_KEYS[source]
    ordering = version_order(df, source)
    higher_priority_window = (
        Window.partitionBy(key)
        .orderBy(*ordering, "step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    versions_df = keep_first(df, [key, "step"], ordering).withColumn(
        "until", F.min("step").over(higher_priority_window)
    )
    return versions_df.where("until is null or step < until")


def _aggregate_deltas(
    intervals_df: DataFrame, key: str, count_cols: tuple[str, ...]
) -> DataFrame:
    """Sum deltas by key and step, adding counts at each interval's start and retracting them at its end."""
    boundaries_df = intervals_df.selectExpr(
        key, *count_cols, "stack(2, step, 1, until, -1) as (step, sign)"
    )
    agg_exprs = [F.expr(f"sum(sign * {name}) as {name}") for name in count_cols]
    return boundaries_df.where("step is not null").groupBy(key, "step").agg(*agg_exprs)


def _compute_weekly_deltas(
    event_intervals_df: DataFrame, feedback_intervals_df: DataFrame
) -> DataFrame:
    """Compute the change in each week's counts at each step."""
    feedback_df = clean_feedback(feedback_intervals_df, "step", "until").selectExpr(
        "event_id",
        "step",
        "until",
        *[f"if({FEEDBACK_COUNTS[c]}, 1, 0) as {c}" for c in _FEEDBACK_COUNTS],
    )
    # The collected array has at most one element per step, regardless of an event's rating count.
    feedback_fields = ", ".join(
        ["step", *[f"0 as {name}" for name in _EVENT_COUNTS], *_FEEDBACK_COUNTS]
    )
    feedback_deltas_df = (
        _aggregate_deltas(feedback_df, "event_id", _FEEDBACK_COUNTS)
        .groupBy("event_id")
        .agg(F.expr(f"collect_list(struct({feedback_fields})) as vote_changes"))
    )

    # Each event version contributes its own counts and its feedback deltas during its validity interval.
    event_fields = [
        "step",
        *[f"{MEASURES[c]} as {c}" for c in _EVENT_COUNTS],
        *[f"0L as {c}" for c in _FEEDBACK_COUNTS],
    ]
    contributions_sql = (
        f"array(struct({', '.join(event_fields)})) || coalesce(vote_changes, array())"
    )
    contributions_df = (
        clean_events(event_intervals_df, "step", "until")
        .where("event_date is not null")
        .withColumn("week_start", week_start("event_date"))
        .join(feedback_deltas_df, "event_id", "left")
        .selectExpr(
            "week_start", "step as since", "until", f"inline({contributions_sql})"
        )
        .withColumn("step", F.greatest("since", "step"))
        .where("until is null or step < until")
    )
    return _aggregate_deltas(
        contributions_df, "week_start", (*_EVENT_COUNTS, *_FEEDBACK_COUNTS)
    )
