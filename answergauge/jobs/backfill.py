"""Backfill historical workspace risk scores by week."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answergauge.definitions import RISK_WEIGHTS
from answergauge.errors import JobError
from answergauge.plans.enrichment import attach_feedback
from answergauge.plans.marts import MARTS, with_period_metrics, with_risk
from answergauge.plans.models import Models
from answergauge.plans.periods import PREVIOUS_START, RECENT_START, ReportingWindow
from answergauge.plans.staging import stage_events
from answergauge.plans.tallies import pivot_periods
from answergauge.scratch import checkpoint
from answergauge.sources.store import Store

ANCHOR_COLUMN = "anchor_week_start"
WEEK_TABLE_PREFIX = "risk_of_week_"


def backfill_risk(
    models: Models, store: Store, anchor_weeks: Iterable[date] | None = None
) -> DataFrame:
    """Compute, publish and return the risk score of every workspace for each anchor week.

    Anchor weeks are identified by their Monday and default to every week that has events and a full
    window of history. Each week is a separate table, so a rerun overwrites only the weeks it covers.
    """
    weeks = None if anchor_weeks is None else sorted(set(anchor_weeks))
    if weeks and any(week.weekday() for week in weeks):
        raise JobError("an anchor week is named by its Monday")
    events = (
        ReportingWindow(weeks[0]).since(models.raw["events"])
        if weeks
        else models.raw["events"]
    )
    facts = attach_feedback(
        stage_events(events.where("created_at is not null")), models.feedback_counts
    )
    weekly_aggregates = checkpoint(MARTS["workspace_health"].tally(facts))
    if weeks is None:
        weeks = _get_weeks_with_history(weekly_aggregates)

    history = compute_risk_by_anchor_week(weekly_aggregates, models.workspaces, weeks)
    if not weeks:
        return history
    columns_by_table = {f"{WEEK_TABLE_PREFIX}{week}": history.columns for week in weeks}
    routed = history.selectExpr(
        "*", f"'{WEEK_TABLE_PREFIX}' || {ANCHOR_COLUMN} as table"
    )
    store.write_split("risk_history", routed, columns_by_table)
    store.publish()
    return store.read_together(list(columns_by_table))


def read_risk_history(store: Store) -> DataFrame:
    """Read the risk scores for all backfilled anchor weeks."""
    return store.read_together(
        [name for name in store.names() if name.startswith(WEEK_TABLE_PREFIX)]
    )


def compute_risk_by_anchor_week(
    weekly_aggregates: DataFrame, workspaces: DataFrame, weeks: Sequence[date]
) -> DataFrame:
    """Compute risk per anchor week and workspace from weekly workspace aggregates.

    Events are scanned once regardless of the number of weeks: each aggregate row is exploded into the
    windows that contain it (at most eight). The broadcast platform totals have only one row per week.
    """
    anchors = F.lit([week.isoformat() for week in weeks]).cast("array<date>")
    windowed = (
        weekly_aggregates.selectExpr(
            "*", f"explode(sequence({PREVIOUS_START}, 0, 7)) as days_from_anchor"
        )
        .withColumn(ANCHOR_COLUMN, F.expr("date_sub(week_start, days_from_anchor)"))
        .where(F.array_contains(anchors, F.col(ANCHOR_COLUMN)))
    )
    is_recent = f"days_from_anchor >= {RECENT_START}"
    workspace_activity = pivot_periods(
        windowed, [ANCHOR_COLUMN, "workspace_id"], is_recent
    )
    platform_totals = pivot_periods(windowed, [ANCHOR_COLUMN], is_recent).selectExpr(
        ANCHOR_COLUMN,
        "previous_event_count as previous_platform_events",
        "recent_event_count as recent_platform_events",
    )
    periods = (
        workspaces.select(F.explode(anchors).alias(ANCHOR_COLUMN), "workspace_id")
        .join(workspace_activity, [ANCHOR_COLUMN, "workspace_id"], "left")
        .join(F.broadcast(platform_totals), ANCHOR_COLUMN, "left")
    )
    return with_risk(with_period_metrics(periods)).selectExpr(
        ANCHOR_COLUMN,
        "workspace_id",
        "recent_event_count",
        "previous_event_count",
        *RISK_WEIGHTS,
        "risk_score",
        "risk_confidence",
    )


def _get_weeks_with_history(weekly_aggregates: DataFrame) -> list[date]:
    weeks = sorted(
        row.week_start
        for row in weekly_aggregates.select("week_start").distinct().collect()
    )
    return [week for week in weeks if (weeks[0] - week).days <= PREVIOUS_START]
