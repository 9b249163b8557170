"""Product adoption, cohort retention and workspace inactivity reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from answergauge.frames import union_by_name
from answergauge.functions.times import week_start
from answergauge.operators.skew import HotKeys, salted_lookup
from answergauge.plans.periods import ReportingWindow
from answergauge.scratch import checkpoint

SEGMENT = ("country", "plan", "firm_size_bucket")


def segment_adoption(
    events: DataFrame, workspaces: DataFrame, hot_keys: HotKeys = ()
) -> DataFrame:
    """Count active workspaces, events and exact distinct users per segment, with subtotals.

    ``depth`` is the number of grouping columns, which distinguishes a subtotal from a group
    whose plan or size is null. Events are pre-aggregated to one row per workspace and user.
    """
    segments = workspaces.select("workspace_id", *SEGMENT)
    activity = events.groupBy("workspace_id", "user_id").agg(
        F.expr("count(*) as events")
    )
    segment_activity = salted_lookup(
        activity, segments, "workspace_id", "user_id", hot_keys, "inner"
    )
    combined = union_by_name([segments.drop("workspace_id"), segment_activity])
    segment_totals = combined.rollup(*SEGMENT).agg(
        F.expr(f"{len(SEGMENT)} - bit_count(grouping_id()) as depth"),
        F.expr("count_if(events is null) as workspace_count"),
        F.expr("count(distinct workspace_id) as active_workspace_count"),
        F.expr("coalesce(sum(events), 0) as event_count"),
        F.expr("count(distinct user_id) as active_user_count"),
    )
    return segment_totals.where("workspace_count > 0").selectExpr(
        "depth",
        *SEGMENT,
        "workspace_count",
        "active_workspace_count",
        "active_workspace_count / workspace_count as adoption_rate",
        "event_count",
        "active_user_count",
    )


def adoption_cohorts(events: DataFrame, window: ReportingWindow) -> DataFrame:
    """Compute weekly user retention by first active week, omitting weeks with no activity in any cohort.

    Events are pre-aggregated to one row per user and week before the shuffle, so rows per user are bounded by
    the number of weeks. The same bound applies to the collected week list used to zero-fill inactive weeks.
    """
    valid_events = events.where("user_id is not null and event_date is not null")
    user_weeks = valid_events.groupBy(
        "user_id", week_start("event_date").alias("week_start")
    ).count()
    with_cohort = user_weeks.withColumn(
        "cohort_week", F.min("week_start").over(Window.partitionBy("user_id"))
    )
    activity = checkpoint(
        with_cohort.groupBy("cohort_week", "week_start").agg(
            F.expr("count(*) as users"), F.expr("sum(count) as events")
        )
    )
    weeks = activity.agg(F.collect_set("week_start")).scalar()
    cohorts = activity.where("week_start = cohort_week").selectExpr(
        "cohort_week", "users as cohort_user_count"
    )
    spine = (
        cohorts.withColumn("weeks", weeks)
        .withColumn("week_start", F.explode("weeks"))
        .drop("weeks")
    )
    return (
        spine.where("week_start >= cohort_week")
        .join(activity, ["cohort_week", "week_start"], "left")
        .selectExpr(
            "cohort_week",
            "week_start",
            "int(datediff(week_start, cohort_week) div 7) as week_no",
            "cohort_user_count",
            "coalesce(users, 0) as active_user_count",
            "coalesce(events, 0) as event_count",
            "coalesce(users, 0) / cohort_user_count as retention_rate",
            f"date_add(week_start, 6) <= {window.anchor} as is_calendar_complete_week",
        )
    )


def silent_workspaces(
    facts: DataFrame, workspaces: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Return workspaces active only in the previous period. They have no risk score, so risk queues omit them."""
    inactive = (
        facts.groupBy("workspace_id")
        .agg(
            F.expr("count(*) as previous_event_count"),
            F.expr("count(distinct user_id) as previous_user_count"),
            F.expr("sum(valid_feedback_count) as previous_valid_feedback_count"),
            F.expr("sum(positive_feedback_count) as positive"),
            F.expr("max(event_date) as last_event_date"),
        )
        .where(f"not {window.is_recent('last_event_date')}")
    )
    return inactive.join(workspaces, "workspace_id").selectExpr(
        "workspace_id",
        "plan",
        "country",
        "previous_event_count",
        "previous_user_count",
        "previous_valid_feedback_count",
        "try_divide(positive, previous_valid_feedback_count) as previous_positive_feedback_rate",
        "last_event_date",
        f"datediff({window.anchor}, last_event_date) as days_silent",
    )
