"""Enrich staged events with feedback counts and user and workspace context, excluding free text."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answergauge.functions.times import week_start
from answergauge.operators.skew import HotKeys, find_hot_keys, salted_lookup

# Maps each count column to its predicate on staged feedback. A critical reason counts even on a thumbs up.
FEEDBACK_COUNTS = {
    "feedback_record_count": "true",
    "valid_feedback_count": "is_valid_thumbs",
    "positive_feedback_count": "thumbs = 1",
    "negative_feedback_count": "thumbs = -1",
    "critical_issue_count": "is_valid_thumbs and reason_tag in ('wrong_answer', 'hallucination')",
    "wrong_answer_count": "is_valid_thumbs and reason_tag = 'wrong_answer'",
    "hallucination_count": "is_valid_thumbs and reason_tag = 'hallucination'",
}

WORKSPACE_CONTEXT = ("country", "plan", "firm_size_bucket", "signup_date")
CONTEXT_COLUMNS = (
    "user_role",
    "user_created_at",
    "is_deleted_user",
    *WORKSPACE_CONTEXT,
    "is_missing_user",
    "is_missing_workspace",
)

# Each flag is null when either side of the comparison is null.
TIMING_FLAGS = {
    "is_before_user_created_at": "created_at < user_created_at",
    "is_before_workspace_signup": "event_date < signup_date",
}


def feedback_by_event(feedback: DataFrame) -> DataFrame:
    """Aggregate feedback to one row of counts per event, so the join to events cannot fan out."""
    count_exprs = [
        F.expr(f"count_if({condition}) as {name}")
        for name, condition in FEEDBACK_COUNTS.items()
    ]
    return feedback.groupBy("event_id").agg(*count_exprs)


def attach_feedback(events: DataFrame, feedback_counts: DataFrame) -> DataFrame:
    """Add ``week_start`` and feedback counts to staged events. Counts default to 0.

    Both sides are unique on ``event_id`` and already partitioned by it, so the join needs no shuffle.
    """
    events_with_week = events.withColumn("week_start", week_start("event_date"))
    return events_with_week.join(feedback_counts, "event_id", "left").selectExpr(
        *events_with_week.columns,
        *[f"coalesce({name}, 0) as {name}" for name in FEEDBACK_COUNTS],
    )


def busy_parents(events: DataFrame, size: str | None = None) -> HotKeys:
    """Find the hot user and workspace keys to salt in the dimension joins."""
    return find_hot_keys(events, ["user_id", "workspace_id"], size)


def attach_workspace(
    events: DataFrame, workspaces: DataFrame, hot_keys: HotKeys = ()
) -> DataFrame:
    """Left join workspace context on the event's ``workspace_id``. Unmatched events get nulls."""
    workspace_dim_df = workspaces.select("workspace_id", *WORKSPACE_CONTEXT)
    return salted_lookup(events, workspace_dim_df, "workspace_id", "event_id", hot_keys)


def user_context(users: DataFrame) -> DataFrame:
    """Select the staged user columns used to enrich events."""
    return users.selectExpr(
        "user_id",
        "user_role",
        "created_at as user_created_at",
        "is_deleted as is_deleted_user",
        "false as is_missing_user",
    )


def workspace_context(workspaces: DataFrame) -> DataFrame:
    """Select the staged workspace columns used to enrich events."""
    return workspaces.selectExpr(
        "workspace_id", *WORKSPACE_CONTEXT, "false as is_missing_workspace"
    )


def attach_context(
    events: DataFrame, users: DataFrame, workspaces: DataFrame, hot_keys: HotKeys = ()
) -> DataFrame:
    """Add user and workspace context, and flag unmatched foreign keys and inconsistent timestamps."""
    return flag_context(look_up_context(events, users, workspaces, hot_keys))


def look_up_context(
    events: DataFrame, users: DataFrame, workspaces: DataFrame, hot_keys: HotKeys = ()
) -> DataFrame:
    """Join the ``CONTEXT_COLUMNS`` to raw or staged events. Call :func:`flag_context` afterwards to set the flags."""
    joined_df = salted_lookup(
        events, user_context(users), "user_id", "event_id", hot_keys
    )
    joined_df = salted_lookup(
        joined_df, workspace_context(workspaces), "workspace_id", "event_id", hot_keys
    )
    return joined_df.select(*events.columns, *CONTEXT_COLUMNS)


def update_context(
    events: DataFrame, updates_by_key: Mapping[str, DataFrame], hot_keys: HotKeys = ()
) -> DataFrame:
    """Apply user or workspace updates to enriched events. ``updates_by_key`` maps each join key to its new context."""
    columns = events.columns
    for key, updates_df in updates_by_key.items():
        fields = [name for name in updates_df.columns if name != key]
        joined_df = salted_lookup(
            events,
            updates_df.select(key, F.struct(*fields).alias("_new")),
            key,
            "event_id",
            hot_keys,
        )
        update_exprs = {
            name: F.expr(f"if(_new is null, {name}, _new.{name})") for name in fields
        }
        events = joined_df.withColumns(update_exprs).select(columns)
    return flag_context(events.drop(*TIMING_FLAGS))


def flag_context(events: DataFrame) -> DataFrame:
    """Move the context columns of staged events to the end, and set the missing-parent and timing flags."""
    return events.selectExpr(
        *[name for name in events.columns if name not in CONTEXT_COLUMNS],
        "user_role",
        "user_created_at",
        "is_deleted_user",
        *WORKSPACE_CONTEXT,
        "coalesce(is_missing_user, true) as is_missing_user",
        "coalesce(is_missing_workspace, true) as is_missing_workspace",
        *[f"{condition} as {name}" for name, condition in TIMING_FLAGS.items()],
    )
