"""Clean source records and deduplicate events and feedback. Raw values are retained for auditing.

Functions that accept ``carried`` append those passthrough columns to their output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answergauge.definitions import MODULE_SYNONYMS, THUMBS, UNKNOWN_COUNTRY
from answergauge.functions.text import (
    normalize_label,
    null_if_empty,
    sql_list,
    trim_padding,
)
from answergauge.operators.dedup import keep_first, latest_first_order
from answergauge.sources.schemas import RAW_COLUMNS, SOURCE_KEYS

EVENT_COLUMNS = (
    "event_id",
    "user_id",
    "workspace_id",
    "module_tag_raw",
    "module_tag",
    "response_latency_ms_raw",
    "response_latency_ms",
    "is_valid_latency",
    "response_tokens",
    "retrieved_chunks",
    "is_cached",
    "created_at",
    "event_date",
)


def version_order(df: DataFrame, source: str) -> list[Column]:
    """Return the sort order for deduplicating events or ratings: latest first, then raw values ascending.

    The order is deterministic and independent of arrival order. Cleaned rows are compared on their
    ``*_raw`` columns. ``free_text`` is the last tie-breaker, so dropping it beforehand does not
    affect the other columns of the retained row.
    """
    excluded_columns = (SOURCE_KEYS[source], "created_at")
    value_columns = [
        c for c in RAW_COLUMNS[source] if c in df.columns and c not in excluded_columns
    ]
    tie_breakers = [
        f"{c}_raw" if f"{c}_raw" in df.columns else c for c in value_columns
    ]
    return latest_first_order("created_at", tie_breakers)


def get_latest_versions(df: DataFrame, source: str) -> DataFrame:
    """Return the latest version of each event or rating."""
    return keep_first(df, [SOURCE_KEYS[source]], version_order(df, source))


def clean_module() -> Column:
    """Normalize ``module_tag`` to its canonical label."""
    return normalize_label("module_tag", MODULE_SYNONYMS)


def clean_country() -> Column:
    """Trim and uppercase ``country``, defaulting to ``UNKNOWN_COUNTRY`` if null or empty."""
    return F.coalesce(
        null_if_empty(F.upper(trim_padding("country"))), F.lit(UNKNOWN_COUNTRY)
    )


def clean_events(raw: DataFrame, *carried: str) -> DataFrame:
    """Normalize module tags and set negative latencies to null. High latencies are not capped."""
    cleaned_columns = {
        "module_tag_raw": F.col("module_tag"),
        "module_tag": clean_module(),
        "response_latency_ms_raw": F.col("response_latency_ms"),
        "response_latency_ms": F.expr(
            "if(response_latency_ms >= 0, response_latency_ms, null)"
        ),
        "is_valid_latency": F.expr("response_latency_ms >= 0"),
        "event_date": F.expr("date(created_at)"),
    }
    return raw.withColumns(cleaned_columns).selectExpr(*EVENT_COLUMNS, *carried)


def raw_events(events: DataFrame, *carried: str) -> DataFrame:
    """Undo :func:`clean_events`. The raw schema is narrower and therefore cheaper to shuffle."""
    columns = [
        f"{c}_raw as {c}" if f"{c}_raw" in events.columns else c
        for c in RAW_COLUMNS["events"]
    ]
    return events.selectExpr(*columns, *carried)


def clean_feedback(raw: DataFrame, *carried: str) -> DataFrame:
    """Set invalid thumbs to null and normalize reason tags. Pass ``free_text`` through if present."""
    is_valid = f"thumbs in {sql_list(THUMBS)}"
    optional_columns = ["free_text"] if "free_text" in raw.columns else []
    return raw.withColumn(
        "reason_tag", null_if_empty(normalize_label("reason_tag"))
    ).selectExpr(
        "feedback_id",
        "event_id",
        "user_id",
        "thumbs as thumbs_raw",
        f"if({is_valid}, thumbs, null) as thumbs",
        f"{is_valid} as is_valid_thumbs",
        "reason_tag",
        *optional_columns,
        "created_at",
        *carried,
    )


def stage_events(raw: DataFrame, *carried: str) -> DataFrame:
    """Deduplicate and clean events, retaining those with an unknown user or workspace."""
    return clean_events(get_latest_versions(raw, "events"), *carried)


def stage_feedback(raw: DataFrame) -> DataFrame:
    """Deduplicate and clean feedback, retaining invalid ratings and ratings of unknown events."""
    return clean_feedback(get_latest_versions(raw, "feedback"))


def stage_users(raw: DataFrame, *carried: str) -> DataFrame:
    """Clean all user rows. Deleted users are retained because their past activity still counts."""
    role = normalize_label("role").alias("user_role")
    return raw.select(
        "user_id", "workspace_id", role, "created_at", "is_deleted", *carried
    )


def stage_workspaces(raw: DataFrame, *carried: str) -> DataFrame:
    """Clean all workspace rows."""
    return raw.select(
        "workspace_id",
        F.upper(trim_padding("country")).alias("country_raw"),
        clean_country().alias("country"),
        normalize_label("plan").alias("plan"),
        normalize_label("firm_size_bucket").alias("firm_size_bucket"),
        "signup_date",
        *carried,
    )


def event_dates(raw: DataFrame) -> DataFrame:
    """Return the ``event_date`` of each staged event, reading only two columns and avoiding a sort."""
    return raw.groupBy("event_id").agg(F.expr("date(max(created_at)) as event_date"))


def event_users(raw: DataFrame) -> DataFrame:
    """Return each staged event's user and date. ``user_id`` is the first tie-breaker, so three columns suffice."""
    latest = get_latest_versions(
        raw.select("event_id", "user_id", "created_at"), "events"
    )
    return latest.selectExpr("user_id", "date(created_at) as event_date")
