"""Profile the four sources: row counts, key uniqueness, data quality issues and value distributions.

Event and feedback metrics describe the raw values of the version of each record that staging
retains.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answergauge.definitions import TIMEOUT_MS
from answergauge.frames import union_by_name
from answergauge.functions.text import sql_list
from answergauge.functions.times import iso_utc
from answergauge.operators.dedup import keep_first, latest_first_order
from answergauge.operators.joins import find_orphan_groups
from answergauge.operators.percentiles import exact_percentiles
from answergauge.operators.ranking import with_position
from answergauge.plans.enrichment import attach_context
from answergauge.plans.models import HistoryModels, Models
from answergauge.scratch import checkpoint
from answergauge.session import run_in_parallel
from answergauge.settings import AcceptedValues
from answergauge.sources.schemas import SOURCE_KEYS, SOURCES
from answergauge.sources.tables import Tables

RECEIPT_LEVELS = ("section", "metric")

# A finding is an aggregate over a table: name -> (table, SQL).
Findings = Mapping[str, tuple[DataFrame, str]]


def profile_keys(raw: Tables) -> DataFrame:
    """Count rows, distinct keys, duplicate rows and keys with conflicting rows per source.

    Rows are compared by a 64-bit hash, so only the keys and three numbers per key are shuffled.
    """

    def summarize_source(source: str) -> DataFrame:
        df, key = raw[source], SOURCE_KEYS[source]
        row_hash = f"xxhash64({', '.join(f'isnull({column}), {column}' for column in df.columns)})"
        key_stats = df.groupBy(key).agg(
            F.expr("count(*) as copies"),
            F.expr(f"min({row_hash}) < max({row_hash}) as is_conflicting"),
        )
        return key_stats.selectExpr(
            f"'{source}' as source_name",
            "coalesce(sum(copies), 0) as raw_rows",
            f"count({key}) as unique_rows",
            "coalesce(sum(copies - 1), 0) as duplicate_rows",
            f"count_if({key} is not null and is_conflicting) as conflicting_groups",
        )

    return union_by_name(map(summarize_source, SOURCES))


def profile_values(models: Models) -> DataFrame:
    """Return one row with counts of invalid and notable values."""
    return _evaluate_findings(_value_findings(models))


def profile_relationships(models: Models) -> DataFrame:
    """Return one row with counts of broken references and unusual relationships between sources."""
    enriched = _attach_latest_context(models, models.facts)
    return _with_orphan_count(
        _evaluate_findings(_relationship_findings(models, enriched, enriched))
    )


def profile_temporal(models: Models) -> DataFrame:
    """Return one row with the event time range and counts of events that predate their user or workspace."""
    enriched = _attach_latest_context(models, models.events)
    return _evaluate_findings(_temporal_findings(enriched, enriched))


def profile_latency(events: DataFrame) -> DataFrame:
    """Return one row with the timeout count and the exact median latency of cached and uncached events."""
    histogram = events.groupBy("is_cached", "response_latency_ms").agg(
        F.expr("count(*) as event_count"),
        F.expr(f"count_if(response_latency_ms = {TIMEOUT_MS}) as timeout_count"),
    )
    medians = exact_percentiles(
        histogram,
        ["is_cached"],
        "response_latency_ms",
        "event_count",
        {"median_ms": 0.5},
    )
    return medians.selectExpr(
        "coalesce(sum(timeout_count), 0) as valid_900_second_events",
        "max(median_ms) filter (where is_cached) as cached_median_ms",
        "max(median_ms) filter (where not is_cached) as non_cached_median_ms",
    )


def value_counts(models: Models) -> DataFrame:
    """Count occurrences of each distinct module, rating and reason tag value."""
    modules = models.events.selectExpr(
        "module_tag_raw as raw_module_values", "module_tag as canonical_module_counts"
    )
    ratings = models.audited_ratings.selectExpr(
        "string(thumbs_raw) as thumbs_values",
        "coalesce(reason_tag_raw, '<null>') as reason_tag_values",
    )
    values = union_by_name(
        df.unpivot([], None, "section", "value") for df in (modules, ratings)
    )
    return (
        values.dropna().groupBy("section", "value").agg(F.expr("count(*) as row_count"))
    )


def ranked_value_counts(models: Models) -> DataFrame:
    """Rank value counts within each section: reason tags by frequency, everything else by value."""
    sort_key = F.expr(
        "case section when 'thumbs_values' then int(value) when 'reason_tag_values' then -row_count end"
    )
    ranked = with_position(value_counts(models), [sort_key, "value"], within="section")
    return ranked.select("section", "value", "row_count", "position")


def source_profile(models: HistoryModels) -> DataFrame:
    """Compute all profiles as one long-format report: ``section``, ``metric`` and a numeric or text value."""

    def materialize(builder: Callable[[Models], DataFrame]) -> DataFrame:
        return checkpoint(builder(models))

    builders = (_key_entries, _finding_entries, _latency_entries, _value_entries)
    return union_by_name(
        run_in_parallel(*[partial(materialize, builder) for builder in builders])
    )


def _key_entries(models: Models) -> DataFrame:
    record_type = "case source_name when 'events' then 'event' when 'feedback' then 'feedback' end"
    return _explode_entries(
        profile_keys(models.raw),
        _entry_sql("'raw_rows'", "source_name", number="raw_rows"),
        _entry_sql("'unique_rows'", "source_name", number="unique_rows"),
        _entry_sql(
            "'quality_findings'",
            f"'duplicate_' || {record_type} || '_rows'",
            number="duplicate_rows",
        ),
        _entry_sql(
            "'quality_findings'",
            f"'conflicting_duplicate_' || {record_type} || '_groups'",
            number="conflicting_groups",
        ),
    )


def _finding_entries(models: HistoryModels) -> DataFrame:
    facts = models.facts
    enriched = _attach_latest_context(models, models.links.noteworthy(facts))
    aggregates = {
        **_value_findings(models),
        **_relationship_findings(models, facts, enriched),
        **_temporal_findings(facts, enriched),
    }
    findings = _with_orphan_count(_evaluate_findings(aggregates))
    time_metrics = {"first_event_at": "min", "last_event_at": "max"}
    return _explode_entries(
        findings.withColumns({name: iso_utc(name) for name in time_metrics}),
        *[
            _entry_sql("'quality_findings'", f"'{name}'", number=name)
            for name in findings.columns
            if name not in time_metrics
        ],
        *[
            _entry_sql("'event_date_range'", f"'{metric}'", text=name)
            for name, metric in time_metrics.items()
        ],
    )


def _latency_entries(models: Models) -> DataFrame:
    latency = profile_latency(models.events)
    return _explode_entries(
        latency,
        *[
            _entry_sql("'latency_diagnostics'", f"'{name}'", number=name)
            for name in latency.columns
        ],
    )


def _value_entries(models: Models) -> DataFrame:
    modules = AcceptedValues.of(models.events.sparkSession).modules
    is_unexpected = (
        f"section = 'canonical_module_counts' and value not in {sql_list(modules)}"
    )
    return _explode_entries(
        value_counts(models),
        _entry_sql("section", "value", number="row_count"),
        _entry_sql(
            "'unexpected_canonical_modules'",
            f"if({is_unexpected}, value, null)",
            number="row_count",
        ),
    )


def _attach_latest_context(models: Models, events: DataFrame) -> DataFrame:
    """Join events to users and workspaces, keeping the latest row per dimension key to avoid join fan-out."""
    users = models.users
    workspaces = models.workspaces
    if models.repeated_keys:
        users = keep_first(
            users, ["user_id"], latest_first_order("created_at", users.columns)
        )
        workspaces = keep_first(
            workspaces, ["workspace_id"], latest_first_order("signup_date", [])
        )
    return attach_context(events, users, workspaces, models.busy)


def _value_findings(models: Models) -> Findings:
    return {
        "invalid_thumbs_after_dedup": (models.ratings, "count_if(thumbs is null)"),
        "negative_latency_after_dedup": (
            models.events,
            "count_if(not is_valid_latency)",
        ),
        "zero_retrieved_chunks_after_dedup": (
            models.events,
            "count_if(retrieved_chunks = 0)",
        ),
        "workspaces_with_missing_country": (
            models.workspaces,
            "count_if(country_raw is null)",
        ),
        "deleted_users": (models.users, "count_if(is_deleted)"),
    }


def _relationship_findings(
    models: Models, facts: DataFrame, enriched: DataFrame
) -> Findings:
    """Define relationship metrics. ``enriched`` must cover all ``facts`` with a missing workspace or deleted user."""
    orphan_user_counts = find_orphan_groups(
        models.users.groupBy("workspace_id").count(), models.workspaces, "workspace_id"
    )
    return {
        "all_feedback": (models.ratings, "count(*)"),
        "matched_feedback": (facts, "coalesce(sum(feedback_record_count), 0)"),
        "users_with_missing_workspace": (orphan_user_counts, "coalesce(sum(count), 0)"),
        "events_with_missing_workspace": (enriched, "count_if(is_missing_workspace)"),
        "events_with_multiple_feedback": (facts, "count_if(feedback_record_count > 1)"),
        "events_from_deleted_users": (enriched, "count_if(is_deleted_user)"),
    }


def _with_orphan_count(findings: DataFrame) -> DataFrame:
    """Derive the orphan feedback count as total minus matched feedback, avoiding an extra join."""
    with_orphans = findings.selectExpr(
        "all_feedback - matched_feedback as orphan_feedback_after_dedup", "*"
    )
    return with_orphans.drop("all_feedback", "matched_feedback")


def _temporal_findings(events: DataFrame, enriched: DataFrame) -> Findings:
    """Define temporal metrics. ``enriched`` must cover all ``events`` that predate their user or workspace."""
    has_warning = "is_before_user_created_at or is_before_workspace_signup"
    return {
        "events_before_user_created_at": (
            enriched,
            "count_if(is_before_user_created_at)",
        ),
        "events_before_workspace_signup": (
            enriched,
            "count_if(is_before_workspace_signup)",
        ),
        "events_with_temporal_warning": (enriched, f"count_if({has_warning})"),
        "first_event_at": (events, "min(created_at)"),
        "last_event_at": (events, "max(created_at)"),
    }


def _evaluate_findings(findings: Findings) -> DataFrame:
    """Evaluate all findings into a single row, scanning each table once."""
    by_table = defaultdict(list)
    for name, (table, aggregate) in findings.items():
        by_table[table].append(f"{aggregate} as {name}")
    partial_rows = union_by_name(
        table.selectExpr(*aggregates) for table, aggregates in by_table.items()
    )
    return partial_rows.selectExpr(*[f"max({name}) as {name}" for name in findings])


def _entry_sql(
    section: str, metric: str, number: str = "null", text: str = "null"
) -> str:
    """Build the SQL struct for one report row from its field expressions. Rows with a null metric are dropped later."""
    return f"struct({section} as s, {metric} as m, double({number}) as n, string({text}) as t)"


def _explode_entries(table: DataFrame, *entries: str) -> DataFrame:
    rows = table.selectExpr(
        f"inline(array({', '.join(entries)})) as (section, metric, number_value, text_value)"
    )
    return rows.where("metric is not null")
