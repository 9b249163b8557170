"""Independent implementation of the mart metrics, used to validate the published marts.

It deliberately shares only the business definitions with the models. The latest records are selected
with an aggregate instead of a window function, the full history is deduplicated before filtering to the
reporting window, rates are computed from events instead of pre-aggregated counts, and p95 uses explicit ranks.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from answergauge.definitions import (
    CONFIDENCE_TIERS,
    MODULE_SYNONYMS,
    PADDING,
    PERIOD_WEEKS,
    QUALITY_WEIGHTS,
    RISK_WEIGHTS,
    SLO_MS,
)
from answergauge.scratch import materialize
from answergauge.sources.tables import Tables

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def _latest_record_sql(*columns: str) -> str:
    """Return SQL that selects a group's latest record as a struct, breaking ties by the smallest values.

    The timestamp is stored only as ``age`` relative to ``_EPOCH``, to avoid shuffling it twice.
    """
    fields = ", ".join(f"{column} is null, {column}" for column in columns)
    return f"min(struct(created_at is null, {_EPOCH} - created_at as age, {fields}))"


def _normalize_label_sql(column: str) -> str:
    return f"lower(trim(both '{PADDING}' from {column}))"


def _weighted_score_sql(weights: dict[str, float]) -> str:
    return " + ".join(f"{100 * weight}D * {name}" for name, weight in weights.items())


_SYNONYM_CASES_SQL = " ".join(
    f"when '{synonym}' then '{module}'" for synonym, module in MODULE_SYNONYMS.items()
)
_TIER_CASES_SQL = " ".join(
    f"""when recent_event_count >= {min_events} and recent_valid_feedback_count >= {min_feedback}
        and previous_event_count >= {min_events} and previous_valid_feedback_count >= {min_feedback}
        then '{tier}'"""
    for tier, (min_events, min_feedback) in CONFIDENCE_TIERS.items()
)
_LATEST_EVENT_SQL = _latest_record_sql(
    "user_id",
    "workspace_id",
    "module_tag",
    "response_latency_ms",
    "response_tokens",
    "retrieved_chunks",
    "is_cached",
)
_LATEST_FEEDBACK_SQL = _latest_record_sql("event_id", "user_id", "thumbs", "reason_tag")

_EVENT_FACTS_SQL = f"""
with versions as (select event_id, {_LATEST_EVENT_SQL} as e from {{events}} group by event_id),
votes as (
    select
        v.event_id,
        count_if(v.thumbs > 0) as ups,
        count_if(v.thumbs < 0) as downs,
        count_if({_normalize_label_sql("v.reason_tag")} = 'wrong_answer') as wrong,
        count_if({_normalize_label_sql("v.reason_tag")} = 'hallucination') as invented
    from (select {_LATEST_FEEDBACK_SQL} as v from {{feedback}} group by feedback_id)
    where v.thumbs = 1 or v.thumbs = -1
    group by v.event_id
)
select
    date({_EPOCH} - e.age) as day,
    e.workspace_id,
    case {_normalize_label_sql("e.module_tag")} {_SYNONYM_CASES_SQL} else {_normalize_label_sql("e.module_tag")} end as module_tag,
    case when e.response_latency_ms >= 0 then e.response_latency_ms end as latency,
    e.retrieved_chunks as chunks,
    e.is_cached,
    zeroifnull(ups) as ups,
    zeroifnull(downs) as downs,
    zeroifnull(wrong) as wrong,
    zeroifnull(invented) as invented
from versions left join votes using (event_id)
"""

_IN_WINDOW_SQL = f"""
select
    *,
    day - weekday(day) as week_start,
    week_start + 6 <= :anchor as is_calendar_complete_week,
    datediff(:anchor, week_start) < {7 * PERIOD_WEEKS} as is_recent
from {{answers}}
where day <= :anchor and datediff(:anchor, day - weekday(day)) < {14 * PERIOD_WEEKS}
"""

_WEEKLY_METRICS_SQL = f"""
    count(*) as event_count,
    sum(ups + downs) as valid_feedback_count,
    sum(ups) as positive_feedback_count,
    sum(downs) as negative_feedback_count,
    sum(wrong + invented) as critical_issue_count,
    sum(wrong) as wrong_answer_count,
    sum(invented) as hallucination_count,
    count(latency) as valid_latency_count,
    count_if(latency <= {SLO_MS}) as latency_slo_event_count,
    avg(int(ups + downs > 0)) as feedback_coverage,
    try_divide(sum(ups), sum(ups + downs)) as positive_feedback_rate,
    try_divide(sum(downs), sum(ups + downs)) as negative_feedback_rate,
    try_divide(sum(wrong + invented), sum(ups + downs)) as critical_issue_rate,
    try_divide(sum(ups + downs - wrong - invented), sum(ups + downs)) as critical_issue_avoidance_rate,
    try_divide(sum(wrong), sum(ups + downs)) as wrong_answer_rate,
    try_divide(sum(invented), sum(ups + downs)) as hallucination_rate,
    avg(int(latency <= {SLO_MS})) as latency_slo_rate,
    avg(chunks) as avg_retrieved_chunks,
    count_if(chunks > 0) / count(*) as retrieval_coverage,
    count_if(is_cached) / count(*) as cached_share
"""

_QUALITY_WEEKLY_SQL = f"""
select *, {_weighted_score_sql(QUALITY_WEIGHTS)} as quality_score
from (select week_start, is_calendar_complete_week, {_WEEKLY_METRICS_SQL} from {{answers}} group by 1, 2)
"""

# Rank within latency buckets and offset across buckets, so no window partition holds an entire group.
_MODULE_WEEKLY_SQL = f"""
with latencies as (
    select week_start, module_tag, shiftright(latency, 16) as band, latency, count(*) as n
    from {{answers}} where latency is not null group by all
),
bands as (
    select
        week_start, module_tag, band,
        sum(sum(n)) over (partition by week_start, module_tag order by band) - sum(n) as below,
        0.95D * (sum(sum(n)) over (partition by week_start, module_tag) - 1) as target
    from latencies group by week_start, module_tag, band
),
ranks as (
    select
        l.week_start, l.module_tag, latency, target,
        below + sum(n) over (partition by l.week_start, l.module_tag, l.band order by latency) as seen
    from latencies l join bands b
        on l.week_start = b.week_start and l.module_tag <=> b.module_tag and l.band = b.band
),
neighbours as (
    select
        week_start, module_tag, target,
        min(latency) filter (where seen > floor(target)) as low,
        min(latency) filter (where seen > ceil(target)) as high
    from ranks group by week_start, module_tag, target
),
weeks as (
    select week_start, module_tag, is_calendar_complete_week, {_WEEKLY_METRICS_SQL}
    from {{answers}} group by 1, 2, 3
)
select w.*, low + (high - low) * (target - floor(target)) as p95_latency_ms
from weeks w left join neighbours n on w.week_start = n.week_start and w.module_tag <=> n.module_tag
"""

_WORKSPACE_HEALTH_SQL = f"""
with periods as (
    select
        workspace_id, is_recent,
        count(*) as events,
        sum(ups + downs) as votes,
        try_divide(sum(ups), sum(ups + downs)) as satisfaction,
        avg(int(latency <= {SLO_MS})) as performance
    from {{answers}} group by all
),
compared as (
    select
        w.workspace_id,
        zeroifnull(r.events) as recent_event_count,
        zeroifnull(p.events) as previous_event_count,
        zeroifnull(r.votes) as recent_valid_feedback_count,
        zeroifnull(p.votes) as previous_valid_feedback_count,
        r.satisfaction as recent_positive_feedback_rate,
        p.satisfaction as previous_positive_feedback_rate,
        r.performance as recent_latency_slo_rate,
        p.performance as previous_latency_slo_rate,
        try_divide(recent_event_count, (select count_if(is_recent) from {{answers}}))
            as recent_platform_activity_share,
        try_divide(previous_event_count, (select count_if(not is_recent) from {{answers}}))
            as previous_platform_activity_share,
        p.satisfaction - r.satisfaction as satisfaction_fall,
        p.performance - r.performance as performance_fall,
        1 - try_divide(recent_platform_activity_share, previous_platform_activity_share) as share_fall
    from {{workspaces}} w
    left join periods r on r.workspace_id = w.workspace_id and r.is_recent
    left join periods p on p.workspace_id = w.workspace_id and not p.is_recent
)
select
    *,
    (satisfaction_fall + abs(satisfaction_fall)) / 2 as satisfaction_deterioration,
    (performance_fall + abs(performance_fall)) / 2 as performance_deterioration,
    (share_fall + abs(share_fall)) / 2 as relative_engagement_deterioration,
    {_weighted_score_sql(RISK_WEIGHTS)} as risk_score,
    case {_TIER_CASES_SQL} end as risk_confidence,
    size(array_compact(array(satisfaction_fall, performance_fall, share_fall))) as available_risk_components
from compared
"""


@dataclass(frozen=True)
class RecomputedMarts:
    """The anchor date and the expected keys and metrics for each mart."""

    anchor_date: date | None
    marts: dict[str, DataFrame]


def recompute_marts(raw: Tables, anchor_date: date | None = None) -> RecomputedMarts:
    """Recompute all metrics of the three marts from the raw tables."""
    spark = raw["events"].sparkSession
    event_facts = spark.sql(
        _EVENT_FACTS_SQL, events=raw["events"], feedback=raw["feedback"]
    )
    anchor_date = (
        anchor_date or raw["events"].selectExpr("max(date(created_at))").collect()[0][0]
    )
    window_facts = materialize(
        spark.sql(_IN_WINDOW_SQL, {"anchor": anchor_date}, answers=event_facts)
    )
    marts = {
        "module_weekly": spark.sql(_MODULE_WEEKLY_SQL, answers=window_facts),
        "quality_weekly": spark.sql(_QUALITY_WEEKLY_SQL, answers=window_facts),
        "workspace_health": spark.sql(
            _WORKSPACE_HEALTH_SQL, answers=window_facts, workspaces=raw["workspaces"]
        ),
    }
    return RecomputedMarts(anchor_date, marts)
