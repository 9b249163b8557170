with anchors as (
    select distinct week_start as anchor from {enrich_events}
    where week_start >= (select min(week_start) + 49 from {enrich_events})
),
periods as (
    select
        anchor, workspace_id, week_start >= anchor - 21 as is_recent,
        count(*) as events,
        sum(valid_feedback_count) as votes,
        sum(positive_feedback_count) / nullif(votes, 0) as liked,
        avg((response_latency_ms <= 5000)::int) as fast,
        count(*) / sum(count(*)) over (partition by anchor, is_recent) as share
    from anchors join {enrich_events} on week_start between anchor - 49 and anchor
    group by anchor, workspace_id, is_recent
)
select
    w.anchor as anchor_week_start,
    w.workspace_id,
    coalesce(r.events, 0) as recent_event_count,
    coalesce(p.events, 0) as previous_event_count,
    if(r.liked > p.liked, 0, p.liked - r.liked) as satisfaction_deterioration,
    if(r.fast > p.fast, 0, p.fast - r.fast) as performance_deterioration,
    if(r.share > p.share, 0, 1 - coalesce(r.share, 0) / p.share) as relative_engagement_deterioration,
    50 * satisfaction_deterioration + 30 * performance_deterioration + 20 * relative_engagement_deterioration
        as risk_score,
    case
        when r.events >= 30 and p.events >= 30 and r.votes >= 10 and p.votes >= 10 then 'high'
        when r.events >= 10 and p.events >= 10 and r.votes >= 3 and p.votes >= 3 then 'medium'
        else 'low'
    end as risk_confidence
from (select workspace_id, unnest((select list(anchor) from anchors)) as anchor from raw_workspaces) w
left join periods r on r.anchor = w.anchor and r.workspace_id = w.workspace_id and r.is_recent
left join periods p on p.anchor = w.anchor and p.workspace_id = w.workspace_id and not p.is_recent
