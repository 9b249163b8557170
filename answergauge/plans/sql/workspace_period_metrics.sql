select
    w.workspace_id,
    coalesce(r.events, 0) as recent_event_count,
    coalesce(p.events, 0) as previous_event_count,
    coalesce(r.votes, 0) as recent_valid_feedback_count,
    coalesce(p.votes, 0) as previous_valid_feedback_count,
    r.positive_rate as recent_positive_feedback_rate,
    p.positive_rate as previous_positive_feedback_rate,
    r.slo_rate as recent_latency_slo_rate,
    p.slo_rate as previous_latency_slo_rate,
    recent_event_count / (select nullif(recent_platform_events, 0) from {reporting_periods})
        as recent_platform_activity_share,
    previous_event_count / (select nullif(previous_platform_events, 0) from {reporting_periods})
        as previous_platform_activity_share
from (select distinct workspace_id from raw_workspaces) w
left join {workspace_periods} r on r.workspace_id = w.workspace_id and r.period = 'recent_4w'
left join {workspace_periods} p on p.workspace_id = w.workspace_id and p.period = 'previous_4w'
