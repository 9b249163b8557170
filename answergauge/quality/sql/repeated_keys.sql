with model_keys(target, key_value) as (
    select 'stage_events.event_id', event_id from {stage_events}
    union all select 'stage_feedback.feedback_id', feedback_id from {stage_feedback}
    union all select 'stage_users.user_id', user_id from {stage_users}
    union all select 'stage_workspaces.workspace_id', workspace_id from {stage_workspaces}
    union all select 'enrich_events.event_id', event_id from {enrich_events}
    union all select 'workspace_health.workspace_id', workspace_id from {workspace_health}
    union all select 'quality_weekly.week_start', week_start::varchar from {quality_weekly}
)
select target, key_value, count(*) as row_count from model_keys
where key_value is not null group by all having count(*) > 1
