with required(target, record_id, value) as (
    select 'stage_events.event_id', event_id, event_id from {stage_events}
    union all select 'stage_events.user_id', event_id, user_id from {stage_events}
    union all select 'stage_events.module_tag', event_id, module_tag from {stage_events}
    union all select 'stage_feedback.feedback_id', feedback_id, feedback_id from {stage_feedback}
    union all select 'stage_feedback.event_id', feedback_id, event_id from {stage_feedback}
    union all select 'stage_users.user_id', user_id, user_id from {stage_users}
    union all select 'stage_users.workspace_id', user_id, workspace_id from {stage_users}
    union all select 'stage_workspaces.workspace_id', workspace_id, workspace_id from {stage_workspaces}
    union all select 'enrich_events.event_id', event_id, event_id from {enrich_events}
    union all select 'module_weekly.week_start', week_start::text, week_start::text from {module_weekly}
    union all select 'module_weekly.module_tag', week_start::text, module_tag from {module_weekly}
    union all select 'workspace_health.workspace_id', workspace_id, workspace_id from {workspace_health}
    union all select 'quality_weekly.week_start', week_start::text, week_start::text from {quality_weekly}
)
select target, record_id from required where value is null
