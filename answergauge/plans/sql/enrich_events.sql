select
    e.*,
    date_trunc('week', e.event_date)::date as week_start,
    coalesce(columns(f.* exclude (event_id)), 0),
    u.user_role, u.created_at as user_created_at, u.is_deleted as is_deleted_user,
    w.* exclude (workspace_id, country_raw),
    u.user_id is null as is_missing_user,
    w.workspace_id is null as is_missing_workspace,
    e.created_at < u.created_at as is_before_user_created_at,
    e.event_date < w.signup_date as is_before_workspace_signup
from {stage_events} e
left join {feedback_by_event} f on f.event_id = e.event_id
left join {stage_users} u on u.user_id = e.user_id
left join {stage_workspaces} w on w.workspace_id = e.workspace_id
