with members(record_type, record_id, workspace_id) as (
    select 'user', user_id, workspace_id from raw_users
    union all
    select 'event', event_id, workspace_id from {latest_events}
)
select * from members anti join raw_workspaces using (workspace_id)
