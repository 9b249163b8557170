with broken(source_name, delivery_id, rule, raw_value) as (
    select 'events', delivery_id, 'null_event_id', null from incoming_events where event_id is null
    union all
    select 'events', delivery_id, 'null_user_id', null from incoming_events where user_id is null
    union all
    select 'events', delivery_id, 'unknown_user', user_id
    from incoming_events anti join {appended_users} using (user_id) where user_id is not null
    union all
    select 'events', delivery_id, 'null_module', null from incoming_events where module_tag is null
    union all
    select 'events', delivery_id, 'unknown_module', module_tag from incoming_events
    where lower(trim(module_tag, ' ' || chr(160)))
        not in ('civil', 'civile', 'penale', 'tributario', 'lavoro', 'amministrativo', 'societario')
    union all
    select 'events', delivery_id, 'future_event', null from incoming_events
    where created_at > ingested_at + interval 24 hours
    union all
    select 'feedback', delivery_id, 'null_feedback_id', null from incoming_feedback where feedback_id is null
    union all
    select 'feedback', delivery_id, 'null_event_id', null from incoming_feedback where event_id is null
    union all
    select 'users', delivery_id, 'null_workspace_id', null from incoming_users where workspace_id is null
    union all
    select 'workspaces', delivery_id, 'unknown_country', country from incoming_workspaces
    where upper(trim(country, ' ' || chr(160))) not in ('', 'IT', 'DE', 'ES', 'UNKNOWN')
)
select * from broken
