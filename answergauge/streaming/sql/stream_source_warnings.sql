with judged as (
    select
        delivery_id,
        unnest([
            if(response_latency_ms < 0, 'negative_latency', null),
            if(w.workspace_id is null, 'missing_workspace', null),
            if(e.created_at < u.created_at, 'before_user_created', null),
            if(e.created_at::date < signup_date, 'before_workspace_signup', null)
        ]) as warning,
        event_id, ingested_at
    from incoming_events e
    left join raw_users u on u.user_id = e.user_id
    left join raw_workspaces w on w.workspace_id = e.workspace_id
)
select * from judged where warning is not null
