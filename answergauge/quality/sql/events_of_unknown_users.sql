select * from (
    select 'stage_events.user_id' as target, event_id, user_id from {stage_events}
    union all
    select 'enrich_events.user_id', event_id, user_id from {enrich_events}
) e
anti join {stage_users} u on u.user_id = e.user_id
where e.user_id is not null
