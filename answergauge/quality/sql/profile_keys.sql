with records(source_name, id, record) as (
    select 'events', event_id, to_json(t) from raw_events t
    union all select 'feedback', feedback_id, to_json(t) from raw_feedback t
    union all select 'users', user_id, to_json(t) from raw_users t
    union all select 'workspaces', workspace_id, to_json(t) from raw_workspaces t
),
ids as (select source_name, id, count(*) as copies, count(distinct record) as versions from records group by all)
select
    source_name,
    coalesce(sum(copies), 0)::bigint as raw_rows,
    count(id) as unique_rows,
    raw_rows - count(copies) as duplicate_rows,
    count(id) filter (versions > 1) as conflicting_groups
from (values ('events'), ('feedback'), ('users'), ('workspaces')) sources(source_name)
left join ids using (source_name)
group by source_name
