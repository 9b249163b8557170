with ids(record_type, record_id) as (
    select 'event', event_id from raw_events union all select 'feedback', feedback_id from raw_feedback
)
select *, count(*) as row_count from ids group by all having row_count > 1
