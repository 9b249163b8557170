with judged as (
    select *, case
        when user_id in (select user_id from {current_users} where is_deleted) then 'deleted_user'
        when created_at is null or created_at < timestamp '2025-02-01' then 'expired'
    end as erasure_reason
    from (select * from incoming_feedback union all by name select * from raw_feedback)
)
select
    delivery_id, feedback_id, event_id, user_id, thumbs, reason_tag,
    if(erasure_reason is null, free_text, null) as free_text,
    created_at, erasure_reason
from judged
