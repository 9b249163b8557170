-- The version of each rating that counts.
select * from raw_feedback
qualify row_number() over (
    partition by feedback_id
    order by created_at desc nulls last, event_id nulls last, user_id nulls last,
        thumbs nulls last, reason_tag nulls last, free_text nulls last
) = 1
