-- The version of each event that counts.
select * from raw_events
qualify row_number() over (
    partition by event_id
    order by created_at desc nulls last, user_id nulls last, workspace_id nulls last,
        module_tag nulls last, response_latency_ms nulls last, response_tokens nulls last,
        retrieved_chunks nulls last, is_cached nulls last
) = 1
