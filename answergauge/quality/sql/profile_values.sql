select
    (select count(*) from {latest_feedback} where thumbs is null or thumbs not in (-1, 1))
        as invalid_thumbs_after_dedup,
    (select count(*) from {latest_events} where response_latency_ms < 0) as negative_latency_after_dedup,
    (select count(*) from {latest_events} where retrieved_chunks = 0) as zero_retrieved_chunks_after_dedup,
    (select count(*) from raw_workspaces where country is null) as workspaces_with_missing_country,
    (select count(*) from raw_users where is_deleted) as deleted_users
