select
    event_id, user_id, workspace_id,
    e.module_tag as module_tag_raw,
    if(folded = 'civil', 'civile', folded) as module_tag,
    e.response_latency_ms as response_latency_ms_raw,
    if(e.response_latency_ms < 0, null, e.response_latency_ms) as response_latency_ms,
    e.response_latency_ms >= 0 as is_valid_latency,
    response_tokens, retrieved_chunks, is_cached, created_at,
    created_at::date as event_date
from (select *, lower(trim(module_tag, ' ' || chr(160))) as folded from {latest_events}) e
