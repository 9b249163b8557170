with responses as (
    select distinct *, lower(trim(module_tag, ' ' || chr(160))) as folded
    from raw_events where created_at is not null
)
select
    date_trunc('hour', created_at) as hour_start,
    if(folded = 'civil', 'civile', folded) as module_tag,
    count(*) as response_count,
    count(*) filter (response_latency_ms >= 0) as valid_latency_count,
    count(*) filter (response_latency_ms between 0 and 5000) as latency_slo_count,
    latency_slo_count / nullif(valid_latency_count, 0) as latency_slo_rate,
    max(response_latency_ms) filter (response_latency_ms >= 0) as max_latency_ms
from responses
group by 1, 2
