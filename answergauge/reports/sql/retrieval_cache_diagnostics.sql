select
    period, module_tag, retrieved_chunks, is_cached,
    count(*) as event_count,
    count(*) / sum(count(*)) over (partition by period, module_tag) as event_share,
    sum(e.valid_feedback_count)::bigint as valid_feedback_count,
    sum(positive_feedback_count) / nullif(sum(e.valid_feedback_count), 0) as positive_feedback_rate,
    sum(hallucination_count) / nullif(sum(e.valid_feedback_count), 0) as hallucination_rate,
    median(response_latency_ms) as median_latency_ms
from {window_events} e
group by period, module_tag, retrieved_chunks, is_cached
