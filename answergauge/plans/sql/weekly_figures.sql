-- Counts and rates per week, both by module and over all modules.
select
    grouping(module_tag) = 1 as is_total,
    week_start,
    week_start + 6 as week_end,
    dataset_anchor_date,
    week_end <= dataset_anchor_date as is_calendar_complete_week,
    module_tag,
    count(*) as event_count,
    sum(columns('^(valid_feedback|positive_feedback|negative_feedback)_count'))::bigint,
    sum(columns('^(critical_issue|wrong_answer|hallucination)_count'))::bigint,
    count(response_latency_ms) as valid_latency_count,
    count(*) filter (response_latency_ms <= 5000) as latency_slo_event_count,
    count(votes) / count(*) as feedback_coverage,
    sum(positive_feedback_count) / sum(votes) as positive_feedback_rate,
    sum(negative_feedback_count) / sum(votes) as negative_feedback_rate,
    sum(critical_issue_count) / sum(votes) as critical_issue_rate,
    sum(wrong_answer_count) / sum(votes) as wrong_answer_rate,
    sum(hallucination_count) / sum(votes) as hallucination_rate,
    quantile_cont(response_latency_ms, 0.95) as p95_latency_ms,
    latency_slo_event_count / nullif(valid_latency_count, 0) as latency_slo_rate,
    avg(retrieved_chunks) as avg_retrieved_chunks,
    count(*) filter (retrieved_chunks > 0) / count(*) as retrieval_coverage,
    count(*) filter (is_cached) / count(*) as cached_share
from (select *, nullif(valid_feedback_count, 0) as votes from {window_events})
group by week_start, dataset_anchor_date, rollup (module_tag)
