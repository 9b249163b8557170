-- Each workspace id's figures per period, unknown and null ids included.
select
    workspace_id, period,
    count(*) as events,
    sum(valid_feedback_count)::bigint as votes,
    sum(positive_feedback_count)::bigint as ups,
    ups / nullif(votes, 0) as positive_rate,
    avg((response_latency_ms <= 5000)::int) as slo_rate
from {window_events}
group by workspace_id, period
