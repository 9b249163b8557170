with targets as (
    select week_start, response_latency_ms, unnest([2000, 3000, 5000, 8000, 10000]) as slo_ms
    from {window_events}
),
met as (
    select
        week_start, slo_ms,
        count(*) filter (response_latency_ms <= slo_ms) as latency_slo_event_count,
        avg((response_latency_ms <= slo_ms)::int) as latency_slo_rate
    from targets group by all
)
select
    met.*,
    100 * (0.5 * positive_feedback_rate + 0.3 * critical_issue_avoidance_rate + 0.2 * met.latency_slo_rate)
        as quality_score
from met join {quality_weekly} q on q.week_start = met.week_start
