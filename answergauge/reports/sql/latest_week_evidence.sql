select
    row_number() over (order by positive_feedback_rate nulls last, event_count desc, module_tag nulls last)
        as position,
    module_tag, event_count, valid_feedback_count, feedback_coverage, positive_feedback_rate,
    critical_issue_rate, p95_latency_ms
from {module_weekly}
where week_start = (select max(week_start) from {module_weekly})
