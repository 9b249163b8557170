select
    week_start,
    unnest(['Positive feedback', 'Critical issue avoidance', 'Latency within 5s']) as component,
    unnest([positive_feedback_rate, critical_issue_avoidance_rate, latency_slo_rate]) as rate
from {quality_weekly}
