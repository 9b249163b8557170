select
    week_start, week_end, dataset_anchor_date, is_calendar_complete_week,
    event_count, valid_feedback_count, positive_feedback_count, critical_issue_count,
    valid_latency_count, latency_slo_event_count, feedback_coverage, positive_feedback_rate,
    1 - critical_issue_rate as critical_issue_avoidance_rate,
    latency_slo_rate, retrieval_coverage,
    100 * (0.5 * positive_feedback_rate + 0.3 * critical_issue_avoidance_rate + 0.2 * latency_slo_rate)
        as quality_score
from {weekly_figures}
where is_total
