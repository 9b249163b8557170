select
    dataset_anchor_date,
    min(week_start) over () as first_week_start,
    week_end as last_week_end,
    bool_and(is_calendar_complete_week) over () as all_weeks_complete,
    quality_score,
    quality_score - first_value(quality_score) over (order by week_start) as score_change,
    positive_feedback_rate, critical_issue_avoidance_rate, feedback_coverage, valid_feedback_count
from {quality_weekly}
qualify week_start = max(week_start) over ()
