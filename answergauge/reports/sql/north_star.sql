select
    row_number() over (order by week_start) as position,
    week_start, quality_score, event_count, valid_feedback_count, feedback_coverage, columns('_rate$')
from {quality_weekly}
