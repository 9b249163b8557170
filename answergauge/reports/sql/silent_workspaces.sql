select
    h.workspace_id, h.plan, h.country, previous_event_count,
    count(distinct user_id) filter (event_date >= previous_period_start) as previous_user_count,
    previous_valid_feedback_count, previous_positive_feedback_rate,
    max(event_date) as last_event_date,
    min(dataset_anchor_date - event_date)::int as days_silent
from {workspace_health} h join {stage_events} e on e.workspace_id = h.workspace_id
where previous_event_count > 0 and recent_event_count = 0
group by all
