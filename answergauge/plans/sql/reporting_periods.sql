select
    max(event_date) as dataset_anchor_date,
    max(week_start) as anchor_week_start,
    isodow(max(event_date)) = 7 as anchor_is_calendar_week_end,
    max(week_start) - 49 as previous_period_start,
    max(week_start) - 22 as previous_period_end,
    max(week_start) - 21 as recent_period_start,
    max(week_start) + 6 as recent_period_end,
    count(*) filter (period = 'previous_4w') as previous_platform_events,
    count(*) filter (period = 'recent_4w') as recent_platform_events
from {window_events}
