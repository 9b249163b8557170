-- The enriched events of the last eight weeks, with their period.
select *, if(weeks_ago < 4, 'recent_4w', 'previous_4w') as period
from (
    select
        *,
        max(event_date) over () as dataset_anchor_date,
        (max(week_start) over () - week_start) // 7 as weeks_ago
    from {enrich_events}
)
where weeks_ago < 8
