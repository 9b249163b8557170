with days as (
    select previous_period_start + unnest(range(dataset_anchor_date - previous_period_start + 1))::int as day
    from {reporting_periods}
),
counts as (
    select day, days_back, count(event_date) as events
    from (select day, unnest([0, 7, 14, 21, 28]) as days_back from days)
    left join {stage_events} on event_date = day - days_back
    group by all
)
select
    day as event_date,
    max(events) filter (days_back = 0) as event_count,
    median(events) filter (days_back > 0) as baseline_count,
    event_count / nullif(baseline_count, 0) as volume_ratio,
    case
        when volume_ratio between 0.5 and 2 then 'normal'
        when volume_ratio < 0.5 then 'low'
        when volume_ratio > 2 then 'high'
        else 'no_baseline'
    end as status
from counts
group by day
