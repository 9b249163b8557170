with votes as (
    select week_start, thumbs, f.created_at - e.created_at as age, unnest([1, 24, 72, 168]) as age_hours
    from {stage_feedback} f join {window_events} e on e.event_id = f.event_id
    where thumbs is not null
)
select
    week_start, age_hours,
    count(*) filter (age <= to_hours(age_hours)) as valid_feedback_count,
    valid_feedback_count / count(*) as share_of_feedback,
    avg((thumbs = 1)::int) filter (age <= to_hours(age_hours)) as positive_feedback_rate
from votes
group by week_start, age_hours
