with asked as (
    select
        user_id, date_trunc('week', event_date)::date as week_start,
        date_trunc('week', min(event_date) over (partition by user_id))::date as cohort_week
    from {stage_events}
    where user_id is not null and event_date is not null
),
cohorts as (select cohort_week, count(distinct user_id) as cohort_user_count from asked group by all)
select
    c.cohort_week, w.week_start,
    ((w.week_start - c.cohort_week) // 7)::int as week_no,
    c.cohort_user_count,
    count(distinct a.user_id) as active_user_count,
    count(a.user_id) as event_count,
    active_user_count / c.cohort_user_count as retention_rate,
    w.week_start + 6 <= (select max(event_date) from {stage_events}) as is_calendar_complete_week
from cohorts c
join (select distinct week_start from asked) w on w.week_start >= c.cohort_week
left join asked a on a.cohort_week = c.cohort_week and a.week_start = w.week_start
group by c.cohort_week, w.week_start, c.cohort_user_count
