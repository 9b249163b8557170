-- Every version is staged anew from all rows that had arrived by then. Step 0 is the snapshot.
with days as (
    select ingested_at::date as day from incoming_events union select ingested_at::date from incoming_feedback
),
steps as (select day, row_number() over (order by day) as step from days union all select null, 0),
answers as (
    select distinct on (step, event_id) step, day, e.*, date_trunc('week', created_at)::date as week_start
    from (
        select * from raw_events
        union all by name
        select * from incoming_events where created_at is null or created_at <= ingested_at + interval 24 hours
    ) e
    join steps on ingested_at is null or ingested_at::date <= day
    order by step, event_id, created_at desc nulls last, user_id, workspace_id, module_tag,
        response_latency_ms
),
votes as (
    select distinct on (step, feedback_id) step, f.*
    from (select * from raw_feedback union all by name select * from incoming_feedback) f
    join steps on ingested_at is null or ingested_at::date <= day
    order by step, feedback_id, created_at desc nulls last, event_id, user_id, thumbs, reason_tag
),
rated as (
    select
        step, event_id, count(*) as valid, count(*) filter (thumbs = 1) as ups,
        count(*) filter (lower(trim(reason_tag, ' ' || chr(160))) in ('wrong_answer', 'hallucination')) as critical
    from votes where thumbs in (-1, 1) group by all
),
weeks as (
    select
        step, day, week_start,
        count(*) as event_count,
        coalesce(sum(valid), 0)::bigint as valid_feedback_count,
        50 * sum(ups) / sum(valid) + 30 * (1 - sum(critical) / sum(valid))
            + 20 * avg((response_latency_ms <= 5000)::int) filter (response_latency_ms >= 0) as quality_score
    from answers left join rated using (step, event_id)
    group by step, day, week_start
    qualify week_start >= max(week_start) over (partition by step) - 49
)
select
    w.day as as_of_date, w.* exclude (step, day),
    p.event_count as prior_event_count, p.quality_score as prior_quality_score
from weeks w left join weeks p on p.step = w.step - 1 and p.week_start = w.week_start
where w.step > 0
