with deliveries as (
    select 'events' as source_name, ingested_at, created_at, event_id in (select event_id from raw_events) as is_known
    from incoming_events
    union all
    select 'feedback', ingested_at, created_at, feedback_id in (select feedback_id from raw_feedback)
    from incoming_feedback
)
select
    source_name,
    ingested_at::date as ingested_date,
    count(*) as delivery_count,
    count(*) - count(created_at) as undated_count,
    count(*) filter (lag < 0) as ahead_count,
    count(*) filter (lag > 86400) as late_count,
    count(*) filter (is_known) as known_id_count,
    median(lag) filter (lag >= 0) as median_lag_seconds,
    quantile_cont(lag, 0.95) filter (lag >= 0) as p95_lag_seconds,
    max(created_at) filter (lag >= 0) as newest_created_at
from (select *, (epoch_us(ingested_at) - epoch_us(created_at)) / 1e6 as lag from deliveries)
group by 1, 2
