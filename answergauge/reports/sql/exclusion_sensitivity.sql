with kept as (
    select 'nothing' as excluded, * from {window_events}
    union all select 'deleted_users', * from {window_events} where is_deleted_user is not true
    union all select 'unknown_workspaces', * from {window_events} where not is_missing_workspace
    union all select 'timeouts', * from {window_events} where coalesce(response_latency_ms, 0) < 900000
    union all select 'cached_answers', * from {window_events} where is_cached is not true
    union all select 'repeatedly_rated', * from {window_events} where feedback_record_count <= 1
    union all
    select 'impossible_times', * from {window_events}
    where is_before_user_created_at is not true and is_before_workspace_signup is not true
),
scores as (
    select
        week_start, excluded, count(*) as event_count,
        30 + sum(50 * positive_feedback_count - 30 * critical_issue_count) / nullif(sum(valid_feedback_count), 0)
            + 20 * avg((response_latency_ms <= 5000)::int) as quality_score
    from kept group by all
)
select s.*, s.quality_score - q.quality_score as score_change
from scores s join {quality_weekly} q on q.week_start = s.week_start
