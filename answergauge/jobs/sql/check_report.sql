-- Of the six invariants, correct models can fail only the one that asks for a score in every week.
with targets(check_name, targets) as (values
    ('check_unique_keys', [
        'stage_events.event_id', 'stage_feedback.feedback_id', 'stage_users.user_id',
        'stage_workspaces.workspace_id', 'enrich_events.event_id', 'workspace_health.workspace_id',
        'quality_weekly.week_start'
    ]),
    ('check_not_null', [
        'stage_events.event_id', 'stage_events.user_id', 'stage_events.module_tag',
        'stage_feedback.feedback_id', 'stage_feedback.event_id', 'stage_users.user_id',
        'stage_users.workspace_id', 'stage_workspaces.workspace_id', 'enrich_events.event_id',
        'module_weekly.week_start', 'module_weekly.module_tag', 'workspace_health.workspace_id',
        'quality_weekly.week_start'
    ]),
    ('check_accepted_values', [
        'stage_events.module_tag', 'stage_feedback.thumbs', 'stage_workspaces.country',
        'workspace_health.risk_confidence'
    ]),
    ('check_relationships', ['stage_events.user_id', 'enrich_events.user_id'])
),
checks(check_name, target) as (
    select check_name, unnest(targets) from targets
    union all
    select unnest([
        'check_module_week_grain', 'check_metric_ranges', 'check_signal_conservation',
        'check_clean_latency', 'check_quality_formula', 'check_risk_completeness',
        'warn_duplicate_ids', 'warn_invalid_thumbs', 'warn_missing_country', 'warn_missing_workspace',
        'warn_negative_latency', 'warn_orphan_feedback', 'warn_temporal', 'warn_reason_tags'
    ]), 'all'
),
found(check_name, target) as (
    select 'check_unique_keys', target from {repeated_keys}
    union all select 'check_not_null', target from {missing_values}
    union all select 'check_accepted_values', target from {unaccepted_values}
    union all select 'check_relationships', target from {events_of_unknown_users}
    union all select 'check_quality_formula', 'all' from {quality_weekly} where quality_score is null
    union all select 'warn_duplicate_ids', 'all' from {warn_duplicate_ids}
    union all select 'warn_invalid_thumbs', 'all' from {warn_invalid_thumbs}
    union all select 'warn_missing_country', 'all' from {warn_missing_country}
    union all select 'warn_missing_workspace', 'all' from {warn_missing_workspace}
    union all select 'warn_negative_latency', 'all' from {warn_negative_latency}
    union all select 'warn_orphan_feedback', 'all' from {warn_orphan_feedback}
    union all select 'warn_temporal', 'all' from {warn_temporal}
    union all select 'warn_reason_tags', 'all' from {warn_reason_tags}
)
select
    c.check_name, c.target,
    if(c.check_name like 'warn%', 'warn', 'error') as severity,
    count(f.target) as violation_count,
    if(violation_count = 0, 'pass', severity) as status
from checks c left join found f on f.check_name = c.check_name and f.target = c.target
group by c.check_name, c.target
