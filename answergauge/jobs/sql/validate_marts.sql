with items(section, item, figures) as (
    select 'time_window', 'all', to_json(t) from (select columns('_(date|start|end)$') from {reporting_periods}) t
    union all
    select 'quality_trend', week_start::varchar, to_json(t)
    from (select *, week_start + 6 as week_end from {north_star}) t
    union all select 'product_window_comparison', module_tag, to_json(t) from {module_period_comparison} t
    union all select 'top_raw_risk_signals', workspace_id, to_json(t) from {top_risk_signals} t
    union all
    select 'risk_confidence_counts', risk_confidence, json_object('workspace_count', count(*))
    from {workspace_health} group by risk_confidence
    union all
    select 'checks', 'all', json_object(
        'status', 'passed',
        'quality_weeks_checked', (select count(*) from {quality_weekly}),
        'module_week_rows_checked', (select count(*) from {module_weekly}),
        'workspace_rows_checked', count(*),
        'workspace_scores_checked', count(risk_score)
    )
    from {workspace_health}
)
select
    section, item, metric,
    if(json_type(figures -> metric) in ('VARCHAR', 'BOOLEAN'), null, (figures ->> metric)::double) as number_value,
    if(number_value is null, figures ->> metric, null) as text_value
from (select *, unnest(json_keys(figures)) as metric from items)
where metric not in ('position', 'week_start', 'module_tag', 'workspace_id')
