with labels(target, value) as (
    select 'stage_events.module_tag', module_tag from {stage_events}
    where module_tag not in ('civile', 'penale', 'tributario', 'lavoro', 'amministrativo', 'societario')
    union all
    select 'stage_feedback.thumbs', thumbs::varchar from {stage_feedback} where thumbs not in (-1, 1)
    union all
    select 'stage_workspaces.country', country from {stage_workspaces}
    where country not in ('IT', 'DE', 'ES', 'UNKNOWN')
    union all
    select 'workspace_health.risk_confidence', risk_confidence from {workspace_health}
    where risk_confidence not in ('high', 'medium', 'low')
)
select target, value, count(*) as row_count from labels group by all
