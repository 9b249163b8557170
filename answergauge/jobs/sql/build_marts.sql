with models(model, layer, row_count) as (
    select 'stage_events', 'staging', count(*) from {stage_events}
    union all select 'stage_feedback', 'staging', count(*) from {stage_feedback}
    union all select 'stage_users', 'staging', count(*) from {stage_users}
    union all select 'stage_workspaces', 'staging', count(*) from {stage_workspaces}
    union all select 'enrich_events', 'intermediate', count(*) from {enrich_events}
    union all select mart, 'mart', row_count from {mart_sizes}
)
select
    model, layer, row_count,
    if(layer = 'mart' and run_status = 'published', row_count, null) as published_row_count,
    run_status
from (select *, (select run_status from {check_outcome}) as run_status from models)
