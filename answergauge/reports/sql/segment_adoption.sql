select
    (3 - grouping(w.country) - grouping(w.plan) - grouping(w.firm_size_bucket))::int as depth,
    w.country, w.plan, w.firm_size_bucket,
    count(distinct w.workspace_id) as workspace_count,
    count(distinct e.workspace_id) as active_workspace_count,
    active_workspace_count / workspace_count as adoption_rate,
    count(e.workspace_id) as event_count,
    count(distinct e.user_id) as active_user_count
from {stage_workspaces} w
left join {window_events} e on e.workspace_id = w.workspace_id and e.period = 'recent_4w'
group by rollup (w.country, w.plan, w.firm_size_bucket)
having workspace_count > 0
