with selected as (
    select 'default' as selection, * from {workspace_health} where plan is not null
    union all
    select 'priority', * from {workspace_health}
    where risk_confidence <> 'low' and plan in ('pro', 'enterprise') and country in ('IT', 'DE')
)
select
    selection,
    row_number() over (partition by selection order by round(risk_score, 9) desc, workspace_id) as position,
    workspace_id, risk_score, risk_confidence, plan, country, firm_size_bucket,
    recent_event_count, previous_event_count, recent_valid_feedback_count, columns('_deterioration$'),
    position <= 12 as is_charted
from selected
where risk_score is not null
