select
    row_number() over (order by round(risk_score, 9) desc, workspace_id) as position,
    workspace_id, risk_score, risk_confidence, columns('_count$'), columns('_deterioration$')
from {workspace_health}
where risk_score is not null
qualify position <= 12
