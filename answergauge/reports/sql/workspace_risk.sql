select
    row_number() over (order by round(risk_score, 9) desc, risk_confidence, workspace_id) as position,
    workspace_id, risk_score, risk_confidence, columns('_deterioration$'), plan, country
from {workspace_health}
where risk_score is not null
