with bounds as (select dataset_anchor_date, columns('_period_') from {reporting_periods}),
falls as (
    select
        w.* exclude (country_raw, calendar),
        unnest(calendar),
        m.* exclude (workspace_id),
        least(*columns('_feedback_count')) as fewest_votes,
        list_transform([
            previous_positive_feedback_rate - recent_positive_feedback_rate,
            previous_latency_slo_rate - recent_latency_slo_rate,
            1 - recent_platform_activity_share / nullif(previous_platform_activity_share, 0)
        ], lambda fall: if(fall < 0, 0, fall)) as fall
    from (select *, (select bounds from bounds) as calendar from {stage_workspaces}) w
    join {workspace_period_metrics} m on m.workspace_id = w.workspace_id
)
select
    * exclude (fall, fewest_votes),
    fall[1] as satisfaction_deterioration,
    fall[2] as performance_deterioration,
    fall[3] as relative_engagement_deterioration,
    100 * (0.5 * fall[1] + 0.3 * fall[2] + 0.2 * fall[3]) as risk_score,
    case
        when least(*columns('_event_count')) >= 30 and fewest_votes >= 10 then 'high'
        when least(*columns('_event_count')) >= 10 and fewest_votes >= 3 then 'medium'
        else 'low'
    end as risk_confidence,
    list_count(fall)::int as available_risk_components
from falls
