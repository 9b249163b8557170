-- Both periods with their Newcombe interval, per module and per country and module.
with periods as (
    select
        grouping(country) = 0 as is_by_country, country, module_tag, period,
        count(*) as events,
        nullif(sum(valid_feedback_count), 0)::bigint as n,
        sum(positive_feedback_count) / n as rate,
        sum(critical_issue_count) / n as critical,
        pow(1.959963984540054, 2) / n as pull,
        sqrt(pull * rate * (1 - rate) + pull * pull / 4) as spread,
        rate - (rate + pull / 2 - spread) / (1 + pull) as below,
        (rate + pull / 2 + spread) / (1 + pull) - rate as above
    from {window_events}
    group by module_tag, period, rollup (country)
),
paired as (
    select
        is_by_country, country, module_tag,
        any_value(periods) filter (period = 'previous_4w') as p,
        any_value(periods) filter (period = 'recent_4w') as r
    from periods group by all
)
select
    is_by_country, country, module_tag,
    coalesce(p.events, 0) as previous_event_count,
    coalesce(r.events, 0) as recent_event_count,
    coalesce(p.n, 0) as previous_valid_feedback_count,
    coalesce(r.n, 0) as recent_valid_feedback_count,
    p.rate as previous_positive_feedback_rate,
    r.rate as recent_positive_feedback_rate,
    100 * (r.rate - p.rate) as positive_rate_change_pp,
    positive_rate_change_pp - 100 * sqrt(r.below ^ 2 + p.above ^ 2) as change_lower_pp,
    positive_rate_change_pp + 100 * sqrt(r.above ^ 2 + p.below ^ 2) as change_upper_pp,
    100 * (r.critical - p.critical) as critical_issue_rate_change_pp,
    if(change_upper_pp < 0, 'supported deterioration', 'directional only') as evidence_interpretation
from paired
