with terms as (
    select
        *,
        pow(1.959963984540054, 2) / nullif(votes, 0) as pull,
        sqrt(pull * positive_rate * (1 - positive_rate) + pull * pull / 4) as spread
    from {workspace_periods}
)
select
    workspace_id, period,
    votes as valid_feedback_count,
    ups as positive_feedback_count,
    positive_rate as positive_feedback_rate,
    if(positive_rate = 0, 0, (positive_rate + pull / 2 - spread) / (1 + pull)) as lower_bound,
    if(positive_rate = 1, 1, (positive_rate + pull / 2 + spread) / (1 + pull)) as upper_bound
from terms
