select
    row_number() over (order by round(positive_rate_change_pp, 9) nulls last, module_tag nulls last)
        as position,
    * exclude (is_by_country, country)
from {period_comparisons}
where not is_by_country
