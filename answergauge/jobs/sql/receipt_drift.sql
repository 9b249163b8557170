select
    section, metric,
    case when s.metric is null then 'added' when c.metric is null then 'removed' else 'changed' end as change,
    s.number_value as stored_number, c.number_value as current_number,
    s.text_value as stored_text, c.text_value as current_text
from {source_profile} s full join {upcoming.source_profile} c using (section, metric)
where s.metric is null or c.metric is null
    or s.number_value is distinct from c.number_value or s.text_value is distinct from c.text_value
