select
    e.period, e.module_tag, f.reason_tag,
    count(*) as valid_feedback_count,
    count(*) filter (f.thumbs = -1) as negative_feedback_count,
    count(distinct e.workspace_id) as workspace_count,
    count(*) / sum(count(*)) over (partition by e.period, e.module_tag) as reason_share
from {stage_feedback} f join {window_events} e on e.event_id = f.event_id
where f.thumbs is not null
group by e.period, e.module_tag, f.reason_tag
