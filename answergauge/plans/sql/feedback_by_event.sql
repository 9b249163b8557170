select
    event_id,
    count(*) as feedback_record_count,
    count(thumbs) as valid_feedback_count,
    count(*) filter (thumbs > 0) as positive_feedback_count,
    count(*) filter (thumbs < 0) as negative_feedback_count,
    count(thumbs) filter (reason_tag in ('wrong_answer', 'hallucination')) as critical_issue_count,
    count(thumbs) filter (reason_tag = 'wrong_answer') as wrong_answer_count,
    count(thumbs) filter (reason_tag = 'hallucination') as hallucination_count
from {stage_feedback}
group by event_id
