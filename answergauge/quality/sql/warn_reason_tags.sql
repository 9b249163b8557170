select feedback_id, reason_tag from {stage_feedback}
where reason_tag not in ('wrong_answer', 'hallucination', 'incomplete', 'slow', 'other')
