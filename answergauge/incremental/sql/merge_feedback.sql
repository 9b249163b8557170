select * from {merged.stage_feedback}
