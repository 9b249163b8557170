select * from {stage_events}
