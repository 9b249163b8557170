select * from {merged.stage_events}
