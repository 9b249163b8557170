select * from {merged.stage_users}
