select * from {merged.stage_workspaces}
