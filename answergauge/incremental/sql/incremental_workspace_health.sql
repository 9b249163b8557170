select * from {merged.workspace_health}
