select 'module_weekly' as mart, count(*) as row_count, max(dataset_anchor_date) as anchor from {module_weekly}
union all select 'quality_weekly', count(*), max(dataset_anchor_date) from {quality_weekly}
union all select 'workspace_health', count(*), max(dataset_anchor_date) from {workspace_health}
