with extracts(extract_name, mart, row_count) as (
    select 'product_quality', 'module_weekly', count(*) from {product_quality}
    union all select 'latest_week_evidence', 'module_weekly', count(*) from {latest_week_evidence}
    union all select 'north_star', 'quality_weekly', count(*) from {north_star}
    union all select 'headline_metrics', 'quality_weekly', count(*) from {headline_metrics}
    union all select 'score_components', 'quality_weekly', count(*) from {score_components}
    union all select 'workspace_risk', 'workspace_health', count(*) from {workspace_risk}
    union all select 'risk_queue', 'workspace_health', count(*) from {risk_queue}
    union all select 'workspace_facets', 'workspace_health', count(*) from {workspace_facets}
)
select extracts.*, anchor as dataset_anchor_date from extracts join {mart_sizes} using (mart)
