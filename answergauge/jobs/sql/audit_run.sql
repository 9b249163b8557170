with outcome as (select run_status = 'published' as is_published from {check_outcome})
select 'profile' as stage, 1 as position, 'passed' as status, count(*) as finding_count
from {source_profile} where section = 'quality_findings' and number_value > 0
union all
select 'build', 2, if(run_status = 'published', 'passed', 'failed'), error_check_count + warn_check_count
from {check_outcome}
union all
select
    unnest(['validate', 'check_receipts']), unnest([3, 4]),
    if(is_published, 'passed', 'skipped'), if(is_published, 0, null)
from outcome
