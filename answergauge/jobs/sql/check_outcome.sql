-- How many checks of a build err and warn, and whether its marts are published.
select
    count(*) filter (status = 'error') as error_check_count,
    count(*) filter (status = 'warn') as warn_check_count,
    if(error_check_count > 0, 'blocked', 'published') as run_status
from {check_report}
