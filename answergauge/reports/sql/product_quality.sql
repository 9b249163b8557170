select row_number() over (order by module_tag nulls last, week_start) as position, * from {module_weekly}
