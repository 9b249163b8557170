with builds as (
    select 1 as refresh_no, *, (select o from {check_outcome} o) as outcome from {mart_sizes}
    union all
    select 2, *, (select o from {appended.check_outcome} o) from {appended.mart_sizes}
),
refreshes as (select *, unnest(outcome) from builds)
select
    r.refresh_no, r.mart, r.error_check_count, r.warn_check_count, r.run_status,
    s.refresh_no as served_refresh_no, s.row_count as served_row_count, s.anchor as served_anchor_date
from refreshes r
asof left join (select * from refreshes where run_status = 'published') s
    on s.mart = r.mart and s.refresh_no <= r.refresh_no
