with findings as (
    select * from {profile_values}
    union all by name select * from {profile_relationships}
    union all by name select columns('^events_') from {profile_temporal}
),
records as (
    select *, rtrim(source_name, 's') as record from {profile_keys} where source_name in ('events', 'feedback')
),
numbers(section, metric, value) as (
    select 'raw_rows', source_name, raw_rows from {profile_keys}
    union all select 'unique_rows', source_name, unique_rows from {profile_keys}
    union all select 'quality_findings', 'duplicate_' || record || '_rows', duplicate_rows from records
    union all
    select 'quality_findings', 'conflicting_duplicate_' || record || '_groups', conflicting_groups from records
    union all select 'quality_findings', * from findings unpivot (value for metric in (columns(*)))
    union all
    select 'latency_diagnostics', *
    from (select columns(*)::double from {profile_latency})
    unpivot include nulls (value for metric in (columns(*)))
    union all select section, value, row_count from {profile_value_counts}
    union all
    select 'unexpected_canonical_modules', value, row_count from {unaccepted_values}
    where target = 'stage_events.module_tag'
)
select section, metric, value::double as number_value, null::varchar as text_value from numbers
union all
select
    'event_date_range', unnest(['min', 'max']), null,
    strftime(unnest([first_event_at, last_event_at]), '%Y-%m-%dT%H:%M:%S.%f+00:00')
from {profile_temporal}
