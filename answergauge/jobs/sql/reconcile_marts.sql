with paired as (
    select mart, grain_1, grain_2, any_value(a) as a, any_value(e) as e
    from (
        select * rename (cells as a) from {mart_rows}
        union all by name
        select * rename (cells as e) from {merged.mart_rows}
    )
    group by all
),
cells as (
    select
        mart, grain_1, grain_2, column_name,
        column_name in ('is_calendar_complete_week', 'risk_confidence') as is_label,
        if(is_label, null, (a ->> column_name)::double) as actual_number,
        if(is_label, null, (e ->> column_name)::double) as expected_number,
        if(is_label, a ->> column_name, null) as actual_text,
        if(is_label, e ->> column_name, null) as expected_text
    from (select *, unnest(json_keys(a)) as column_name from paired where e is not null)
    where not regexp_matches(column_name, '_(start|end|date|id|tag|bucket)$|^(plan|country)$')
)
select
    mart, grain_1, grain_2, column_name,
    case
        when (actual_number is null) <> (expected_number is null) then 'null_mismatch'
        when actual_text <> expected_text
            or abs(actual_number - expected_number) > 1e-9 * greatest(abs(actual_number), abs(expected_number), 1)
            then 'value_mismatch'
    end as kind,
    actual_number, expected_number, actual_text, expected_text
from cells
where kind is not null
union all by name
select mart, grain_1, grain_2, if(a is null, 'missing_row', 'extra_row') as kind
from paired where a is null or e is null
