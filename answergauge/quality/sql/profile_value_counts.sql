with counts(section, value, row_count, position) as (
    select 'raw_module_values', module_tag, count(*), row_number() over (order by module_tag)
    from {latest_events} where module_tag is not null group by module_tag
    union all
    select 'canonical_module_counts', module_tag, count(*), row_number() over (order by module_tag)
    from {stage_events} where module_tag is not null group by module_tag
    union all
    select 'thumbs_values', thumbs::varchar, count(*), row_number() over (order by thumbs)
    from {latest_feedback} where thumbs is not null group by thumbs
    union all
    select 'reason_tag_values', tag, count(*), row_number() over (order by count(*) desc, tag)
    from (select coalesce(reason_tag, '<null>') as tag from {latest_feedback}) group by tag
)
select * from counts
