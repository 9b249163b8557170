-- Every row of the three marts, as JSON beside its key.
select 'module_weekly' as mart, week_start::varchar as grain_1, module_tag as grain_2, to_json(t) as cells
from {module_weekly} t
union all select 'quality_weekly', week_start::varchar, null, to_json(t) from {quality_weekly} t
union all select 'workspace_health', workspace_id, null, to_json(t) from {workspace_health} t
